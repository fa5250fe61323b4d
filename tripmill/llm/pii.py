"""PII detection and redaction using regex matching, checksum validation and context scoring.

Every pattern runs in linear time, so a long run of letters or digits cannot stall a task.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tripmill.llm.texts import with_text_columns

MIN_SCORE = 0.5
# Size of the context window before and after a span, in code points.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 16
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.1
# Words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order release serial sku version".split()
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_WORD_PATTERN = regex.compile(r"\p{Lu}+(?!\p{Ll})|\p{Lu}?\p{Ll}+")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one kind of PII.

    Leftmost non-overlapping matches of ``pattern`` that pass ``is_valid`` get the base ``score``.
    ``trigger`` is an RE2 prefilter that must match every text containing a match; other texts are
    skipped. If the base score is below ``MIN_SCORE``, a match needs a nearby ``context`` word to be
    reported. A fallback only reports spans that earlier recognizers have not fully covered.
    """

    kind: str
    pattern: str
    trigger: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    is_fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                prefix = text[max(start - CONTEXT_BEFORE, 0) : start]
                context_end = end + CONTEXT_AFTER
                words = set(
                    map(
                        str.lower,
                        _WORD_PATTERN.findall(f"{prefix} {text[end:context_end]}"),
                    )
                )
                score = self.score + CONTEXT_BONUS * bool(
                    words.intersection(self.context.split())
                )
                score -= CONTEXT_PENALTY * bool(words & NEGATIVE_CONTEXT_WORDS)
                yield Span(self.kind, start, end, round(min(score, 1.0), 2))


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate an IBAN per ISO 13616: move the first four characters to the end, expect 1 mod 97."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _passes_weighted_checksum(
    number: str, weights: Sequence[int], modulus: int
) -> bool:
    total = sum(
        digit * weight
        for digit, weight in zip(_extract_digits(number), weights, strict=True)
    )
    return total > 0 and total % modulus == 0


def _is_ipv4(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    # Shorter forms, such as a::b, are far more likely to be source code.
    return sum(map(bool, address.split(":"))) >= 3


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, regex.split("[ -]", number))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(key: str) -> bool:
    return len(set(key)) >= 10 and 0 < len(_extract_digits(key)) < len(key)


_CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telefon teléfono téléphone"

RECOGNIZERS = (
    Recognizer(
        "email",
        # A match can only begin at the start of a run of these characters or right after a match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.8,
        "contact correo courriel email mail mailto write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _is_ipv4,
        0.65,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9]([ -]?[0-9]){11}",
        lambda number: 12 <= len(_extract_digits(number)) <= 19 and passes_luhn(number),
        0.7,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda number: 9 <= len(_extract_digits(number)) <= 15,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        # Require a digit in the last group to avoid matching a short uppercase word.
        r"|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<=[0-9][A-Z]{0,3}))\b",
        r"[A-Z]{2}[0-9]{2}",
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    # A card or phone number next to another number forms a digit run too long to pass as either.
    Recognizer(
        "adjacent_card",
        r"(?<![\w.])(?:[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        r"[0-9]([ -]?[0-9]){15}",
        passes_luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "adjacent_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}\b",
        r"\+[0-9]",
        bool,
        0.6,
        _PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.65,
        "address client host ip ipv login server",
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
        r"[0-9]{3}[ .-][0-9]{4}",
        bool,
        0.3,
        _PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        r"[ -][0-9]{2}[ -][0-9]{4}",
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "bank_routing",
        r"\b[0-9]{9}\b",
        r"[0-9]{9}",
        lambda number: _passes_weighted_checksum(number, (3, 7, 1) * 3, 10),
        0.3,
        "aba routing transit",
    ),
    Recognizer(
        "health_number",
        r"\b[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{4}\b",
        r"[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}",
        lambda number: _passes_weighted_checksum(number, range(10, 0, -1), 11),
        0.3,
        "nhs patient",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+={0,2}",
        r"[0-9][A-Za-z0-9_+/-]{9}|[A-Za-z0-9_+/-]{9}[0-9]",
        _looks_random,
        0.3,
        "apikey authorization bearer credential key passwd password secret token",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with all PII detected in ``text``, ordered by start, then recognizer.

    Spans of different kinds may overlap. Null or empty text has no spans. All rows are preserved,
    including duplicates, and an existing ``spans`` column is replaced.
    """

    def detect(texts: pa.Array) -> dict:
        return {"spans": find_spans(texts, recognizers, min_score)}

    return with_text_columns(docs, detect, f"spans {SPANS_TYPE}")


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty
    string. All rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> dict:
        spans = find_spans(texts, recognizers, min_score)
        return {"text": list(map(_redact_spans, texts.to_pylist(), spans))}

    return with_text_columns(docs, redact, "text string")


def find_spans(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[list[Span]]:
    """Return the PII spans for each text in a block."""
    spans_by_text = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for index in np.flatnonzero(
            pc.match_substring_regex(texts, recognizer.trigger)
        ):
            text = texts[index].as_py()
            spans = [span for span in recognizer.spans(text) if span.score >= min_score]
            if recognizer.is_fallback:
                spans = _drop_covered_spans(spans, spans_by_text[index], len(text))
            spans_by_text[index] += spans
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]


def _drop_covered_spans(
    spans: list[Span], existing_spans: list[Span], text_length: int
) -> list[Span]:
    covered = np.zeros(text_length, bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].all()]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
