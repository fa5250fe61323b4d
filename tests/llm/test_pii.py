"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted
from tripmill.llm.pii import find_personal_data, find_spans, redact_personal_data
from tripmill.llm.queries import BASE_PII_KINDS, personal_data


def count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))


def is_card(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn_digits = "".join(str(digit * (1 + i % 2)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= count_digits(text) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_spans(pa.array([text]))[0]
    ]


TEXT_FRAGMENTS = [
    *"a@.+- (_😀\n7",
    "a@b.c",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "+49 30",
    "version ",
    "٣",
]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_pii_kinds_match_reference_regexes(text):
    [spans] = find_spans(pa.array([text]))
    assert [
        span[:3] for span in spans if span.kind in BASE_PII_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "context", "good", "bad"),
    [
        ("card", "", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("ip", "version", "192.0.2.001", "192.0.2.256"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "", "DE89370400440532013000", "DE89370400440532013001"),
        ("ipv6", "", "2001:db8::7", "12:30:45"),
        ("ssn", "SSN", "123-45-6789", "666-45-6789"),
        ("bank_routing", "routing", "123456780", "123456781"),
        ("health_number", "NHS", "9434765919", "9434765918"),
        (
            "secret",
            "apiToken =",
            "0f1e2d3c4b5a69788796a5b4",
            "aaaaaaaaaaaaaaaaaaaaaaa1",
        ),
    ],
)
def test_validators_accept_valid_and_reject_invalid_matches(kind, context, good, bad):
    assert (kind, good) in detect_pii(f"so {context} {good} then")
    assert kind not in dict(detect_pii(f"so {context} {bad} then"))


def test_context_words_adjust_confidence_score():
    assert detect_pii("call (020) 555-0100") == [("national_phone", "(020) 555-0100")]
    assert (
        detect_pii("part (020) 555-0100")
        == detect_pii(f"call {'x ' * 30}(020) 555-0100")
        == []
    )
    texts = pa.array([f"{word} 192.0.2.1" for word in ("version", "plain", "server")])
    low, baseline, high = (spans[0].score for spans in find_spans(texts))
    assert low < baseline < high


def test_adjacent_numbers_are_detected_exactly_once():
    card = "4111111111111111"
    phone = "+1 (020) 555-0100"
    iban = "BE68 5390 0754 7034"
    assert detect_pii(f"call {phone} or {card}") == [("phone", phone), ("card", card)]
    assert detect_pii(f"{phone} {card}") == [
        ("adjacent_phone", phone),
        ("adjacent_card", card),
    ]
    assert ("iban", iban) in detect_pii(f"{iban} IS MINE")


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 300_000} {'7' * 300_000}.1.1 {'9' * 5000}.1.1.1 @ me@example.org"
    assert detect_pii(text) == [("email", "me@example.org")]


def test_redaction_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    texts = [*EDGE_CASE_TEXTS, *["😀 me@192.0.2.1.example, +1 (020) 555-0100."] * 2]
    docs_df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    expected = [(None, "😀 [EMAIL], [PHONE].")] * 2 + [
        *enumerate(text or "" for text in EDGE_CASE_TEXTS)
    ]
    assert collect_sorted(redact_personal_data(docs_df), "doc_id", "text") == expected
    annotated_df = find_personal_data(docs_df.withColumn("spans", F.lit(1)))
    assert annotated_df.columns == [*docs_df.columns, "spans"]
    assert annotated_df.filter("size(spans) > 0").count() == 2
    assert redact_personal_data(docs_df.limit(0)).isEmpty()


def test_personal_data_job_counts_and_hashes_base_spans(spark, medium_data):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, medium_data).collect()
    }
    for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        spans, row = reference_spans(doc["text"]), rows_by_id.pop(doc["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_PII_KINDS
        )
    assert not rows_by_id
