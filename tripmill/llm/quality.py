"""Rule-based quality filtering: metrics are computed once, and policies read a failure bitmask.

The ledger stores each document's metrics and one bit per failed rule. A policy is a pair of
bitmasks, so changing it does not require rescanning the text. The effect of removing any rule can
be computed from the document counts per failure bitmask.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.texts import (
    Parts,
    ranges,
    run_start_mask,
    run_sums,
    with_text_columns,
)
from tripmill.runtime import new_folder, ensure_min_parallelism

REPEAT_WINDOW = 8
# Common English insults.
INSULTS = (
    "disgusting",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "stupid",
    "worthless",
)

# Metrics that count the words or lines matching an RE2 pattern.
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_shouted_words": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "n_insults": rf"(?i)^\W*({'|'.join(INSULTS)})s?\W*$",
}
_LINE_PATTERNS = {
    "n_lines": r"[^\x20\x09-\x0D]",
    "n_bullet_lines": r"^\s*[-*•‣◦]\s",
    "n_cut_off_lines": r"(\.\.\.|…)\s*$",
}
MEASUREMENTS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_stutters",
    ),
    *("dup_line_chars", *_WORD_PATTERNS, *_LINE_PATTERNS),
)

# Failure condition for each rule. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * (word_chars + n_words)",
    "stutter": "100 * n_stutters > 25 * n_words",
    "shouting": "100 * n_shouted_words > 40 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
    "short_lines": "n_words < 4 * n_lines",
    "very_long": "n_words > 100000",
    "insults": "n_insults > 0",
}


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raise ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        n_minor = F.bit_count(failures.bitwiseAND(get_rule_mask(self.minor)))
        return (failures.bitwiseAND(get_rule_mask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASIC_POLICY = Policy("1-basic", ("too_short", "repeated_passages"))
STANDARD_POLICY = Policy(
    "2-standard",
    (
        *BASIC_POLICY.fatal,
        "odd_word_length",
        "symbols",
        "few_letters",
        "stutter",
        "shouting",
    ),
    ("repeated_lines", "mostly_bullets", "cut_off_lines", "short_lines", "very_long"),
)
STRICT_POLICY = Policy(
    "3-strict", (*STANDARD_POLICY.fatal, "insults"), STANDARD_POLICY.minor, tolerated=0
)
POLICIES = (BASIC_POLICY, STANDARD_POLICY, STRICT_POLICY)


@dataclass(frozen=True)
class RuleLedger:
    """Rule results. ``entries`` has one row per document: ``doc_id``, metrics and ``failures``."""

    entries: DataFrame

    @classmethod
    def write(cls, docs: DataFrame, path: str | None = None) -> "RuleLedger":
        """Evaluate all rules on each full ``text`` and write to ``path`` or the shared directory.

        Null text is treated as empty and fails ``too_short``. Every row gets an entry, including
        those with a null or duplicate ``doc_id``. Other columns are ignored. Empty input produces
        an empty ledger.
        """
        schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
        metrics = with_text_columns(
            ensure_min_parallelism(docs.select("doc_id", "text")), measure, schema
        )
        mask_expr = " | ".join(
            f"if({expr}, {get_rule_mask([name])}L, 0L)" for name, expr in RULES.items()
        )
        path = path or new_folder(docs.sparkSession, "rule-ledger")
        metrics.selectExpr(
            "doc_id", *MEASUREMENTS, f"{mask_expr} AS failures"
        ).write.parquet(path)
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "RuleLedger":
        return cls(spark.read.parquet(path))

    def verdicts(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Return the entries with a ``kept`` flag and the ``policy`` version that was applied."""
        return self.entries.withColumns(
            {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
        )

    def ablations(self, policies: Sequence[Policy] = POLICIES) -> DataFrame:
        """Count, per policy and rule, the failing documents and what removing the rule recovers."""
        counts_by_mask = self.entries.groupBy("failures").agg(
            F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
        )
        failures = F.col("failures")
        rule_bit = F.expr("shiftleft(1L, place)")
        rules = F.posexplode(F.lit(list(RULES))).alias("place", "rule")
        outcomes = [
            F.struct(
                F.lit(policy.version).alias("policy"),
                policy.keeps(failures).alias("kept"),
                policy.keeps(failures.bitwiseAND(F.bitwise_not(rule_bit))).alias(
                    "kept_without"
                ),
            )
            for policy in policies
        ]

        def sum_if(column: str, condition: Column) -> Column:
            return F.sum(F.when(condition, F.col(column)).otherwise(0))

        is_regained = F.col("kept_without") & ~F.col("kept")
        return (
            counts_by_mask.select("*", rules)
            .select("*", F.inline(F.array(*outcomes)))
            .groupBy("policy", "rule")
            .agg(
                sum_if("n_docs", F.col("kept")).alias("docs_kept"),
                sum_if("n_docs", failures.bitwiseAND(rule_bit) != 0).alias(
                    "docs_failing"
                ),
                sum_if("n_docs", is_regained).alias("docs_regained"),
                sum_if("n_words", is_regained).alias("words_regained"),
            )
        )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute quality metrics for a block of texts. Patterns run once per distinct word or line."""
    words = Parts.words(texts)
    lines = Parts.lines(texts)
    pattern_counts = {
        name: parts.total(pc.match_substring_regex(parts.distinct, pattern))
        for parts, patterns in ((words, _WORD_PATTERNS), (lines, _LINE_PATTERNS))
        for name, pattern in patterns.items()
    }
    has_word = np.asarray(
        pc.match_substring_regex(lines.distinct, _LINE_PATTERNS["n_lines"])
    )
    sorted_codes = lines.codes[np.lexsort((lines.codes, lines.owners))]
    is_dup = ~run_start_mask(lines.owners, sorted_codes) & has_word[sorted_codes]
    line_chars = pc.utf8_length(lines.distinct).to_numpy()[sorted_codes]
    return pattern_counts | {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, r"[#*$%&|<>]")
        ),
        "n_dup_lines": run_sums(is_dup, lines.offsets),
        "dup_line_chars": run_sums(is_dup * line_chars, lines.offsets),
        "n_repeat_words": run_sums(_in_repeated_window(words), words.offsets),
        "n_stutters": run_sums(
            ~run_start_mask(words.owners, words.codes), words.offsets
        ),
    }


def _in_repeated_window(words: Parts) -> np.ndarray:
    """Return a mask of words covered by an n-gram that occurs more than once in the same text."""
    starts = ranges(words.offsets[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0))
    # Add the text index so that identical n-grams in different texts get different keys.
    keys = (words.window_hashes(REPEAT_WINDOW) + words.owners.astype(np.uint64))[starts]
    order = np.argsort(keys)
    is_dup = ~run_start_mask(keys[order])
    repeated_starts = starts[order[is_dup | np.roll(is_dup, -1)]]
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
