import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted
from tripmill.llm.quality import (
    BASIC_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    RuleLedger,
    get_rule_mask,
    measure,
)
from tripmill.llm.queries import quality_verdicts
from tripmill.llm.texts import fill_null_texts
from tripmill.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text: str) -> dict[str, int]:
    words = tuple(re.findall(WORD_PATTERN, text))
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


TEXT_STRATEGY = st.lists(
    st.sampled_from([*"a😀#\n\n\r\v\x1c ", "a b c d ", "a a a "]), max_size=25
).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
@example(EDGE_CASE_TEXTS)
def test_metrics_match_reference_implementation(texts):
    metrics = measure(fill_null_texts(pa.array(texts)))
    for i, text in enumerate(texts):
        expected = reference_metrics(text or "")
        assert {name: metrics[name][i] for name in expected} == expected


CLEAN_TEXT = prose(80, 0)
# Each text is deliberately constructed to fail the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_short": prose(19, 0),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "abcdefghijkl "),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": CLEAN_TEXT.replace(" ", " 1234 "),
    "repeated_lines": "\n".join(f"{prose(6, i)}\n{prose(7, 'same')}" for i in range(9)),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "mostly_bullets": "\n".join(f"- {prose(12, i)}" for i in range(9)),
    "cut_off_lines": "\n".join(f"{prose(12, i)}..." for i in range(9)),
    "short_lines": CLEAN_TEXT.replace(" ", "\n"),
    "very_long": prose(100_001, 0),
    "insults": f"{CLEAN_TEXT} Idiots!",
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory) -> RuleLedger:
    docs_df = documents(
        spark, [*(FAILING_TEXT_BY_RULE[name] for name in RULES), CLEAN_TEXT]
    )
    path = str(tmp_path_factory.mktemp("ledger") / "entries")
    RuleLedger.write(
        docs_df.withColumns({"failures": F.lit("x"), "n_words": F.lit(-1)}), path
    )
    return RuleLedger.read(spark, path)


def test_each_rule_sets_its_failure_bit(ledger):
    *failure_masks, clean_mask = [
        mask for _, mask in collect_sorted(ledger.entries, "doc_id", "failures")
    ]
    assert clean_mask == 0
    assert [
        name
        for name, mask in zip(RULES, failure_masks)
        if not mask & get_rule_mask([name])
    ] == []


def test_policies_are_increasingly_strict(ledger):
    names = [*RULES, "clean"]
    basic, standard, strict = (
        {names[row.doc_id] for row in ledger.verdicts(policy).filter("kept").collect()}
        for policy in (BASIC_POLICY, STANDARD_POLICY, STRICT_POLICY)
    )
    assert basic == set(names) - set(BASIC_POLICY.fatal)
    assert standard == {"clean", "insults", *STANDARD_POLICY.minor}
    assert strict == {"clean"}


def test_ablation_matches_policy_with_rule_removed(ledger):
    policies = {policy.version: policy for policy in POLICIES}
    ablations = ledger.ablations().collect()
    assert len(ablations) == len(POLICIES) * len(RULES)

    def count_passing_without_rule(row):
        policy = policies[row.policy]
        remaining_rules = {
            severity: set(getattr(policy, severity)) - {row.rule}
            for severity in ("fatal", "minor")
        }
        return F.count_if(replace(policy, **remaining_rules).keeps(F.col("failures")))

    expected_counts = ledger.entries.agg(
        F.array(*map(count_passing_without_rule, ablations))
    ).first()[0]
    assert [row.docs_kept + row.docs_regained for row in ablations] == expected_counts


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = documents(spark, [None, CLEAN_TEXT, CLEAN_TEXT], [None, 1, 1])
    verdicts_df = RuleLedger.write(docs_df).verdicts()
    assert collect_sorted(verdicts_df, "doc_id", "kept") == [
        (None, False),
        (1, True),
        (1, True),
    ]
    empty_ledger = RuleLedger.write(docs_df.limit(0))
    assert empty_ledger.verdicts().isEmpty() and empty_ledger.ablations().isEmpty()


def test_verdicts_agree_with_labels(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    joined_df = (
        quality_verdicts(spark, medium_data)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    assert joined_df.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] > 0.97
