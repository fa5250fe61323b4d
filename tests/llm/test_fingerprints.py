import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_cartesian,
    documents,
    prose,
)
from tests.support import collect_sorted
from tripmill.llm import fingerprints as fp
from tripmill.runtime import create_small_dataframe

LINES = [prose(8, seed) for seed in range(200)]


def evaluate_on_pairs(spark, pairs, build_expr) -> list:
    rows = [(i, *map("\n".join, pair)) for i, pair in enumerate(pairs)]
    df = create_small_dataframe(spark, rows, "no long, a string, b string")
    df = fp.with_fingerprints(fp.with_fingerprints(df, "a", "of_a"), "b", "of_b")
    return [
        value
        for _, value in collect_sorted(df.select("no", build_expr(df).alias("value")))
    ]


def test_fingerprint_equality_matches_multiset_equality(spark):
    base = LINES[:5]
    variants = [
        base[::-1],
        ["", *base, " "],
        base[1:],
        [*base, base[0]],
        [*base[:4], base[4] + "."],
    ]
    is_equal = evaluate_on_pairs(
        spark, [(base, variant) for variant in variants], lambda df: df.of_a == df.of_b
    )
    assert is_equal == [True, True, False, False, False]


def test_incremental_add_and_remove_match_full_recompute(spark):
    def matches_recompute(df):
        combined = fp.fingerprint(F.concat_ws("\n", df.a, df.b))
        return (fp.add_paragraphs(df.of_a, df.b) == combined) & (
            fp.remove_paragraphs(combined, df.a) == df.of_b
        )

    pairs = [(LINES[:3], LINES[2:]), ([], LINES), (LINES, []), (["x"] * 70_000, ["x"])]
    assert evaluate_on_pairs(spark, pairs, matches_recompute) == [True] * 4


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [(LINES[:100], LINES[shift : shift + 100]) for shift in (0, 10, 50, 100)]
    pairs += [([], []), ([], LINES)]
    similarities = evaluate_on_pairs(
        spark, pairs, lambda df: fp.fingerprint_similarity(df.of_a, df.of_b)
    )
    assert similarities == pytest.approx([1, 0.9, 0.5, 0, 1, 0], abs=0.2)
    assert (
        similarities[0] == 1 > similarities[1] > similarities[2] > similarities[3] >= 0
    )


def test_aggregate_fingerprint_matches_concatenated_paragraphs(spark):
    separate_df, concatenated_df = (
        fp.with_fingerprints(documents(spark, texts))
        for texts in (LINES, ["\n".join(LINES)])
    )
    assert collect_sorted(
        fp.aggregate_fingerprints(separate_df, "source")
    ) == collect_sorted(concatenated_df, "source", "fingerprint")


def test_handles_edge_case_and_duplicate_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    fingerprinted_df = fp.with_fingerprints(
        docs.withColumn("fingerprint", F.lit("old"))
    )
    hex_df = fingerprinted_df.select(
        "doc_id", fp.fingerprint_to_hex(F.col("fingerprint")).alias("hex")
    )
    assert_no_python_udf_or_cartesian(hex_df)
    digests = [digest for _, digest in collect_sorted(hex_df)]
    assert digests[::2] == digests[1::2] and digests[:6] == ["0" * 576] * 6
    assert len(set(digests)) == len(EDGE_CASE_TEXTS) - 2 and set(map(len, digests)) == {
        576
    }
    assert fp.with_fingerprints(docs.limit(0)).isEmpty()
