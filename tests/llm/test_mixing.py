import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udf_or_cartesian,
    documents,
)
from tests.support import collect_sorted
from tripmill.llm.mixing import (
    mix_sources,
    poisson_quantile,
    poisson_table,
    compute_sampling_rates,
)
from tripmill.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 8100 + ["books"] * 900 + [None] * 400 + ["rare"] * 4
    rows = [
        (doc_id, "text", None, source, None) for doc_id, source in enumerate(sources)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def reference_poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    cases = [
        (r, u)
        for r in (0.0, 0.01, 1.0, 7.5, 130.0, 5000.0)
        for u in (1e-9, 0.3, 0.5, 0.999999)
    ]
    df = create_small_dataframe(spark, cases, "rate double, level double")
    lookup_df = df.withColumn("table", poisson_table(F.col("rate")))
    counts = lookup_df.select(
        "rate", "level", poisson_quantile(F.col("table"), F.col("level")).alias("n")
    )
    assert collect_sorted(counts) == [
        (*case, reference_poisson_quantile(*case)) for case in cases
    ]


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = dict(collect_sorted(compute_sampling_rates(docs), "source", "share"))
    sqrt_sizes = {"web": 90, "books": 30, None: 20, "rare": 2}
    assert shares == pytest.approx(
        {source: sqrt_size / 142 for source, sqrt_size in sqrt_sizes.items()}
    )


def test_mix_matches_source_weights_and_is_shuffled(docs):
    mixed = mix_sources(docs, {"web": 2, None: 1, "rare": 1, "absent": 9}, epochs=2)
    assert_no_python_udf_or_cartesian(mixed)
    rows = mixed.collect()
    expected = {"web": 9404, None: 4702, "rare": 4702}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.05)
    first_tenth = Counter(
        row.source for row in rows[: len(rows) // 10] for _ in range(10)
    )
    assert first_tenth == pytest.approx(expected, rel=0.2)
    copy_counts = Counter(row.doc_id for row in rows)
    expected_copies = [
        (doc_id, i) for doc_id, n in sorted(copy_counts.items()) for i in range(n)
    ]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == expected_copies
    unsampled_fraction = sum(doc_id not in copy_counts for doc_id in range(8100)) / 8100
    assert unsampled_fraction == pytest.approx(math.exp(-9404 / 8100), abs=0.02)


def test_sampling_is_deterministic_for_a_given_seed(docs):
    def collect_sample(df, **options):
        return mix_sources(df, **options).select("doc_id", "copy").collect()

    baseline = collect_sample(docs)
    assert (
        baseline == collect_sample(docs.repartition(5)) != collect_sample(docs, seed=1)
    )
    assert set(baseline) < set(collect_sample(docs, epochs=1.5))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, [None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    extra_columns = {
        name: F.lit("mine") for name in ("aside_0", "key", "n", "rate", "size", "copy")
    }
    mixed = mix_sources(docs.withColumns(extra_columns), epochs=20)
    assert mixed.columns == [*docs.columns, *extra_columns, "shuffle_key"]
    assert set(collect_sorted(mixed, *docs.columns)) == set(collect_sorted(docs))
    assert set(Counter(collect_sorted(mixed, "doc_id", "copy", "n")).values()) == {2}
    assert (
        mix_sources(docs.limit(0)).isEmpty()
        and mix_sources(docs, {"absent": 1}).isEmpty()
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
