"""End-to-end tests for the corpus pipeline. The documents and email address are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, prose
from tests.support import collect_sorted
from tripmill.runtime import create_small_dataframe, stage_as_parquet


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [(i, prose(80, i), "aa", f"source{i % 7 > 0}", None) for i in range(60)]
    rows += [
        (60, None, "aa", None, None),
        (61, "123 !", None, None, None),
        (62, prose(80, 0, "αλ φα βη τα"), None, None, None),
        (63, prose(80, 5) + " tail", "aa", None, None),
        (64, prose(80, "own") + " me@example.org", None, None, 1),
        (65, prose(9000, "long"), "aa", None, None),
        rows[0],
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "score", F.lit("mine")
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_as_parquet(stage(spark, results[-1], "unused")))
    _, lang_filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    retained_ids = [0, *range(60), 63, 64, 65]
    assert collect_sorted(lang_filtered_df, "doc_id", "lang", "score") == [
        (doc_id, "aa", "mine") for doc_id in retained_ids
    ]
    assert collect_sorted(deduplicated_df, "doc_id") == list(zip([*range(60), 64, 65]))
    texts = dict(collect_sorted(deduplicated_df, "doc_id", "text")) | {
        64: prose(80, "own") + " [EMAIL]"
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars") == expected
    assert set(collect_sorted(mixed_df)) < set(collect_sorted(redacted_df))
    sample_counts = Counter(collect_sorted(mixed_df, "doc_id"))
    assert (
        Counter(collect_sorted(packed_df.filter("start = 0"), "doc_id"))
        == sample_counts
    )
    assert max(sample_counts.values()) > 1


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
