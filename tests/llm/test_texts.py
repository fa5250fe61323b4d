"""Tests that per-text results do not depend on how a batch is split into blocks."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import prose
from tripmill.llm.jaccard.shingles import build_shingle_sets
from tripmill.llm.pii import find_spans
from tripmill.llm.quality import measure
from tripmill.llm.texts import BLOCK_BYTES, fill_null_texts, iter_text_blocks


def test_blocks_respect_size_limits_and_cover_all_rows():
    texts = ["x" * (BLOCK_BYTES // 3)] * 4 + ["y" * 2 * BLOCK_BYTES] + [None] * 7
    blocks = list(iter_text_blocks([pa.record_batch({"text": texts})], max_rows=5))
    assert [len(block) for block in blocks] == [3, 1, 1, 5, 2]
    assert pa.Table.from_batches(blocks)["text"].to_pylist() == texts


@pytest.mark.parametrize(
    "compute", [lambda texts: build_shingle_sets(texts, 5), measure, find_spans]
)
def test_sliced_and_copied_arrays_produce_same_results(compute):
    # The email addresses are synthetic.
    batch = pa.record_batch(
        {"text": [f"A{i}@example.org {prose(30, i)}" for i in range(40)]}
    )
    for block in iter_text_blocks([batch], max_rows=7):
        copied = pa.array(block["text"].to_pylist())
        np.testing.assert_equal(
            compute(fill_null_texts(block["text"])), compute(fill_null_texts(copied))
        )
