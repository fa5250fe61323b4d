import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bytes_to_ids,
    documents,
    prose,
    reference_token_ids,
)
from tests.support import collect_sorted
from tripmill.llm.packing import pack_documents
from tripmill.llm.queries import packed_sequences
from tripmill.llm.tokens import Encoder, resolve_tokenizer_path

TOKENIZER_NAME = "word_bpe_49k.json"
TIERS = (64, 128, 256)
TEXTS = [prose(int(random.Random(i).lognormvariate(2.8, 1)), i) for i in range(1500)]
TEXTS += EDGE_CASE_TEXTS * 2
DOC_IDS = [*range(1500), *[None, 7] * len(EDGE_CASE_TEXTS)]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(TOKENIZER_NAME), 2)


@pytest.fixture(scope="module")
def packing(spark, encoder):
    return pack_documents(
        documents(spark, TEXTS, DOC_IDS).withColumn("tier", F.lit(1)), encoder, TIERS
    )


def group_rows(rows, group_key: str, sort_key: str) -> list[list]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return list(groups.values())


def assert_contiguous(pieces: list, offset_col: str) -> int:
    *starts, total = accumulate((piece["length"] for piece in pieces), initial=0)
    assert [piece[offset_col] for piece in pieces] == starts
    return total


def test_each_token_belongs_to_exactly_one_piece(packing):
    reconstructed = Counter()
    for pieces in group_rows(packing.pieces.collect(), "doc_row", "start"):
        assert assert_contiguous(pieces, "start") == pieces[0].doc_tokens
        reconstructed[
            pieces[0].doc_id, *bytes_to_ids(b"".join(piece.ids for piece in pieces))
        ] += 1
    assert reconstructed == Counter(
        (doc_id, *ids)
        for doc_id, ids in zip(DOC_IDS, reference_token_ids(TOKENIZER_NAME, TEXTS))
    )


def test_sequences_are_full_and_most_documents_are_not_split(packing):
    rows = packing.pieces.collect()
    sequences = group_rows(rows, "sequence_id", "offset")
    sizes = [
        (pieces[0].tier, assert_contiguous(pieces, "offset")) for pieces in sequences
    ]
    assert {tier for tier, _ in sizes} == set(TIERS)
    assert [tier for tier, size in sizes if size != tier] in ([], [TIERS[-1]])
    assert all(size <= tier for tier, size in sizes)
    assert any(row.tier == TIERS[-1] and row.doc_tokens <= TIERS[0] for row in rows)
    first_pieces = [
        row for row in rows if row.start == 0 and row.doc_tokens <= TIERS[-1]
    ]
    assert sum(row["length"] == row.doc_tokens for row in first_pieces) > 0.7 * len(
        first_pieces
    )


def test_steps_balance_tokens_and_attention_cost_across_devices(packing):
    steps = group_rows(packing.steps(n_devices=4).collect(), "step", "device")
    assert all(len({row.tier for row in step}) == 1 for step in steps)
    full_steps = [step for step in steps if len(step) * step[0].tier == 4 * TIERS[-1]]
    assert len(full_steps) >= len(steps) - len(TIERS)
    busy_time = idle_time = 0
    for devices in (group_rows(step, "device", "sequence_id") for step in full_steps):
        assert [len(batch) * batch[0].tier for batch in devices] == [TIERS[-1]] * 4
        costs = [sum(row.attention_cost for row in batch) for batch in devices]
        busy_time = busy_time + sum(costs)
        idle_time = idle_time + 4 * max(costs) - sum(costs)
    assert idle_time < 0.02 * busy_time


def test_handles_single_null_document_and_empty_input(spark, encoder):
    single_result = pack_documents(documents(spark, [None]), encoder)
    assert collect_sorted(single_result.pieces, "length", "offset", "tier") == [
        (1, 0, 4096)
    ]
    empty_result = pack_documents(documents(spark, []), encoder)
    assert empty_result.pieces.isEmpty() and empty_result.steps().isEmpty()


def test_packed_sequences_job_checksums_all_tokens(spark, small_data):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    token_ids = dict(
        zip(docs["doc_id"], reference_token_ids(TOKENIZER_NAME, docs["text"]))
    )
    rows = packed_sequences(spark, small_data).collect()
    assert sum(row["length"] for row in rows) == sum(map(len, token_ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row["length"]], "<u4")
        )
