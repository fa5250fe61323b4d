import json
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bytes_to_ids,
    documents,
    prose,
    reference_token_ids,
)
from tests.support import collect_sorted
from tripmill.llm.queries import token_files
from tripmill.llm.token_files import ShardReader, TokenFiles
from tripmill.llm.tokens import Encoder, resolve_tokenizer_path

TOKENIZER_NAME = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r'.,!sSd1éÀ×÷ßµΣİ中\x00\x1c\x85\xa0 ́",
    " ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark) -> Encoder:
    return Encoder(spark, resolve_tokenizer_path(TOKENIZER_NAME), 2)


@pytest.fixture(
    scope="module", params=[TOKENIZER_NAME, "word_bpe_49k.json", "prefix space"]
)
def both_encoders(spark, request, tmp_path_factory) -> tuple[Encoder, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    if request.param == "prefix space":
        # This variant special-cases the start of a text, so it cannot encode word by word.
        config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_NAME)).read_bytes())
        config["pre_tokenizer"]["add_prefix_space"] = True
        path = str(tmp_path_factory.mktemp("tokenizer") / "variant.json")
        Path(path).write_text(json.dumps(config))
    return Encoder(spark, path, 2), Tokenizer.from_file(path)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_round_trip_orders_documents_by_id(spark, encoder, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(prose(40 * i, i) for i in range(30)), "twice", "twice"]
    doc_ids = [None, -(2**63), *range(len(texts) - 4), 2**63 - 1, 2**63 - 1]
    docs_df = documents(spark, texts[::-1], doc_ids[::-1]).withColumn(
        "origin", F.lit("x")
    )
    output_dir = tmp_path / "with space"
    TokenFiles.write(docs_df, str(output_dir), encoder, chunk_ids=100)
    (output_dir / "shard-of-a-lost-attempt.planes").write_bytes(b"cut off")

    rows = TokenFiles(spark, str(output_dir)).documents().orderBy("start").collect()
    expected = reference_token_ids(TOKENIZER_NAME, texts)
    assert [(row.doc_id, bytes_to_ids(row.ids)) for row in rows] == list(
        zip(doc_ids, expected)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    with pytest.raises(FileExistsError):
        TokenFiles.write(docs_df, str(output_dir), encoder)


def test_shards_are_compressed_seekable_and_checksummed(spark, encoder, tmp_path):
    texts = [prose(20_000, 0)]
    shard = (
        TokenFiles.write(documents(spark, texts), str(tmp_path), encoder, 4096)
        .manifest()
        .first()
    )
    ids = list(chain(*reference_token_ids(TOKENIZER_NAME, texts)))
    data = (tmp_path / shard.file).read_bytes()
    assert shard.n_bytes == len(data) < 2 * len(ids)

    # Deliberately corrupt the first chunk. Reads of other chunks should be unaffected.
    reader = ShardReader(
        pa.BufferReader(data[:500] + bytes([data[500] ^ 1]) + data[501:])
    )
    for start, end in [(4096, 8192), (5000, 5001), (8000, len(ids))]:
        assert reader.read(start, end).tolist() == ids[start:end]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 10)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(data[:-3]))


def test_empty_input_produces_no_shards(spark, encoder, tmp_path):
    assert (
        TokenFiles.write(documents(spark, []), str(tmp_path), encoder)
        .documents()
        .isEmpty()
    )


def test_token_files_job_matches_reference_tokenizer(spark, small_data):
    docs = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = reference_token_ids(TOKENIZER_NAME, docs["text"])
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in ids]
    expected = zip(
        docs["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted(token_files(spark, small_data)) == list(expected)
