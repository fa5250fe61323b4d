"""Sort each document's shingles in a corpus-wide frequency order, rarest first.

Each block of documents sends its distinct shingles to hash buckets. A bucket counts them and returns
only those found in multiple documents. Unique shingles cannot contribute to an intersection, so only
their count is kept. Shingles are shuffled in packed arrays, at eight bytes each, and a bucket
receives a shingle at most once per block regardless of its frequency.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.texts import (
    Parts,
    to_list_array,
    fill_null_texts,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    iter_text_blocks,
)
from tripmill.runtime import ensure_min_parallelism

# Bit width of a shingle hash. The higher bits store the logarithm of its frequency.
SHINGLE_BITS = 57
# An entry packs a shingle's low bits (the bucket id supplies the rest) and a payload: the index of
# the only document in the block with that shingle, or SEVERAL plus the count of such documents.
ENTRY_BITS, NOTE_BITS, SEVERAL = 48, 16, 1 << 15
TEXT_BYTES_PER_BUCKET = 16 << 20

_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "entries": pa.list_(pa.int64()),
        "log_frequencies": pa.list_(pa.int8()),
        "roster": pa.list_(pa.list_(pa.int64())),
    }
)


def min_overlap(size, percent: int):
    """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
    return (size * percent + 99) // 100


def rank_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and sorted ``shared`` shingles.

    ``shared`` is empty if there are too few shared shingles to meet the similarity threshold.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(
        SHINGLE_BITS - ENTRY_BITS, (text_bytes // TEXT_BYTES_PER_BUCKET).bit_length()
    )
    shift = SHINGLE_BITS - bucket_bits
    return (
        # Sort so that a retried task produces the same blocks.
        ensure_min_parallelism(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_emit_shingle_messages, width=width, shift=shift),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("block")
        .applyInArrow(
            lambda messages: _assemble_documents(messages, percent, shift),
            "doc_id long, size long, shared array<long>",
        )
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle, text index) pairs as two parallel arrays."""
    words = Parts.words(pc.ascii_lower(fill_null_texts(texts)))
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.offsets[:-1], n_windows)
    shingles = (
        words.window_hashes(width)[starts] >> np.uint64(64 - SHINGLE_BITS)
    ).view(np.int64)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = words.owners[starts][order]
    distinct_mask = run_start_mask(shingles, doc_indices)
    return shingles[distinct_mask], doc_indices[distinct_mask]


def _build_messages(n_rows: int, **columns) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _MESSAGE_SCHEMA
    }
    return pa.table(null_columns | columns, _MESSAGE_SCHEMA)


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal keys, and the run offsets."""
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.append(starts, len(keys))


def _unpack_messages(
    messages: pa.Table, sender_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries and the bucket or block id of each entry's message."""
    entry_lists = messages["entries"].combine_chunks()
    sender_ids = messages[sender_col].to_numpy()[
        entry_lists.value_parent_indices().to_numpy()
    ]
    return entry_lists.flatten().to_numpy(), sender_ids


def _extract_payloads(entries: np.ndarray) -> np.ndarray:
    return entries & ((1 << NOTE_BITS) - 1)


def _emit_shingle_messages(
    batches: Iterator[pa.RecordBatch], width: int, shift: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's per-bucket messages, plus metadata (``roster``) routed back to it."""
    for block_index, docs in enumerate(iter_text_blocks(batches)):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        shingles, doc_indices = build_shingle_sets(docs["text"], width)
        sizes = np.bincount(doc_indices, minlength=len(docs))
        has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)[doc_indices]
        shingles = shingles[has_id]
        doc_indices = doc_indices[has_id]

        distinct_shingles, offsets = _find_runs(shingles)
        counts = np.diff(offsets)
        payloads = np.where(counts == 1, doc_indices[offsets[:-1]], SEVERAL + counts)
        buckets, bucket_offsets = _find_runs(distinct_shingles >> shift)
        yield from _build_messages(
            len(buckets),
            bucket=buckets,
            block=np.full(len(buckets), block_id),
            entries=to_list_array(
                distinct_shingles << NOTE_BITS | payloads, bucket_offsets
            ),
        ).to_batches()

        is_repeated = np.repeat(counts > 1, counts)
        block_metadata = [
            docs["doc_id"].to_pylist(),
            sizes,
            shingles[is_repeated],
            doc_indices[is_repeated],
        ]
        yield from _build_messages(
            1, bucket=[~block_id], block=[block_id], roster=[block_metadata]
        ).to_batches()


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Return each block's entries and log frequencies for shingles found in multiple documents."""
    if messages["roster"][0].is_valid:
        return messages
    entries, blocks = _unpack_messages(messages, "block")
    _, shingle_indices = np.unique(entries >> NOTE_BITS, return_inverse=True)
    doc_frequencies = np.bincount(
        shingle_indices, np.maximum(_extract_payloads(entries) - SEVERAL, 1)
    )[shingle_indices]
    is_shared = doc_frequencies > 1
    blocks, block_offsets = _find_runs(blocks[is_shared])
    return _build_messages(
        len(blocks),
        bucket=np.full(len(blocks), messages["bucket"][0].as_py()),
        block=blocks,
        entries=to_list_array(entries[is_shared], block_offsets),
        log_frequencies=to_list_array(
            np.frexp(doc_frequencies[is_shared])[1].astype(np.int8), block_offsets
        ),
    )


def _assemble_documents(messages: pa.Table, percent: int, shift: int) -> pa.Table:
    """Build the sorted shared shingles of each document in a block from the bucket responses."""
    doc_ids, *metadata_arrays = (
        part.values for part in messages["roster"].drop_null()[0]
    )
    sizes, repeated_shingles, repeated_doc_indices = (
        part.to_numpy() for part in metadata_arrays
    )
    responses = messages.filter(messages["entries"].is_valid()).sort_by("bucket")
    entries, buckets = _unpack_messages(responses, "bucket")
    shingles = buckets << shift | (entries >> NOTE_BITS) & ((1 << ENTRY_BITS) - 1)
    log_frequencies = responses["log_frequencies"].combine_chunks().flatten().to_numpy()
    sort_keys = log_frequencies.astype(np.int64) << SHINGLE_BITS | shingles

    is_single_doc = _extract_payloads(entries) < SEVERAL
    doc_indices = np.concatenate(
        [_extract_payloads(entries)[is_single_doc], repeated_doc_indices]
    )
    sort_keys = np.concatenate(
        [
            sort_keys[is_single_doc],
            sort_keys[np.searchsorted(shingles, repeated_shingles)],
        ]
    )
    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    can_match = n_shared >= min_overlap(sizes, percent)
    sort_keys = sort_keys[can_match[doc_indices]]
    doc_indices = doc_indices[can_match[doc_indices]]
    shared = to_list_array(
        sort_keys[np.lexsort((sort_keys, doc_indices))],
        lengths_to_offsets(n_shared * can_match),
    )
    return pa.table({"doc_id": doc_ids, "size": sizes, "shared": shared})
