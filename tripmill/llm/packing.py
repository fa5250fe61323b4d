"""Hierarchical packing of documents into sequences of several context lengths.

Each document is split into pieces no longer than the maximum context length, and each piece is
assigned to the smallest *tier* (length bucket) that fits it. Tiers are packed from largest to
smallest. Remaining capacity is filled with the longest pending piece that fits, from the same tier
or a smaller one, and a piece is split only when none fits. As a result, sequences are exactly full,
most documents stay intact, and short documents avoid the attention cost of a long context.
Sequences of the same tier and similar attention cost are then grouped into training steps.

Tokens are packed in the task that encodes them, without a shuffle. The exception is each task's
final incomplete sequence: these leftovers are shuffled and packed together in a second pass.
"""

import bisect
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.texts import iter_text_blocks
from tripmill.llm.tokens import ID_TYPE, Encoder
from tripmill.operators.joins import join_lookup
from tripmill.runtime import ensure_min_parallelism, stage_as_parquet

TIERS = (512, 1024, 2048, 4096)
# A task packs its buffered pieces once the pool reaches this many tokens or pieces.
POOL_TOKENS, POOL_PIECES = 1 << 22, 1 << 16
# Leftovers from this many tasks are packed together, producing at most one padded sequence.
TASKS_PER_LEFTOVER_GROUP = 1024

_INTEGER_COLUMNS = (
    "doc_id",
    "doc_row",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingResult:
    """Packed documents. ``pieces`` has one row per piece, with these columns:

    - ``doc_id``, ``doc_tokens``, and ``doc_row``, which distinguishes input rows with the same ID,
    - ``start`` within the document, ``length``, and ``ids`` as little-endian 32-bit integers,
    - ``sequence_id``, ``offset`` within the sequence, and ``tier``, the padded sequence length.
    """

    pieces: DataFrame
    tiers: tuple[int, ...]

    def steps(self, n_devices: int = 8) -> DataFrame:
        """Assign each sequence to a training step and a device.

        Returns ``sequence_id``, ``tier``, ``attention_cost``, ``step`` and ``device``. A step
        contains sequences from a single tier, with a per-device token budget equal to the largest
        tier. Its sequences have similar cost and are assigned to devices in snake order to balance
        the load. Only the last step of a tier can be incomplete.
        """
        sequences = self.pieces.groupBy("sequence_id", "tier").agg(
            F.sum(F.col("length") * F.col("length")).alias("attention_cost")
        )
        batch_size = f"({n_devices} * ({self.tiers[-1]} div tier))"
        tier_index = (
            F.array_position(F.lit(list(self.tiers)), F.col("tier").cast("int")) - 1
        )
        cycle_position = F.expr(f"place % {batch_size} % {2 * n_devices}")
        return _rank_by_cost(sequences).select(
            *sequences.columns,
            (F.expr(f"place div {batch_size}") * len(self.tiers) + tier_index).alias(
                "step"
            ),
            F.least(cycle_position, 2 * n_devices - 1 - cycle_position).alias("device"),
        )

    def scheduled_pieces(self, n_devices: int = 8) -> DataFrame:
        """Join each piece with the ``step`` and ``device`` of its sequence."""
        schedule = self.steps(n_devices).select("sequence_id", "step", "device")
        return join_lookup(self.pieces, schedule, ["sequence_id"], "offset")


def pack_documents(
    docs: DataFrame, encoder: Encoder, tiers: Sequence[int] = TIERS
) -> PackingResult:
    """Tokenize ``text`` without truncation and pack the token IDs into sequences.

    Each token belongs to exactly one piece. Null or empty text produces only the EOS token. Every
    row is packed, including those with a null or duplicate ``doc_id``, and other columns are
    ignored. Empty input produces no pieces. Sequences combine nearby rows of ``docs``, so shuffle
    the input first for a random mix. The pieces are materialized in the shared directory so that
    all later reads see the same result.
    """
    tiers = tuple(sorted(set(tiers)))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be positive context sizes")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = from_arrow_schema(_PIECE_SCHEMA)
    pack_fn = partial(_pack_partition, encoder=encoder, tiers=tiers)
    packed = stage_as_parquet(ensure_min_parallelism(docs).mapInArrow(pack_fn, schema))
    leftovers = (
        packed.where("tier IS NULL")
        .withColumn(
            "group", F.expr(f"shiftright(doc_row, 32) div {TASKS_PER_LEFTOVER_GROUP}")
        )
        .groupBy("group")
        .applyInArrow(lambda table: _pack_leftovers(table, tiers), schema)
    )
    return PackingResult(
        packed.where("tier IS NOT NULL").unionByName(stage_as_parquet(leftovers)), tiers
    )


def _rank_by_cost(sequences: DataFrame) -> DataFrame:
    """Add a zero-based cost rank within each tier, using a global sort and partition offsets."""
    sorted_sequences = stage_as_parquet(
        sequences.orderBy("tier", "attention_cost", "sequence_id").withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    running_count = F.sum(F.count("*")).over(Window.partitionBy("tier").orderBy("part"))
    offsets = sorted_sequences.groupBy("tier", "part").agg(
        (running_count - F.max("row") - 1).alias("shift")
    )
    with_offsets = join_lookup(
        sorted_sequences, offsets, ["tier", "part"], "sequence_id"
    )
    return with_offsets.withColumn("place", F.col("row") + F.col("shift"))


class _Piece(NamedTuple):
    doc_id: int | None
    doc_row: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "_Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:end])


class _PiecePool:
    """A buffer of pending pieces, with one FIFO queue per piece length."""

    def __init__(self):
        self.lengths: list[int] = []
        self.waiting: dict[int, deque[_Piece]] = defaultdict(deque)
        self.n_tokens = self.n_pieces = 0

    def add(self, piece: _Piece) -> None:
        length = len(piece.ids)
        if not self.waiting[length]:
            bisect.insort(self.lengths, length)
        self.waiting[length].append(piece)
        self.n_tokens += length
        self.n_pieces += 1

    def take(self, capacity: int) -> _Piece:
        """Pop the longest piece that fits. If none fits, split the shortest and requeue its tail."""
        index = max(bisect.bisect_right(self.lengths, capacity) - 1, 0)
        length = self.lengths[index]
        piece = self.waiting[length].popleft()
        if not self.waiting[length]:
            del self.lengths[index]
        self.n_tokens -= length
        self.n_pieces -= 1
        if length <= capacity:
            return piece
        self.add(piece.part(capacity))
        return piece.part(0, capacity)

    def fill(self, capacity: int) -> list[_Piece]:
        sequence = []
        while capacity:
            sequence.append(self.take(capacity))
            capacity -= len(sequence[-1].ids)
        return sequence

    def full_sequences(
        self, tiers: Sequence[int]
    ) -> Iterator[tuple[int, list[_Piece]]]:
        """Yield full sequences at the tier of the longest piece while enough tokens remain."""
        while self.lengths:
            tier = tiers[bisect.bisect_left(tiers, self.lengths[-1])]
            if self.n_tokens < tier:
                return
            yield tier, self.fill(tier)


def _pack_sequences(
    documents: Iterable[_Piece], tiers: Sequence[int], leftover_tier: int | None
) -> Iterator[tuple[int | None, list[_Piece]]]:
    """Yield ``(tier, pieces)`` for each full sequence, then any remainder with ``leftover_tier``."""
    pool = _PiecePool()
    for document in documents:
        for start in range(0, len(document.ids), tiers[-1]):
            pool.add(document.part(start, start + tiers[-1]))
        if pool.n_tokens >= POOL_TOKENS or pool.n_pieces >= POOL_PIECES:
            yield from pool.full_sequences(tiers)
    yield from pool.full_sequences(tiers)
    if pool.n_tokens:
        yield leftover_tier, pool.fill(pool.n_tokens)


def _to_record_batches(sequences: Iterable, first_id: int) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, (tier, pieces) in enumerate(sequences, first_id):
            offset = 0
            for *metadata, ids in pieces:
                yield *metadata, len(ids), sequence_id, offset, tier, ids.tobytes()
                offset += len(ids)

    for rows in batched(iter_rows(), 1024):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    row_ids = count(first_id)

    def encode_documents() -> Iterator[_Piece]:
        for docs in iter_text_blocks(batches):
            ids, offsets = encoder.encode(docs["text"])
            for doc_id, token_ids in zip(
                docs["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield _Piece(doc_id, next(row_ids), len(token_ids), 0, token_ids)

    return _to_record_batches(
        _pack_sequences(encode_documents(), tiers, None), first_id
    )


def _pack_leftovers(table: pa.Table, tiers: Sequence[int]) -> pa.Table:
    pieces = [
        _Piece(
            *(row[name] for name in _Piece._fields[:-1]),
            np.frombuffer(row["ids"], ID_TYPE),
        )
        for row in table.sort_by(
            [("doc_row", "ascending"), ("start", "ascending")]
        ).to_pylist()
    ]
    # Avoid ID collisions by using the upper half of a task's range, which the task never reaches.
    first_id = table["group"][0].as_py() << 32 | 1 << 31
    return pa.Table.from_batches(
        _to_record_batches(_pack_sequences(pieces, tiers, tiers[-1]), first_id)
    )
