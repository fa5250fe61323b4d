"""Storage of token IDs in binary shards of compressed byte planes, sorted by ascending ``doc_id``.

A shard's token IDs are split into fixed-size chunks. Each chunk is transposed into four planes, one
per byte of an ID, and each plane is stored as a checksummed Zstandard frame. With a small
vocabulary, the high-order planes compress to almost nothing, and each of the others is
entropy-coded with its own statistics. The frames are followed by a footer containing:

- the chunk index: the end offset of each frame, allowing random access to any token range,
- the IDs and lengths of the shard's documents.

The footer is a single Arrow record. The file ends with the footer's 8-byte offset and ``MAGIC``.

The ``manifest`` Parquet table lists the shards and is written last. Each task attempt writes to
unique file names, so orphaned files from a lost executor are never listed or read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.texts import lengths_to_offsets, run_start_mask, iter_text_blocks
from tripmill.llm.tokens import ID_TYPE, Encoder, ids_to_bytes
from tripmill.operators.ordering import running_totals
from tripmill.runtime import stage_as_parquet
from tripmill.sources.files import Folder

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 16
SHARD_IDS = 1 << 26
TEXT_BYTES_PER_TASK = 32 << 20
IDS_PER_READ = 1 << 20

_N_BYTE_PLANES = ID_TYPE.itemsize
_SHARD_SCHEMA = "shard long, file string, n_docs long, n_ids long, n_bytes long"


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token shards. It must be accessible to Spark and Arrow on every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        chunk_ids: int = CHUNK_IDS,
        shard_ids: int = SHARD_IDS,
    ) -> "TokenFiles":
        """Tokenize ``text`` without truncation and write the token IDs to ``folder``.

        The directory must not already contain a manifest. Null or empty text produces only the EOS
        token. Rows with a null ``doc_id`` sort first, and rows with a duplicate ``doc_id`` are all
        written, ordered by text hash. Other columns are ignored. Empty input produces an empty
        manifest.
        """
        spark = docs.sparkSession
        target = Folder(spark, folder)
        if (target / "manifest").exists():
            raise FileExistsError(f"{folder} already holds token files")
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_partitions = max(
            spark.sparkContext.defaultParallelism, text_bytes // TEXT_BYTES_PER_TASK
        )
        write_shards = partial(
            _write_shards,
            uri=target.uri(),
            encoder=encoder,
            chunk_ids=chunk_ids,
            shard_ids=shard_ids,
        )
        # The source partition ID breaks ties so that duplicate rows can span range partitions.
        sorted_docs = docs.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(n_partitions, "doc_id", F.xxhash64("text"), "origin")
        sorted_docs = sorted_docs.drop("origin").sortWithinPartitions(
            "doc_id", F.xxhash64("text")
        )
        shards = stage_as_parquet(sorted_docs.mapInArrow(write_shards, _SHARD_SCHEMA))
        manifest = running_totals(shards, "shard", {"start": F.col("n_ids")})
        manifest.write.parquet((target / "manifest").path)
        return cls(spark, target.path)

    def manifest(self) -> DataFrame:
        """Read the manifest: one row per shard, with its global token offset in ``start``."""
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Read all shards into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit integers)."""
        shards = self.manifest()
        return shards.repartition(max(1, shards.count())).mapInArrow(
            partial(_read_shards, uri=Folder(self.spark, self.folder).uri()),
            "doc_id long, start long, n_tokens long, ids binary",
        )


class _ShardWriter:
    """Appends documents to a new shard, buffering less than one chunk of tokens between calls."""

    def __init__(self, uri: str, shard: int, chunk_ids: int):
        filesystem, folder = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(folder)
        self.shard, self.chunk_ids = shard, chunk_ids
        self.name = f"shard-{shard:016x}-{uuid.uuid4().hex[:12]}.planes"
        self.stream = filesystem.open_output_stream(f"{folder}/{self.name}")
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.waiting = np.empty(0, ID_TYPE)
        self.n_ids = 0
        self.frame_ends = []
        self.doc_ids = []
        self.lengths = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids.append(pa.concat_arrays([doc_ids]))
        self.lengths.append(np.diff(offsets))
        self.n_ids += len(token_ids)
        self.waiting = np.concatenate([self.waiting, token_ids])
        while len(self.waiting) >= self.chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self.waiting = np.split(self.waiting, [self.chunk_ids])
        for plane in chunk.view(np.uint8).reshape(-1, _N_BYTE_PLANES).T:
            self.stream.write(self.compressor.compress(np.ascontiguousarray(plane)))
            self.frame_ends.append(self.stream.tell())

    def close(self) -> pa.RecordBatch:
        """Flush the buffer, write the footer and return the shard's manifest row."""
        if len(self.waiting):
            self._write_chunk()
        doc_ids = pa.concat_arrays(self.doc_ids)
        index = pa.record_batch(
            {
                "chunk_ids": [self.chunk_ids],
                "frame_ends": [self.frame_ends],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [np.concatenate(self.lengths)],
            }
        )
        footer = pa.BufferOutputStream()
        with pa.ipc.new_stream(footer, index.schema) as writer:
            writer.write_batch(index)
        with self.stream as stream:
            stream.write(footer.getvalue())
            stream.write(self.frame_ends[-1].to_bytes(8, "little") + MAGIC)
            n_bytes = stream.tell()
        row = {"shard": self.shard, "file": self.name, "n_docs": len(doc_ids)}
        return pa.RecordBatch.from_pylist(
            [row | {"n_ids": self.n_ids, "n_bytes": n_bytes}]
        )


class ShardReader:
    """Random-access reader for an open shard's token IDs, for Spark tasks and data loaders."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - 8 - len(MAGIC)
        trailer = file.read_at(8 + len(MAGIC), max(index_end, 0))
        if trailer[8:] != MAGIC:
            raise ValueError("not a complete token shard")
        index_start = int.from_bytes(trailer[:8], "little")
        index = pa.ipc.open_stream(
            file.read_at(index_end - index_start, index_start)
        ).read_all()
        self.file = file
        self.chunk_ids = index["chunk_ids"][0].as_py()
        self.frames = [0, *index["frame_ends"][0].as_py()]
        self.doc_ids = index["doc_ids"][0].values
        self.offsets = lengths_to_offsets(index["lengths"][0].values.to_numpy())

    def read(self, start: int, end: int) -> np.ndarray:
        """Return token IDs in the non-empty range ``[start, end)``, reading only its chunks."""
        first_chunk = start // self.chunk_ids
        last_chunk = (end - 1) // self.chunk_ids
        token_ids = np.concatenate(
            [self._chunk(i) for i in range(first_chunk, last_chunk + 1)]
        )
        return token_ids[start - first_chunk * self.chunk_ids :][: end - start]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        bounds = self.frames[
            chunk_index * _N_BYTE_PLANES : (chunk_index + 1) * _N_BYTE_PLANES + 1
        ]
        data = self.file.read_at(bounds[-1] - bounds[0], bounds[0])
        frames = (
            data[start - bounds[0] : end - bounds[0]]
            for start, end in zip(bounds, bounds[1:])
        )
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return np.stack(planes, axis=1).view(ID_TYPE).ravel()


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    chunk_ids: int,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    writer = None
    for block_index, docs in enumerate(iter_text_blocks(batches)):
        writer = writer or _ShardWriter(
            uri, TaskContext.get().partitionId() << 20 | block_index, chunk_ids
        )
        writer.append(docs["doc_id"], *encoder.encode(docs["text"]))
        if writer.n_ids >= shard_ids:
            yield writer.close()
            writer = None
    if writer:
        yield writer.close()


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{shard['file']}") as file:
            reader = ShardReader(file)
            batch_starts = np.flatnonzero(
                run_start_mask(reader.offsets[:-1] // IDS_PER_READ)
            ).tolist()
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(reader.doc_ids)]
            ):
                offsets = reader.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_to_bytes(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
