"""Executor-side text utilities: size-bounded batching, word splitting and n-gram hashing."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 4096


def fill_null_texts(texts: pa.Array) -> pa.LargeStringArray:
    """Return a copy of ``texts`` that starts at offset 0, with nulls replaced by empty strings."""
    # Without the copy, Arrow's ASCII case functions misread a slice that has been cast.
    return pc.fill_null(pa.concat_arrays([texts]).cast(pa.large_string()), "")


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_rows: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of at most ``max_rows`` rows and ``BLOCK_BYTES`` of text.

    A text that exceeds the byte limit gets its own block.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            n_within_limit = (
                np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows
        # Workers outlive their tasks, so release memory that idle workers would otherwise hold.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.LargeStringArray], dict],
    schema: str,
    column: str = "text",
    max_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each block of texts.

    ``compute`` returns values keyed by column name. Only ``column`` is sent to Python, with nulls
    replaced by empty strings. Existing columns with the same names are overwritten.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @F.arrow_udf(struct)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for block in iter_text_blocks(
            [pa.record_batch({"text": texts})], max_rows=max_rows
        ):
            values = compute(fill_null_texts(block["text"]))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # The explode blocks predicate pushdown, so downstream filters cannot re-evaluate the UDF.
    temp_col = f"computed_{uuid.uuid4().hex}"
    result_df = df.withColumn(
        temp_col, F.explode(F.array(compute_columns(F.col(column).cast("string"))))
    )
    return result_df.withColumns(
        {name: result_df[temp_col][name] for name in struct.names}
    ).drop(temp_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and those where any of ``keys`` changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


@dataclass(frozen=True)
class Parts:
    """The non-empty words or lines of a block of texts, dictionary-encoded in original order."""

    codes: np.ndarray
    distinct: pa.Array
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, lists: pa.ListArray) -> "Parts":
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_nonempty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        text_indices = lists.value_parent_indices().to_numpy()[is_nonempty]
        offsets = np.searchsorted(text_indices, np.arange(len(lists) + 1))
        return cls(codes[is_nonempty], encoded.dictionary, text_indices, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, values_by_code: pa.Array) -> np.ndarray:
        """Look up each part's value by its dictionary code and sum the values per text."""
        return run_sums(
            values_by_code.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the window of up to ``width`` parts starting at each part."""
        part_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, part_bytes), np.uint64, len(part_bytes)
        )
        # Zero-pad between texts so that no window crosses a text boundary.
        positions = np.arange(len(self.codes)) + self.owners * width
        padded = np.zeros(len(self.codes) + len(self.offsets) * width, np.uint64)
        padded[positions] = hashes[self.codes]
        windows = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            windows ^= padded[step : step - width]
            windows *= np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(32)
        return windows[positions]
