"""Conversions between the Arrow columns that tasks exchange and the NumPy arrays they work on."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column of consecutive slices with the given lengths."""
    return pa.ListArray.from_arrays(_lengths_to_offsets(lengths), values)


def pack_runs(records: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize consecutive runs of NumPy records into a binary column, one value per run.

    Rows bound for the same task shuffle much faster when packed into a single value.
    """
    buffers = [_lengths_to_offsets(lengths * records.itemsize), records.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def unpack_runs(packed: pa.Array | pa.ChunkedArray, layout: np.dtype) -> np.ndarray:
    """Deserialize a column produced by ``pack_runs`` into a flat array of records."""
    return np.frombuffer(b"".join(packed.to_pylist()), layout)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum()).astype(np.int32)
