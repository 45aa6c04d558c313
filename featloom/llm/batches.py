"""Shared helpers for the operators' Python UDFs: word and shingle hashing, and flat text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# 2^64 divided by the golden ratio: an odd hash multiplier that spreads out adjacent values.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def apply_text_kernel(
    text: Column, kernel: Callable[[bytes], object], ddl: str
) -> Column:
    """Apply ``kernel`` to the UTF-8 bytes of each text in an Arrow UDF. Nulls are treated as empty texts."""
    dtype = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(dtype)

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([kernel(value.as_py() or b"") for value in texts], arrow_type)

    return make_arrow_udf(apply_to_batch, dtype)(text.cast("binary"))


def make_arrow_udf(
    function: Callable[[pa.Array], pa.Array], dtype: DataType | str
) -> Callable[[Column], Column]:
    """Wrap a function over Arrow arrays as an Arrow UDF."""
    return arrow_udf(lambda values: function(values), dtype)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return hash_split_words(text.split())


def hash_split_words(words: Iterable[bytes]) -> np.ndarray:
    """Like ``hash_words``, for pre-split words. Byte digests convert to an array much faster than Python ints."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(
        np.uint64
    )


def hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``length`` words, or an empty array if there are fewer words."""
    if len(word_hashes) < length:
        return np.empty(0, np.uint64)
    powers = GOLDEN_RATIO_64 ** np.arange(1, length + 1, dtype=np.uint64)
    return np.correlate(word_hashes.astype(np.uint64, copy=False), powers, "valid")


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding ``np.minimum`` or ``np.maximum`` over ``width`` values by repeatedly doubling the window."""
    window_size = 1
    while step := min(window_size, width - window_size):
        values = ufunc(values[step:], values[:-step])
        window_size = window_size + step
    return values


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``: split ``data`` into binary values at ``offsets``, given in elements, not bytes."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def slice_by_byte_limit(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0..length - 1`` for all lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def covariance(
    df: DataFrame, decode: Callable[[pa.Array], np.ndarray], dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of a single column that ``decode`` turns into vectors of small integers.

    Each task computes partial sums, and only ``(dim + 1) ** 2`` totals are collected. They are integers, so the
    result does not depend on the partitioning.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1), np.int64)
        for batch in batches:
            vectors = np.column_stack([decode(batch[0]), np.ones(len(batch))])
            sums += (vectors.T @ vectors).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = (
        df.mapInArrow(compute_partial_sums, "cell BIGINT, total BIGINT")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    sums = np.zeros((dim + 1, dim + 1))
    sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    row_count = int(sums[-1, -1])
    mean = sums[-1, :-1] / max(row_count, 1)
    return row_count, mean, sums[:-1, :-1] / max(row_count, 1) - np.outer(mean, mean)
