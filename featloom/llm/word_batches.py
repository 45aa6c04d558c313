"""Vectorized word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from featloom.llm.batches import slice_by_byte_limit, flatten_bytes, hash_split_words

# Small enough for a chunk and its intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 256 << 10
LOW_32_MASK = 0xFFFFFFFF


def hash_words_in_chunks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's row slice, flattened ``hash_words`` values and per-text offsets, including the end offset."""
    for row_slice in slice_by_byte_limit(texts, CHUNK_BYTES):
        data, offsets = flatten_bytes(texts[row_slice])
        padded = np.insert(data, np.append(offsets, [len(data)] * 8), ord(" "))
        is_space = (padded == ord(" ")) | (
            padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[::2] + 1
        lengths = boundaries[1::2] - boundaries[::2]
        yield row_slice, _xxh3(padded, starts, lengths), starts.searchsorted(
            offsets + np.arange(len(offsets))
        )


def _xxh3(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word with XXH3 (seed 0), using a vectorized path for each length range up to 16 bytes."""
    hashes = np.empty(len(starts), np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    for min_len, max_len, hash_fn in (
        (1, 3, _xxh3_len_1to3),
        (4, 8, _xxh3_len_4to8),
        (9, 16, _xxh3_len_9to16),
    ):
        idx = np.flatnonzero((min_len <= lengths) & (lengths <= max_len))
        hashes[idx] = hash_fn(uint64_view, starts[idx], lengths[idx].view(np.uint64))
    idx, text = np.flatnonzero(lengths > 16), data.tobytes()
    hashes[idx] = hash_split_words(
        text[pos : pos + size]
        for pos, size in zip(starts[idx].tolist(), lengths[idx].tolist())
    )
    return hashes


def _xxh3_len_1to3(
    eights: np.ndarray, starts: np.ndarray, size: np.ndarray
) -> np.ndarray:
    first = eights[starts]
    middle = (first >> (size >> 1) * 8) & 255
    last = (first >> (size - 1) * 8) & 255
    acc = (
        ((first & 255) << 16 | middle << 24 | last | size << 8) ^ 0x87275A9B
    ) * 0xC2B2AE3D27D4EB4F
    acc = (acc ^ acc >> 29) * 0x165667B19E3779F9
    return acc ^ acc >> 32


def _xxh3_len_4to8(
    eights: np.ndarray, starts: np.ndarray, size: np.ndarray
) -> np.ndarray:
    first = eights[starts]
    acc = (first << 32 | (first >> (size - 4) * 8) & LOW_32_MASK) ^ 0xC73AB174C5ECD5A2
    acc = (acc ^ (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)) * 0x9FB21C651E98DF25
    acc = (acc ^ ((acc >> 35) + size)) * 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _xxh3_len_9to16(
    eights: np.ndarray, starts: np.ndarray, size: np.ndarray
) -> np.ndarray:
    first = eights[starts] ^ 0x6782737BEA4239B9
    last = eights[starts + size.view(np.int64) - 8] ^ 0xAF56BC3B0996523A
    cross_hi_lo = (first >> 32) * (last & LOW_32_MASK) + (
        (first & LOW_32_MASK) * (last & LOW_32_MASK) >> 32
    )
    cross_lo_hi = (first & LOW_32_MASK) * (last >> 32) + (cross_hi_lo & LOW_32_MASK)
    product_high = (
        (first >> 32) * (last >> 32) + (cross_hi_lo >> 32) + (cross_lo_hi >> 32)
    )
    acc = size + first.byteswap() + last + (first * last ^ product_high)
    acc = (acc ^ acc >> 37) * 0x165667919E3779F9
    return acc ^ acc >> 32
