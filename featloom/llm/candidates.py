"""Find candidate near-duplicate passages by joining seeds (short word n-grams) to all their earlier occurrences.

There is one seed per word, so seeds and anchors (seed matches) are shuffled as packed arrays, in hash buckets whose
count scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, desc, lit, pmod, xxhash64

from featloom.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    sliding_extreme,
    positions_in_runs,
    hash_shingles,
)
from featloom.llm.word_batches import hash_words_in_chunks
from featloom.operators.joins import HOT_KEYS, broadcast_if_small
from featloom.session import parallelism, materialize_as_parquet

# Frequent seeds are detected by sampling at this stride. The sample only affects how they are joined.
SAMPLE_STRIDE = 32
# A seed with fewer occurrences than this in the sample is joined individually rather than in pairs.
FREQUENT_SEED_MIN_COUNT = 3
BUCKET_ROWS = 1 << 19
PAIRING_BATCH_SIZE = 4096
# Prefilter: a seed is looked up among the frequent seeds only if it shares this many leading hash bits with one.
PREFIX_BITS = 20
# Duplicate seeds within a block of this many positions, as in "la la la ...", are represented by the first one.
BLOCK_SIZE = 32
PACKED_SCHEMA = "bucket INT, size BIGINT, rows BINARY"
CANDIDATES_SCHEMA = (
    "doc_id BIGINT, source_doc_id BIGINT, places ARRAY<INT>, source_places ARRAY<INT>"
)
# ``credit`` is how many nearby seeds may match without producing an anchor. Only ``is_open`` seeds probe for a source.
# A 32-bit key is enough within one bucket, and false positives are rejected later when the words are compared.
SEED_DTYPE = np.dtype(
    [
        ("key", "u4"),
        ("doc_id", "i8"),
        ("place", "i4"),
        ("credit", "u2"),
        ("is_open", "?"),
    ]
)
ANCHOR_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("source_id", "i8"),
        ("place", "i4"),
        ("source_place", "i4"),
        ("credit", "u2"),
    ]
)
# Within a task, seeds and anchors are stored as one array per field, and keys keep all 64 bits until packed.
ColumnBatch = dict[str, np.ndarray]


@dataclass(frozen=True)
class CandidateCriteria:
    """Minimum overlap between a passage and its source: ``seeds`` seeds of ``words`` words within ``span`` positions,
    and two seeds that are ``nearest`` to ``furthest`` positions apart in both texts."""

    words: int
    seeds: int
    span: int
    nearest: int
    furthest: int


def find_candidate_anchors(
    texts: DataFrame, known_passages: DataFrame, criteria: CandidateCriteria
) -> DataFrame:
    """Return one row per (region, earlier document) pair that may meet ``criteria``, outside ``known_passages``.

    ``places`` and ``source_places`` hold the distinct positions of the shared seeds. The most frequent seeds are
    joined in pairs, so documents that share only a line too short for a passage are never matched.
    """
    num_tasks = parallelism(texts.sparkSession)
    frequent_seeds, estimated_seed_count = _sample_frequent_seeds(texts, criteria.words)
    num_buckets = max(4 * num_tasks, estimated_seed_count // BUCKET_ROWS)

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_filter = np.zeros(1 << PREFIX_BITS, bool)
        prefix_filter[_hash_prefixes(frequent_seeds)] = True
        chunks = (
            (batch[rows], *hashed)
            for batch in batches
            for rows, *hashed in hash_words_in_chunks(batch["text"])
        )
        seeds = (
            rows
            for chunk in chunks
            for rows in _generate_seeds(*chunk, frequent_seeds, prefix_filter, criteria)
        )
        return _pack_buckets(seeds, SEED_DTYPE, num_buckets)

    def join_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_buckets(
            (
                rows
                for seeds in _unpack_buckets(batches, SEED_DTYPE)
                for rows in _generate_anchors(seeds)
            ),
            ANCHOR_DTYPE,
            num_buckets,
        )

    def group_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_candidate_regions(anchors, criteria)
            for anchors in _unpack_buckets(batches, ANCHOR_DTYPE)
        )

    def shuffle(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartition(
            max(num_tasks, num_buckets // 8), "bucket"
        ).sortWithinPartitions("bucket")

    spans = known_passages.groupBy("doc_id").agg(
        collect_set(array("start", "end", "edits")).alias("known")
    )
    docs = texts.join(broadcast_if_small(spans), "doc_id", "left").select(
        "doc_id", "text", "known"
    )
    return shuffle(
        shuffle(docs.mapInArrow(emit_seeds, PACKED_SCHEMA)).mapInArrow(
            join_seeds, PACKED_SCHEMA
        )
    ).mapInArrow(group_anchors, CANDIDATES_SCHEMA)


def _sample_frequent_seeds(
    texts: DataFrame, seed_length: int
) -> tuple[np.ndarray, int]:
    """Return up to ``HOT_KEYS`` of the most frequent seeds, sorted by hash, and the estimated total seed count."""

    def sample_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, word_hashes, doc_offsets in hash_words_in_chunks(batch["text"]):
                starts = doc_offsets[:-1] + batch["offset"][rows].to_numpy()
                counts = np.maximum(
                    (doc_offsets[1:] - seed_length - starts) // SAMPLE_STRIDE + 1, 0
                )
                positions = (
                    np.repeat(starts, counts)
                    + positions_in_runs(counts) * SAMPLE_STRIDE
                )
                seed_words = word_hashes[
                    positions[:, None] + np.arange(seed_length)
                ].ravel()
                yield pa.record_batch(
                    {
                        "seed": hash_shingles(seed_words, seed_length).view(np.int64)[
                            ::seed_length
                        ]
                    }
                )

    offset = pmod(xxhash64("doc_id"), lit(SAMPLE_STRIDE))
    sample_df = materialize_as_parquet(
        texts.withColumn("offset", offset).mapInArrow(sample_seeds, "seed BIGINT")
    )
    counts_df = (
        sample_df.groupBy("seed")
        .count()
        .filter(col("count") >= FREQUENT_SEED_MIN_COUNT)
    )
    frequent_seeds = (
        counts_df.orderBy(desc("count"), "seed")
        .limit(HOT_KEYS)
        .toArrow()["seed"]
        .to_numpy()
    )
    return np.sort(frequent_seeds.view(np.uint64)), sample_df.count() * SAMPLE_STRIDE


def _generate_seeds(
    docs: pa.RecordBatch,
    word_hashes: np.ndarray,
    doc_offsets: np.ndarray,
    frequent_seeds: np.ndarray,
    prefix_filter: np.ndarray,
    criteria: CandidateCriteria,
) -> Iterator[ColumnBatch]:
    """Yield the documents' rare seeds individually, then all pairs of frequent seeds within the distance range."""
    lengths = np.diff(doc_offsets)
    counts = np.where(
        lengths - criteria.words >= criteria.nearest, lengths - criteria.words + 1, 0
    )
    if not counts.any():
        return
    kmers = hash_shingles(np.pad(word_hashes, (0, criteria.words - 1)), criteria.words)
    doc_ids = np.repeat(docs["doc_id"].to_numpy(), lengths)
    positions = positions_in_runs(lengths).astype(np.int32)
    is_seed = positions < np.repeat(counts, lengths)
    # Pad documents so that each starts on a block boundary and no window or pair spans two documents.
    padded_lengths = (
        (lengths + max(criteria.span, criteria.furthest) + BLOCK_SIZE)
        // BLOCK_SIZE
        * BLOCK_SIZE
    )
    padded_pos = positions + np.repeat(lengths_to_offsets(padded_lengths)[:-1], lengths)

    is_open = np.ones(len(kmers), bool)
    exact_match_end = np.zeros(len(kmers), np.int32)
    for doc_start, count, known_spans in zip(
        doc_offsets.tolist(), counts.tolist(), docs["known"].to_pylist()
    ):
        for start, end, edits in sorted(known_spans or [], key=itemgetter(1)):
            stop = end - criteria.words + 1
            span_slice = slice(doc_start + start, doc_start + min(stop, count))
            is_open[span_slice] = False
            if not edits:
                exact_match_end[span_slice] = stop
    hit_idx = np.flatnonzero(prefix_filter.take(_hash_prefixes(kmers)) & is_seed)
    freq_idx = hit_idx[
        frequent_seeds.take(frequent_seeds.searchsorted(kmers[hit_idx]), mode="clip")
        == kmers[hit_idx]
    ]
    is_frequent = np.zeros(padded_lengths.sum(), bool)
    is_frequent[padded_pos[freq_idx]], is_seed[freq_idx] = True, False

    rare_idx = np.flatnonzero(is_seed)
    credit = np.minimum(
        _max_window_count(is_frequent, criteria.span), criteria.seeds
    ).astype(np.uint16)[padded_pos]
    maybe_dup_idx = rare_idx[_has_nearby_prefix_match(kmers[rare_idx])]
    first_idx, repeats = _deduplicate_per_block(
        kmers[maybe_dup_idx], padded_pos[maybe_dup_idx], is_open[maybe_dup_idx]
    )
    # A seed that represents dropped duplicates gets the maximum credit.
    credit[maybe_dup_idx[first_idx[repeats > 1]]] = criteria.seeds
    is_seed[np.delete(maybe_dup_idx, first_idx)] = False
    yield _take_rows(
        _make_column_batch(SEED_DTYPE, kmers, doc_ids, positions, credit, is_open),
        is_seed,
    )

    # Skip pairs inside an exact match: its source document has the same pairs and is matched instead.
    freq_pos = padded_pos[freq_idx]
    low = freq_pos.searchsorted(
        freq_pos
        + np.maximum(criteria.nearest, exact_match_end[freq_idx] - positions[freq_idx])
    )
    pair_counts = np.maximum(
        freq_pos.searchsorted(freq_pos + criteria.furthest, "right") - low, 0
    )
    # Generate a long document's pairs in batches, shifting positions so that batches never share a block.
    is_batch_start = (
        positions_in_runs(np.diff(freq_idx.searchsorted(doc_offsets)))
        % PAIRING_BATCH_SIZE
        == 0
    )
    batch_starts = np.flatnonzero(is_batch_start)
    freq_pos += np.cumsum(is_batch_start) * BLOCK_SIZE
    for chunk in np.split(
        np.arange(len(freq_idx)),
        batch_starts[
            _run_start_mask(
                lengths_to_offsets(pair_counts)[batch_starts] // PAIRING_BATCH_SIZE
            )
        ][1:],
    ):
        if (counts := pair_counts[chunk]).any():
            left = np.repeat(freq_idx[chunk], counts)
            right = freq_idx[np.repeat(low[chunk], counts) + positions_in_runs(counts)]
            keys = (
                np.repeat(
                    (kmers[freq_idx[chunk]] ^ (kmers[freq_idx[chunk]] >> 29))
                    * GOLDEN_RATIO_64,
                    counts,
                )
                + kmers[right]
            )
            both_open = is_open[left] & is_open[right]
            first_idx = np.sort(
                _deduplicate_per_block(
                    keys, np.repeat(freq_pos[chunk], counts), both_open
                )[0]
            )
            left = left[first_idx]
            credit = np.full(len(first_idx), criteria.seeds, np.uint16)
            yield _make_column_batch(
                SEED_DTYPE,
                keys[first_idx],
                doc_ids[left],
                positions[left],
                credit,
                both_open[first_idx],
            )


def _hash_prefixes(kmers: np.ndarray) -> np.ndarray:
    return (kmers >> np.uint64(64 - PREFIX_BITS)).view(np.int64)


def _has_nearby_prefix_match(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that share a 16-bit prefix with another key less than a block away."""
    prefixes = (keys >> 48).astype(np.uint16)
    has_match = np.zeros(len(keys), bool)
    for distance in range(1, BLOCK_SIZE):
        is_match = prefixes[distance:] == prefixes[:-distance]
        has_match[distance:] |= is_match
        has_match[:-distance] |= is_match
    return has_match


def _deduplicate_per_block(
    keys: np.ndarray, positions: np.ndarray, is_open: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group seeds by key, block and ``is_open``, and return each group's first index and size."""
    group_keys = keys + (positions // BLOCK_SIZE * 2 + is_open).astype(np.uint64)
    order = np.argsort(group_keys)
    starts = np.flatnonzero(_run_start_mask(group_keys[order]))
    return np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))


def expand_anchors_to_seeds(
    word_hashes: np.ndarray, anchors: np.ndarray, seed_length: int
) -> Iterator[tuple[int, int]]:
    """Return the position and hash of every seed the anchors represent, including duplicates, in position order."""
    kmers = hash_shingles(word_hashes, seed_length)
    anchors = anchors[anchors < len(kmers), None]
    window_idx = np.minimum(anchors + np.arange(BLOCK_SIZE), len(kmers) - 1)
    (positions,) = np.bincount(
        window_idx[kmers[window_idx] == kmers[anchors]]
    ).nonzero()
    return zip(positions.tolist(), kmers[positions].tolist())


def _max_window_count(flags: np.ndarray, width: int) -> np.ndarray:
    """For each position, return the maximum number of set flags in any window of size ``width`` containing it."""
    padding = np.zeros(width, bool)
    totals = np.cumsum(np.concatenate([padding, flags, padding[1:]]), dtype=np.int32)
    return sliding_extreme(
        np.maximum,
        (totals[width:] - totals[:-width]).astype(np.min_scalar_type(width)),
        width,
    )


def _generate_anchors(seeds: ColumnBatch) -> Iterator[ColumnBatch]:
    """Join each ``is_open`` seed to its occurrences in earlier documents, yielding batches of bounded size."""
    order, is_key_start = _stable_argsort(seeds["key"])
    order = order[~(is_key_start & np.append(is_key_start[1:], True))]
    order = order[np.argsort(seeds["doc_id"][order])]
    key_order, is_key_start = _stable_argsort(seeds["key"][order])
    _, doc_ids, positions, credit, is_open = _take_rows(
        seeds, order[key_order]
    ).values()
    indices = np.arange(len(order))
    key_start = np.maximum.accumulate(indices * is_key_start)
    counts = (
        np.maximum.accumulate(indices * (is_key_start | _run_start_mask(doc_ids)))
        - key_start
    ) * is_open
    indices = np.flatnonzero(counts)
    for chunk in np.split(
        indices,
        np.flatnonzero(_run_start_mask(np.cumsum(counts[indices]) // BUCKET_ROWS))[1:],
    ):
        probe_idx = np.repeat(chunk, counts[chunk])
        source_idx = np.repeat(key_start[chunk], counts[chunk]) + positions_in_runs(
            counts[chunk]
        )
        min_credit = np.minimum(credit[probe_idx], credit[source_idx])
        yield _make_column_batch(
            ANCHOR_DTYPE,
            doc_ids[probe_idx],
            doc_ids[source_idx],
            positions[probe_idx],
            positions[source_idx],
            min_credit,
        )


def _stable_argsort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of 32-bit values and the ``_run_start_mask`` of the sorted values.

    Sorting the values packed with their indices is faster than an argsort.
    """
    packed = values.astype(np.uint64)
    packed <<= 32
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    order = packed.astype(np.uint32)
    packed >>= 32
    return order, _run_start_mask(packed)


def _build_candidate_regions(
    anchors: ColumnBatch, criteria: CandidateCriteria
) -> pa.RecordBatch:
    """Group each document pair's nearby anchors into regions, keeping those with enough seeds including credit."""
    order, _ = _stable_argsort(anchors["place"])
    for name in ("source_id", "doc_id"):
        codes = pa.array(anchors[name]).dictionary_encode().indices.to_numpy()
        order = order[_stable_argsort(codes[order])[0]]
    anchors = _take_rows(anchors, order)
    is_region_start = _run_start_mask(anchors["doc_id"]) | _run_start_mask(
        anchors["source_id"]
    )
    is_region_start[1:] |= np.diff(anchors["place"]) >= criteria.span + BLOCK_SIZE
    region_starts = np.flatnonzero(is_region_start)
    sizes = np.diff(region_starts, append=len(order))
    is_candidate = (
        sizes + np.maximum.reduceat(anchors["credit"], region_starts) >= criteria.seeds
    )
    candidate_starts = region_starts[is_candidate]
    anchor_mask = np.repeat(is_candidate, sizes)
    return pa.record_batch(
        {
            "doc_id": anchors["doc_id"][candidate_starts],
            "source_doc_id": anchors["source_id"][candidate_starts],
            "places": _distinct_positions(
                anchors["place"][anchor_mask], sizes[is_candidate]
            ),
            "source_places": _distinct_positions(
                anchors["source_place"][anchor_mask], sizes[is_candidate]
            ),
        }
    )


def _distinct_positions(positions: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return the sorted, distinct positions of each region.

    Duplicates occur when both texts repeat a line, which gives a position one anchor per repeat.
    """
    sort_keys = np.sort(np.repeat(np.arange(len(sizes)) << 32, sizes) | positions)
    sort_keys = sort_keys[_run_start_mask(sort_keys)]
    offsets = sort_keys.searchsorted(np.arange(len(sizes) + 1) << 32)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), sort_keys.astype(np.int32)
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.empty(len(values), bool)
    is_run_start[:1], is_run_start[1:] = True, values[1:] != values[:-1]
    return is_run_start


def _make_column_batch(dtype: np.dtype, *columns: np.ndarray) -> ColumnBatch:
    return dict(zip(dtype.names, columns, strict=True))


def _take_rows(batch: ColumnBatch, indexer: np.ndarray) -> ColumnBatch:
    return {name: column[indexer] for name, column in batch.items()}


def _pack_buckets(
    batches: Iterable[ColumnBatch], dtype: np.dtype, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows by their first field, emitting one compressed binary value per bucket and output batch."""
    codec = pa.Codec("zstd")

    def serialize(buffered: list[ColumnBatch]) -> pa.RecordBatch:
        bucket = np.concatenate([batch["bucket"] for batch in buffered])
        order = np.argsort(bucket, kind="stable")
        bucket_starts = np.flatnonzero(_run_start_mask(bucket[order]))
        columns = {
            name: np.concatenate([batch[name] for batch in buffered]).take(order)
            for name in dtype.names
        }
        columns["doc_id"], columns["place"] = _delta_encode(
            columns["doc_id"], columns["place"], bucket_starts
        )
        # Byte planes (byte 0 of every row, then byte 1, and so on) compress much better than whole rows.
        planes = np.empty((dtype.itemsize, len(order)), np.uint8)
        for name, (field, offset) in dtype.fields.items():
            planes[offset : offset + field.itemsize] = (
                columns[name].view(np.uint8).reshape(len(order), -1).T
            )
        chunks = np.split(planes, bucket_starts[1:], axis=1)
        return pa.record_batch(
            {
                "bucket": bucket[order[bucket_starts]].astype(np.int32),
                "size": [chunk.size for chunk in chunks],
                "rows": [
                    codec.compress(chunk.ravel(), asbytes=True) for chunk in chunks
                ],
            }
        )

    buffered, row_count = [], 0
    for batch in batches:
        hashes = (
            (batch[dtype.names[0]].view(np.uint64) * GOLDEN_RATIO_64) >> 32
        ).astype(np.uint32)
        bucket = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
        if dtype == SEED_DTYPE:
            batch = batch | {"key": batch["key"] >> 32}
        buffered.append(
            {name: batch[name].astype(dtype[name], copy=False) for name in dtype.names}
            | {"bucket": bucket}
        )
        if (row_count := row_count + len(bucket)) >= BUCKET_ROWS:
            yield serialize(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield serialize(buffered)


def _delta_encode(
    doc_ids: np.ndarray, positions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode ids and within-document positions, restarting at ``starts``. Most deltas fit in one byte."""
    doc_deltas = doc_ids.copy()
    position_deltas = positions.copy()
    doc_deltas[1:] -= doc_ids[:-1]
    position_deltas[1:] -= positions[:-1] * (doc_deltas[1:] == 0)
    doc_deltas[starts], position_deltas[starts] = doc_ids[starts], positions[starts]
    return doc_deltas, position_deltas


def _delta_decode_in_place(deltas: np.ndarray, starts: np.ndarray) -> None:
    """Replace deltas with cumulative sums that restart at each index in ``starts``."""
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts, dtype=deltas.dtype)[:-1]
    np.cumsum(deltas, out=deltas)


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[ColumnBatch]:
    """Decode packed batches into one column batch per bucket. The input must be sorted by bucket."""
    codec = pa.Codec("zstd")
    for _, group in groupby(_values(batches), itemgetter(0)):
        chunks = [
            np.frombuffer(codec.decompress(payload, size, asbytes=True), np.uint8)
            for _, size, payload in group
        ]
        planes = np.hstack([chunk.reshape(dtype.itemsize, -1) for chunk in chunks])
        columns = {}
        for name, (field, offset) in dtype.fields.items():
            columns[name] = np.zeros(planes.shape[1], field)
            for byte in np.flatnonzero(
                planes[offset : offset + field.itemsize].max(axis=1)
            ):
                columns[name].view(np.uint8)[byte :: field.itemsize] = planes[
                    offset + byte
                ]
        starts = lengths_to_offsets(list(map(len, chunks)))[:-1] // dtype.itemsize
        is_doc_start = columns["doc_id"] != 0
        is_doc_start[starts] = True
        _delta_decode_in_place(columns["place"], np.flatnonzero(is_doc_start))
        _delta_decode_in_place(columns["doc_id"], starts)
        yield columns


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
