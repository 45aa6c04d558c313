"""Detect exact and near-duplicate passages across documents using seed-chain-align."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    desc,
    exists,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featloom.llm.batches import (
    make_arrow_udf,
    slice_by_byte_limit,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    sliding_extreme,
    hash_shingles,
)
from featloom.llm.candidates import (
    BLOCK_SIZE,
    SAMPLE_STRIDE,
    CandidateCriteria,
    expand_anchors_to_seeds,
    find_candidate_anchors,
)
from featloom.llm.chaining import Aligner, Match, chain_matches, max_matching_words
from featloom.llm.crowds import find_prunable_matches
from featloom.llm.documents import unpack_with_text
from featloom.llm.expressions import SPACE, WORD
from featloom.llm.word_batches import hash_words_in_chunks
from featloom.operators.joins import HOT_KEYS, broadcast_if_small, salted_join
from featloom.session import materialize, parallelism, scratch, materialize_as_parquet

WORD_BYTES = 4
# Most candidates share only a phrase with their source, so a short hash per word is enough to reject them.
SKETCH_BYTES = 1
BATCH_BYTES = 4 << 20
FILTER_BYTES = 256 << 10
MARK_BITS = 13
SPAN_FIELDS = "start INT, end INT, source_start INT, source_end INT"
REGIONS_SCHEMA = f"doc_id BIGINT, source_doc_id BIGINT, {SPAN_FIELDS}, chains ARRAY<ARRAY<ARRAY<INT>>>"
PASSAGES_SCHEMA = f"doc_id BIGINT, source_doc_id BIGINT, {SPAN_FIELDS}, edits INT"
ALIGNED_SCHEMA = (
    f"doc_id BIGINT, source_doc_id BIGINT, passages ARRAY<STRUCT<{SPAN_FIELDS}, edits INT>>, "
    "seeds ARRAY<BIGINT>, places ARRAY<INT>"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds, seeding and chaining parameters for duplicate passage detection.

    A passage must meet ``min_words`` and ``min_identity``, excluding unrelated words at either end. The initial
    seeds are minimizers over ``window`` consecutive k-mers, for k = ``seed_words`` and k = ``long_seed_words``.
    Short seeds tolerate edits; long seeds are not masked by an earlier document that happens to share a phrase.
    Any remaining text is searched with the seeds defined by ``evidence``, without subsampling. Chaining applies a
    penalty of ``gap_cost`` per skipped word, and a passage ends at more than ``max_gap_edits`` consecutive edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 17
    gap_cost: float = 0.1
    max_gap_edits: int = 8

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.long_seed_words <= self.min_words:
            raise ValueError("a window of seeds must fit into min_words")

    @property
    def long_seed_words(self) -> int:
        """The maximum seed length that guarantees a seed in every exact duplicate of ``min_words`` words."""
        return self.min_words - self.window + 1

    @property
    def evidence(self) -> CandidateCriteria:
        """Candidate criteria: the longest seed length that survives any edit pattern, and the minimum seed count.

        Each edit invalidates at most k of the n - k + 1 k-mers in n words. For example, 50 words at identity 0.8
        may retain no 5-mers, but always retain at least seven 4-mers.
        """
        lengths = range(self.min_words, 8 * self.min_words)
        for k in range(self.seed_words, 0, -1):
            span = self.min_words * 3 // 2 - k + 1
            min_seeds = min(
                ceil((n - k + 1 - k * self.max_edits(n)) / ceil((n - k + 1) / span))
                for n in lengths
            )
            if min_seeds > 0:
                break
        min_distance = max(self.min_words - self.max_edits(self.min_words) - k, 0)
        return CandidateCriteria(
            k, max(min_seeds, 1), span, min_distance, 2 * self.min_words - k
        )

    def max_edits(self, columns: int) -> int:
        """Return the maximum edits allowed in a passage whose longer side has ``columns`` words."""
        return int((1 - self.min_identity + 1e-9) * columns)


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that duplicates text from a lower-id document, ``source_doc_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are zero-based, end-exclusive word offsets. ``edits``
    counts word insertions, deletions and substitutions, and ``identity`` is 1 - edits / length of the longer side.
    Matching is sensitive to case and punctuation but not whitespace. Passages from different sources may overlap.

    The first pass joins each seed occurrence to that seed's first occurrence, so a passage in n documents yields
    n - 1 rows rather than all pairs. The second pass self-joins the ``min_words``-word shingles that cross a match
    boundary, which guarantees that every exact duplicate of that length is found. The third pass compares uncovered
    words with all earlier documents that satisfy ``search.evidence``, so partial matches elsewhere cannot mask the
    source of a near-duplicate. Sources are tried in id order until the words are covered.

    Null, empty and short texts and rows with a null id yield no passages. Duplicate rows count once. Duplicates
    within a single document are not reported.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary")).dropna()
    passages = _find_first_occurrence_passages(texts, search)
    passages = passages.union(_find_remaining_passages(texts, passages, search))
    max_length = greatest(
        col("end") - col("start"), col("source_end") - col("source_start")
    )
    return _drop_implied_passages(passages).withColumn(
        "identity", 1 - col("edits") / max_length
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all documents with the spans in ``passages`` removed. The earliest document keeps each passage."""
    spans = passages.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(spans), "doc_id", "left"
    )
    words = regexp_extract_all("row.text", lit(f"{SPACE}*+{WORD}{SPACE}*"), 0)
    retained_words = F.filter(
        words,
        lambda _, pos: ~exists(
            "cuts", lambda span: (span.start <= pos) & (pos < span.end)
        ),
    )
    text = when(col("cuts").isNull(), col("row.text")).otherwise(
        array_join(retained_words, "")
    )
    return unpack_with_text(joined, "row", text)


def _find_first_occurrence_passages(
    texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Run the first two passes and materialize their passages, releasing the intermediate seeds and words."""
    with scratch(texts.sparkSession) as materialize_temp:
        seeds = materialize_temp(
            texts.mapInArrow(
                partial(_generate_seeds, search),
                "seed BIGINT, doc_id BIGINT, place INT, length INT",
            )
        )
        regions = materialize_temp(
            _chain_anchors(_join_first_occurrences(seeds), search)
        )

        words = materialize_temp(_words(texts, regions))
        aligned = materialize_temp(_align_regions(regions, words, search))

        boundary_seeds = aligned.select(
            "doc_id", inline(arrays_zip("seeds", "places"))
        ).toDF("doc_id", "seed", "place")
        boundary_regions = materialize_temp(
            _chain_anchors(
                _join_first_occurrences(
                    boundary_seeds.withColumn("length", lit(search.min_words))
                ),
                search,
            )
        )
        all_aligned = aligned.union(_align_regions(boundary_regions, words, search))
        return materialize_as_parquet(
            all_aligned.select("doc_id", "source_doc_id", inline("passages"))
        )


def _drop_implied_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in an exact match, whose source has the same words and already reports them."""
    sort_cols = ["start", desc("end"), "edits", "source_doc_id", "source_start"]
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_exact_end = F.max(when(col("edits") == 0, col("end"))).over(preceding_window)
    return (
        passages.withColumn("covered", max_exact_end)
        .where("covered IS NULL OR covered < end")
        .drop("covered")
        .distinct()
    )


def _join_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Join each later occurrence of a seed to the ``source_doc_id`` and ``source_place`` of its first occurrence.

    To handle skew, the first occurrences of up to ``HOT_KEYS`` of the most frequent seeds are aggregated and
    broadcast. The remaining seeds, nearly all unique, are matched in a single shuffle.
    """
    sample_counts = (
        seeds.where(pmod(xxhash64("doc_id", "place"), lit(SAMPLE_STRIDE)) == 0)
        .groupBy("seed")
        .count()
    )
    hot_seeds = materialize(
        sample_counts.where("count > 1")
        .orderBy(desc("count"), "seed")
        .limit(HOT_KEYS)
        .select("seed")
    )
    first_occurrences = (
        seeds.join(broadcast(hot_seeds), "seed")
        .groupBy("seed")
        .agg(F.min(struct("doc_id", "place")).alias("at"))
    )
    source_cols = [
        col("at.doc_id").alias("source_doc_id"),
        col("at.place").alias("source_place"),
    ]
    hot_anchors = seeds.join(
        broadcast(first_occurrences.select("seed", *source_cols)), "seed"
    )

    seed_window = (
        Window.partitionBy("seed")
        .orderBy("doc_id", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_cols = {
        "source_doc_id": F.first("doc_id").over(seed_window),
        "source_place": F.first("place").over(seed_window),
    }
    cold_anchors = seeds.join(broadcast(hot_seeds), "seed", "left_anti").withColumns(
        first_cols
    )
    return hot_anchors.unionByName(cold_anchors).where(
        "doc_id != source_doc_id OR place != source_place"
    )


def _chain_anchors(anchors: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Chain anchors into one row per document region and source, with the word ranges to fetch from each."""
    # Keep long matches within a document too: its first occurrence of a seed may mask a later one.
    anchors = anchors.where(
        (col("doc_id") != col("source_doc_id"))
        | (col("length") == search.long_seed_words)
    )
    anchor_set = collect_set(
        struct("source_doc_id", "place", "source_place", "length")
    ).alias("anchors")
    anchors_by_doc = (
        anchors.repartition(parallelism(anchors.sparkSession), "doc_id")
        .groupBy("doc_id")
        .agg(anchor_set)
    )
    schema = to_arrow_schema(StructType.fromDDL(REGIONS_SCHEMA))

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_build_regions(batch, search)), schema
            )

    return anchors_by_doc.mapInArrow(chain_batches, REGIONS_SCHEMA)


def _words(texts: DataFrame, regions: DataFrame, width: int = WORD_BYTES) -> DataFrame:
    """Return the ``words`` of every document referenced by ``regions``, hashed to ``width`` bytes per word."""

    def hash_words(values: pa.Array) -> pa.Array:
        chunks = [
            unflatten_bytes(words.astype(f"u{width}"), offsets)
            for _, words, offsets in hash_words_in_chunks(values)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    doc_ids = regions.select(
        explode(array("doc_id", "source_doc_id")).alias("doc_id")
    ).distinct()
    word_hashes = make_arrow_udf(hash_words, "BINARY")(col("text"))
    words = texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi").select(
        "doc_id", word_hashes.alias("words")
    )
    return words.distinct()


def _slice_words(start: str, end: str, width: int = WORD_BYTES) -> Column:
    return substring("words", col(start) * width + 1, (col(end) - col(start)) * width)


def _with_source_words(
    regions: DataFrame, words: DataFrame, width: int = WORD_BYTES
) -> DataFrame:
    joined = salted_join(
        regions,
        words.withColumnRenamed("doc_id", "source_doc_id"),
        "source_doc_id",
        "doc_id",
    )
    return joined.withColumn(
        "source", _slice_words("source_start", "source_end", width)
    ).drop("words")


def _with_both_texts(
    regions: DataFrame, words: DataFrame, width: int = WORD_BYTES
) -> DataFrame:
    """Add the ``words`` and ``source`` columns to each region. The result is partitioned by ``doc_id``."""
    n_partitions = parallelism(regions.sparkSession)
    with_source = _with_source_words(regions, words, width).repartition(
        n_partitions, "doc_id"
    )
    return with_source.join(
        words.repartition(n_partitions, "doc_id"), "doc_id"
    ).withColumn("words", _slice_words("start", "end", width))


def _align_regions(
    regions: DataFrame, words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Fetch each region's words from both documents, and align its chains."""
    with_source = _with_source_words(regions, words)
    schema = to_arrow_schema(StructType.fromDDL(ALIGNED_SCHEMA))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_byte_limit(batch["words"], BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(
                    [
                        _extract_passages(row, search)
                        for row in batch[row_slice].to_pylist()
                    ],
                    schema,
                )

    return (
        with_source.join(words, "doc_id")
        .withColumn("words", _slice_words("start", "end"))
        .mapInArrow(align_batches, ALIGNED_SCHEMA)
    )


def _find_remaining_passages(
    texts: DataFrame, known_passages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find passages duplicated from any earlier document in the text not covered by ``known_passages``."""
    criteria = search.evidence
    margin = 2 * search.min_words
    span_cols = {}
    for prefix in ("", "source_"):
        span_cols[f"{prefix}start"] = greatest(
            array_min(f"{prefix}places") - margin, lit(0)
        )
        span_cols[f"{prefix}end"] = array_max(f"{prefix}places") + BLOCK_SIZE + margin
    schema = to_arrow_schema(StructType.fromDDL(PASSAGES_SCHEMA))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id, covered_positions = None, set()
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_byte_limit(batch["words"], FILTER_BYTES)
        ):
            records = []
            for k in (2, 1):
                chunk = chunk.filter(_may_align(chunk, k, search))
            for region in chunk.to_pylist():
                if region["doc_id"] != doc_id:
                    doc_id = region["doc_id"]
                    covered_positions = set()
                for passage in _find_new_passages(
                    region, covered_positions, criteria.words, search
                ):
                    records.append(
                        {
                            "doc_id": doc_id,
                            "source_doc_id": region["source_doc_id"],
                            **passage._asdict(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(records, schema)

    with scratch(texts.sparkSession) as materialize_temp:
        candidates = materialize_temp(
            find_candidate_anchors(texts, known_passages, criteria)
        ).withColumns(span_cols)
        regions = materialize_temp(
            _prefilter_regions(
                candidates,
                materialize_temp(_words(texts, candidates, SKETCH_BYTES)),
                search,
            )
        )
        with_texts = _with_both_texts(regions, materialize_temp(_words(texts, regions)))
        return materialize_as_parquet(
            with_texts.sortWithinPartitions(
                "doc_id", "source_doc_id", "start"
            ).mapInArrow(align_batches, PASSAGES_SCHEMA)
        )


def _prefilter_regions(
    regions: DataFrame, sketches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Prefilter regions using word sketches. Equal words have equal sketches, so there are no false negatives."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_slices = slice_by_byte_limit(
                batch["words"], FILTER_BYTES * SKETCH_BYTES // WORD_BYTES
            )
            may_align = np.concatenate(
                [
                    _may_align(batch[row_slice], 2, search, SKETCH_BYTES)
                    for row_slice in row_slices
                ]
            )
            yield batch.drop_columns(["source", "words"]).filter(may_align)

    with_sketches = _with_both_texts(regions, sketches, SKETCH_BYTES)
    return with_sketches.mapInArrow(
        filter_batches, with_sketches.drop("source", "words").schema
    ).distinct()


def _may_align(
    regions: pa.RecordBatch,
    k: int,
    search: PassageSearchConfig,
    width: int = WORD_BYTES,
) -> np.ndarray:
    """Return a mask of regions sharing enough k-mers with their source, both over ``min_words`` words and around an
    anchor. An edit invalidates at most k k-mers, so this filter skips alignments without false negatives.
    """
    keys = []
    max_miss_rate = k * (1 - search.min_identity + 1e-6)
    if max_miss_rate >= 1 or k > search.min_words or not len(regions):
        return np.ones(len(regions), bool)
    for col_name in ("source", "words"):
        data, offsets = flatten_bytes(regions[col_name])
        kmers = hash_shingles(
            np.pad(data.view(f"u{width}"), (0, k - 1)), k
        ) >> np.uint64(64 - MARK_BITS)
        region_indices = np.repeat(np.arange(len(regions)), np.diff(offsets) // width)
        keys.append(region_indices << MARK_BITS | kmers.view(np.int64))
    is_in_source = np.zeros(len(regions) << MARK_BITS, bool)
    is_in_source[keys[0]] = True
    is_shared = is_in_source[keys[1]]
    scores = max_miss_rate - ~is_shared
    # Offset each region's scores far below the previous region's, so no span benefits from crossing the boundary.
    cumulative_scores = np.cumsum(scores) - region_indices * np.diff(offsets).max()
    is_endpoint = is_shared | (k > 1)
    prefix_min = np.minimum.accumulate(
        np.where(is_endpoint, cumulative_scores - scores, np.inf)
    ) - max_miss_rate * (k - 1)
    suffix_max = np.maximum.accumulate(
        np.where(is_endpoint, cumulative_scores, -np.inf)[::-1]
    )[::-1]
    last_kmer_offset = search.min_words - k
    cumulative_starts = lengths_to_offsets(
        suffix_max[last_kmer_offset:]
        >= prefix_min[: max(len(prefix_min) - last_kmer_offset, 0)]
    )

    anchor_regions = regions["places"].value_parent_indices().to_numpy()
    anchors = (
        regions["places"].flatten().to_numpy()
        + (offsets[:-1] // width - regions["start"].to_numpy())[anchor_regions]
    )
    is_in_valid_span = cumulative_starts.take(
        anchors + BLOCK_SIZE, mode="clip"
    ) > cumulative_starts.take(anchors - last_kmer_offset, mode="clip")
    return np.bincount(anchor_regions[is_in_valid_span], minlength=len(regions)) > 0


def _find_new_passages(
    region: dict, covered_positions: set[int], length: int, search: PassageSearchConfig
) -> list[Match]:
    """Return the region's passages that cover new word positions, updating ``covered_positions`` in place."""
    offset = region["start"]
    source_offset = region["source_start"]
    words = np.frombuffer(region["words"], np.uint32)
    source = np.frombuffer(region["source"], np.uint32)
    if (
        max_matching_words(words.tolist(), source.tolist())
        < (search.min_identity - 1e-6) * search.min_words
    ):
        return []
    # Deduplicate source positions by context, since identical contexts produce the same alignments.
    source_index = defaultdict(dict)
    context_size = 2 * search.min_words
    for pos, seed in expand_anchors_to_seeds(
        source, np.subtract(region["source_places"], source_offset), length
    ):
        context = (
            source[max(pos - context_size, 0) : pos].tobytes(),
            source[pos : pos + context_size].tobytes(),
        )
        source_index[seed].setdefault(context, pos)
    doc_seeds = expand_anchors_to_seeds(
        words, np.subtract(region["places"], offset), length
    )
    runs, last_run_by_diagonal = [], {}
    for diagonal, start in (
        (source_pos - pos, pos)
        for pos, seed in doc_seeds
        for source_pos in source_index[seed].values()
    ):
        if (run := last_run_by_diagonal.get(diagonal)) and run[2] >= start:
            run[2] = start + length
        else:
            last_run_by_diagonal[diagonal] = [diagonal, start, start + length]
            runs.append(last_run_by_diagonal[diagonal])
    matches = [
        Match(start, end, start + diagonal, end + diagonal)
        for diagonal, start, end in runs
    ]

    def adds_coverage(match: Match) -> bool:
        return not covered_positions.issuperset(
            range(offset + match.start, offset + match.end)
        )

    matches = sorted(
        match
        for match in matches
        if adds_coverage(match) and _is_exact_match(match, words, source)
    )
    if not matches:
        return []
    thresholds = search.min_identity, search.max_gap_edits
    aligner = Aligner(words.tolist(), source.tolist(), *thresholds)

    def generate_alignments() -> Iterator[Match]:
        best_chain, *other_chains = chain_matches(matches, search.gap_cost)
        yield from aligner.align(best_chain)
        uncovered_matches = list(filter(adds_coverage, matches))
        short_matches, unalignable_matches = find_prunable_matches(
            words, source, uncovered_matches, *thresholds, search.min_words, length
        )
        for chain in other_chains:
            if any(map(adds_coverage, chain)) and (
                len(chain) > 1 or chain[0] not in short_matches
            ):
                yield from aligner.align(chain)
        for match in filter(adds_coverage, matches):
            if match not in unalignable_matches and (
                passage := aligner.around(match, search.min_words, length)
            ):
                yield passage

    passages = []
    for passage in generate_alignments():
        if passage.end - passage.start >= search.min_words and adds_coverage(passage):
            covered_positions.update(
                range(offset + passage.start, offset + passage.end)
            )
            passages = [
                other
                for other in passages
                if other.start < passage.start or other.end > passage.end
            ]
            passages.append(passage)
    return [
        Match(
            *np.add(passage, [offset, offset, source_offset, source_offset, 0]).tolist()
        )
        for passage in passages
    ]


def _generate_seeds(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, words, offsets in hash_words_in_chunks(batch["text"]):
            for length in {search.seed_words, search.long_seed_words}:
                if len(kmers := hash_shingles(words, length)) >= search.window:
                    positions = _batch_minimizers(kmers, offsets, length, search)
                    doc_indices = offsets.searchsorted(positions, "right") - 1
                    yield pa.record_batch(
                        {
                            "seed": kmers[positions].view(np.int64),
                            "doc_id": batch["doc_id"][row_slice].to_numpy()[
                                doc_indices
                            ],
                            "place": (positions - offsets[doc_indices]).astype(
                                np.int32
                            ),
                            "length": np.full(len(positions), length, np.int32),
                        }
                    )


def _batch_minimizers(
    kmers: np.ndarray, offsets: np.ndarray, length: int, search: PassageSearchConfig
) -> np.ndarray:
    """Return minimizer positions for concatenated texts. Only texts with ties fall back to ``_minimizers``."""
    window_minima = sliding_extreme(np.minimum, kmers, search.window)
    last_window_starts = np.repeat(
        offsets[1:] - (length + search.window - 1), np.diff(offsets)
    )
    window_minima[
        np.arange(len(window_minima)) > last_window_starts[: len(window_minima)]
    ] = 0
    positions = np.flatnonzero(
        sliding_extreme(
            np.maximum, np.pad(window_minima, search.window - 1), search.window
        )
        == kmers
    )
    doc_indices = offsets.searchsorted(positions, "right") - 1
    tied_docs = np.unique(
        doc_indices[1:][(np.diff(kmers[positions]) == 0) & (np.diff(doc_indices) == 0)]
    )
    spans = zip(offsets[tied_docs], offsets[tied_docs + 1] - length + 1)
    fallback_positions = [
        start + _minimizers(kmers[start:end], search) for start, end in spans
    ]
    return np.concatenate(
        [positions[~np.isin(doc_indices, tied_docs)], *fallback_positions]
    )


def _minimizers(kmers: np.ndarray, search: PassageSearchConfig) -> np.ndarray:
    """Return the position of the minimum k-mer hash in each window.

    In repetitive text such as "la la la ...", every position would be a minimizer. Only the first and last of
    nearby identical windows are therefore used: they overlap, so matching them also covers the windows in between.
    """
    argmins = as_strided(
        kmers, (len(kmers) - search.window + 1, search.window), 2 * kmers.strides
    ).argmin(axis=1)
    argmins += np.arange(len(argmins))
    positions = argmins[np.append(True, argmins[1:] != argmins[:-1])]
    if (kmers[positions[1:]] == kmers[positions[:-1]]).any():
        window_keys = (
            hash_shingles(kmers, search.window)
            + np.arange(len(argmins), dtype=np.uint64) // search.min_words
        )
        first, last = (
            np.unique(keys, return_index=True)[1]
            for keys in (window_keys, window_keys[::-1])
        )
        return np.union1d(argmins[first], argmins[::-1][last])
    return positions


def _build_regions(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[dict]:
    """Merge adjacent or overlapping anchors on the same diagonal into exact matches, then chain nearby matches."""
    doc_id = batch["doc_id"].take(batch["anchors"].value_parent_indices()).to_numpy()
    source_id, start, source_start, length = (
        field.to_numpy() for field in batch["anchors"].flatten().flatten()
    )
    order, group_starts, end = _merge_intervals(
        [doc_id, source_id, source_start - start], start, start + length, 0
    )
    anchor_counts = np.diff(group_starts, append=len(order))
    doc_id, source_id, start, source_start = np.stack(
        [doc_id, source_id, start, source_start]
    )[:, order[group_starts]]
    matches = np.column_stack([start, end, source_start, source_start + end - start])

    margin = search.min_words
    order, group_starts, _ = _merge_intervals(
        [doc_id, source_id], start, end, 2 * margin
    )
    # A single short seed only indicates a shared phrase and is not enough to form a chain.
    is_candidate = np.add.reduceat(anchor_counts[order], group_starts) > 1
    is_candidate |= (end - start)[order[group_starts]] >= search.long_seed_words
    for group_start, group_end in zip(
        group_starts[is_candidate],
        np.append(group_starts[1:], len(order))[is_candidate],
    ):
        group_matches = matches[order[group_start:group_end]]
        lower, upper = (
            np.maximum(group_matches.min(axis=0) - margin, 0),
            group_matches.max(axis=0) + margin,
        )
        relative_matches = sorted(
            Match(*match) for match in (group_matches - lower[[0, 0, 2, 2]]).tolist()
        )
        yield {
            "doc_id": doc_id[order[group_start]],
            "source_doc_id": source_id[order[group_start]],
            **Match(lower[0], upper[1], lower[2], upper[3])._asdict(),
            "chains": [
                list(map(list, chain))
                for chain in chain_matches(relative_matches, search.gap_cost)
            ],
        }


def _merge_intervals(
    keys: list[np.ndarray], start: np.ndarray, end: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group intervals within ``max_gap`` per key. Return the sort order, each group's offset in it, and group ends."""
    order = np.lexsort([start, *keys[::-1]])
    is_new_key = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    key_offsets = np.concatenate([[0], np.cumsum(is_new_key)]) << 33
    running_max_end = np.maximum.accumulate(end[order] + key_offsets)
    group_starts = np.flatnonzero(
        np.concatenate(
            [[True], (start[order] + key_offsets)[1:] > running_max_end[:-1] + max_gap]
        )
    )
    return order, group_starts, np.maximum.reduceat(end[order], group_starts)


def _extract_passages(region: dict, search: PassageSearchConfig) -> dict:
    """Return a region's passages and new seeds: ``min_words`` shingles that cross a long exact match's boundary."""
    words = np.frombuffer(region["words"], np.uint32)
    source = np.frombuffer(region["source"], np.uint32)
    aligner = Aligner(
        words.tolist(), source.tolist(), search.min_identity, search.max_gap_edits
    )
    is_covered, crosses_boundary = np.zeros((2, len(words)), bool)
    passages = []
    for raw_chain in region["chains"]:
        chain = [
            match
            for match in map(Match._make, raw_chain)
            if _is_exact_match(match, words, source)
        ]
        exact_matches = [
            aligner.extend(match) if match.columns >= search.long_seed_words else match
            for match in chain
        ]
        for start, end, *_ in exact_matches:
            if end - start >= search.long_seed_words:
                crosses_boundary[max(start - search.window + 1, 0) : start] = True
                crosses_boundary[
                    max(end - search.min_words + 1, 0) : end
                    - search.long_seed_words
                    + 1
                ] = True
        if region["doc_id"] == region["source_doc_id"] or all(
            is_covered[start:end].all() for start, end, *_ in exact_matches
        ):
            continue
        for passage in aligner.align(chain):
            if (
                passage.end - passage.start >= search.min_words
                and not is_covered[passage.start : passage.end].all()
            ):
                is_covered[passage.start : passage.end] = True
                passages.append(passage)

    region_offsets = [region["start"]] * 2 + [region["source_start"]] * 2 + [0]
    shingles = hash_shingles(words, search.min_words).view(np.int64)
    positions = np.flatnonzero(crosses_boundary[: len(shingles)])
    # A shingle that needs no source may still be the source for another document, so keep one occurrence of it.
    cumulative_uncovered = lengths_to_offsets(
        ~is_covered & (region["doc_id"] != region["source_doc_id"])
    )
    is_needed = (
        cumulative_uncovered[positions + search.min_words]
        > cumulative_uncovered[positions]
    )
    is_needed[np.unique(shingles[positions], return_index=True)[1]] = True
    positions = positions[is_needed]
    return {
        "doc_id": region["doc_id"],
        "source_doc_id": region["source_doc_id"],
        "passages": [
            tuple(np.add(passage, region_offsets).tolist()) for passage in passages
        ],
        "seeds": shingles[positions],
        "places": (positions + region["start"]).astype(np.int32),
    }


def _is_exact_match(match: Match, words: np.ndarray, source: np.ndarray) -> bool:
    """Verify a match word by word to guard against seed hash collisions."""
    matched_words = words[match.start : match.end]
    return (
        len(matched_words) == match.columns
        and matched_words.tobytes()
        == source[match.source_start : match.source_end].tobytes()
    )
