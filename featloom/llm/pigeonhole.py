"""Exact Hamming distance self-join of 64-bit fingerprints, based on the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within ``distance`` bits are within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds every matching pair, so
each fingerprint uses its lowest-cost allocation and skips partitions where its value is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from featloom.llm.batches import lengths_to_offsets, covariance, positions_in_runs
from featloom.llm.components import build_star_edges
from featloom.operators.joins import measure, salted_join
from featloom.session import parallelism

BITS = 64
HISTOGRAM_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
SHARD_ROWS = 256
PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Histogram:
    """The distribution of a bit slice over all fingerprints: ``near[i, d]`` is the fraction at Hamming distance
    ``d`` from ``values[i]``."""

    mask: int
    values: np.ndarray
    near: np.ndarray


@dataclass(frozen=True)
class BitPartition:
    """A group of bits, with histograms over slices narrow enough to count every value exactly."""

    bits: Sequence[int]
    histograms: Sequence[Histogram]

    def costs(
        self, fingerprints: np.ndarray, rows: int, max_distance: int
    ) -> np.ndarray:
        """Estimate each fingerprint's verification and probe cost for the thresholds ``-1..max_distance``."""
        probs = np.eye(1, max_distance + 1).repeat(len(fingerprints), axis=0)
        for histogram in self.histograms:
            slice_probs = histogram.near[
                np.searchsorted(histogram.values, fingerprints & histogram.mask)
            ]
            probs = np.column_stack(
                [
                    (probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in range(max_distance + 1)
                ]
            )
        probe_counts = np.array(
            [comb(len(self.bits), n_flips) for n_flips in range(max_distance + 1)],
            float,
        )
        return np.pad(
            np.cumsum(rows * probs + PROBE_COST * probe_counts, axis=1),
            ((0, 0), (1, 0)),
        )

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        return np.array(
            [
                _bit_mask(subset)
                for n_flips in range(threshold + 1)
                for subset in combinations(self.bits, n_flips)
            ]
        )


def build_hamming_edges(
    nodes: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Build ``(node, parent)`` edges with the same connected components as the graph of pairs within ``distance``.

    ``nodes`` must be a materialized table of distinct ``fingerprint`` values; each edge links two of them. Every
    fingerprint is indexed once per bit partition and probes the buckets within its thresholds. Large buckets are
    sharded, with probes replicated to every shard. Candidates are verified locally and immediately reduced to a
    spanning forest, so no pairs are shuffled. ``n_partitions`` defaults to the lowest-cost number of bit partitions.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must lie in 0..{BITS - 1}, not {distance}")
    n_rows, _, cov_matrix = covariance(
        nodes.select("fingerprint"), lambda column: unpack_bits(column.to_numpy()), BITS
    )
    bit_groups = group_correlated_bits(
        cov_matrix, n_partitions or choose_partition_count(n_rows, distance)
    )
    partitions = _build_bit_partitions(nodes, bit_groups, n_rows, distance)

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(batch, partitions, n_rows, distance)

    index_entries = nodes.select(
        posexplode(_masked_fingerprints(bit_groups)).alias("partition", "value"),
        "fingerprint",
    )
    probes = nodes.select("fingerprint").mapInArrow(
        generate_probe_batches, "partition INT, value BIGINT, fingerprint BIGINT"
    )
    combined = index_entries.withColumn("is_probe", lit(False)).union(
        probes.withColumn("is_probe", lit(True))
    )
    bucket = xxhash64("partition", "value").alias("bucket")
    combined = combined.select(bucket, "fingerprint", "is_probe")

    hot_buckets = measure(
        index_entries.groupBy(bucket)
        .agg(F.ceil(count("*") / SHARD_ROWS).alias("shards"))
        .filter("shards > 1")
    )
    if hot_buckets.is_small:
        combined = combined.join(hot_buckets.join_side, "bucket", "left")
    else:
        combined = salted_join(
            combined, hot_buckets.frame, "bucket", "fingerprint", "left"
        )
    n_shards = coalesce("shards", lit(1))
    probe_shards = when(col("is_probe"), sequence(lit(0), n_shards - 1))
    combined = combined.withColumn(
        "shard",
        explode(probe_shards.otherwise(array(pmod(xxhash64("fingerprint"), n_shards)))),
    )
    combined = combined.select(
        xxhash64("bucket", "shard").alias("cell"), "is_probe", "fingerprint"
    )
    sorted_by_cell = combined.repartition(
        parallelism(nodes.sparkSession), "cell"
    ).sortWithinPartitions("cell", "is_probe")
    return sorted_by_cell.mapInArrow(
        lambda batches: _verify_candidates(batches, distance),
        "node BIGINT, parent BIGINT",
    )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def choose_partition_count(rows: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. More rows favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        budgets = [
            len(chunk)
            for chunk in np.array_split(range(max_distance + 1), n_partitions)
        ]
        return sum(
            comb(width, n_flips) for budget in budgets for n_flips in range(budget)
        ) * (PROBE_COST + rows / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(cov_matrix: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of equal width.

    This concentrates data skew in a few partitions, which threshold allocation can then skip.
    """
    stddev = np.sqrt(np.maximum(np.diag(cov_matrix), 1e-12))
    abs_corr = np.abs(cov_matrix / np.outer(stddev, stddev)) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for chunk in np.array_split(range(BITS), n_partitions):
        group = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=0).argmax())
            )
        ]
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(group, unassigned)].sum(axis=0).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost valid thresholds by partition and row, given ``costs[partition, row, threshold + 1]``.

    Each threshold increment uses one unit from a budget of ``distance + 1``. Dynamic programming tracks, per row,
    the minimum cost of allocating each number of units to the partitions processed so far.
    """
    n_partitions, n_rows, n_thresholds = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        totals = [
            partition_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(n_thresholds)
        ]
        backpointers.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    allocation = np.zeros((n_partitions, n_rows), np.int64)
    allocation[0] = n_thresholds - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            np.arange(n_rows), allocation[0]
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _build_bit_partitions(
    nodes: DataFrame, bit_groups: Sequence[Sequence[int]], rows: int, max_distance: int
) -> list[BitPartition]:
    slices_by_group = [
        np.array_split(group, ceil(len(group) / HISTOGRAM_BITS)) for group in bit_groups
    ]
    all_slices = [bits for slices in slices_by_group for bits in slices]
    slice_values = nodes.select(
        posexplode(_masked_fingerprints(all_slices)).alias("slice", "value")
    )
    value_counts = (
        slice_values.groupBy("slice", "value").count().toArrow().sort_by("value")
    )
    slice_ids, values, counts = (column.to_numpy() for column in value_counts.columns)

    def build_histogram(slice_id: int) -> Histogram:
        distinct_values = values[slice_ids == slice_id]
        frequencies = counts[slice_ids == slice_id] / max(rows, 1)
        pairwise_distances = _hamming_distance(
            distinct_values[:, None], distinct_values
        )
        distance_probs = np.column_stack(
            [
                (pairwise_distances == n_flips) @ frequencies
                for n_flips in range(max_distance + 1)
            ]
        )
        return Histogram(
            _bit_mask(all_slices[slice_id]), distinct_values, distance_probs
        )

    slice_ids_by_group = np.split(
        np.arange(len(all_slices)),
        np.cumsum([len(slices) for slices in slices_by_group])[:-1],
    )
    return [
        BitPartition(group, [build_histogram(slice_id) for slice_id in ids])
        for group, ids in zip(bit_groups, slice_ids_by_group)
    ]


def _generate_probes(
    batch: pa.RecordBatch,
    partitions: Sequence[BitPartition],
    rows: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    fingerprints = batch["fingerprint"].to_numpy()
    thresholds = allocate_thresholds(
        np.stack([part.costs(fingerprints, rows, max_distance) for part in partitions])
    )
    for partition_id, (partition, partition_thresholds) in enumerate(
        zip(partitions, thresholds)
    ):
        for threshold in np.unique(partition_thresholds[partition_thresholds >= 0]):
            flip_masks = partition.flips(threshold)
            row_indices = np.flatnonzero(partition_thresholds == threshold)
            for chunk in np.array_split(
                row_indices, ceil(len(row_indices) * len(flip_masks) / PAIRS_PER_STEP)
            ):
                yield pa.record_batch(
                    {
                        "partition": np.full(
                            len(chunk) * len(flip_masks), partition_id, np.int32
                        ),
                        "value": (
                            fingerprints[chunk, None] & _bit_mask(partition.bits)
                            ^ flip_masks
                        ).ravel(),
                        "fingerprint": fingerprints[chunk].repeat(len(flip_masks)),
                    }
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the candidate pairs within ``max_distance``.

    Input must be sorted by cell, with index entries first. Only the last cell's entries carry over between batches.
    """
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        cell, is_probe, fingerprint = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        carryover = [batch.filter((cell == cell[-1]) & ~is_probe)]
        entry_indices = np.flatnonzero(~is_probe)
        probe_indices = np.flatnonzero(is_probe)
        cell_starts = np.searchsorted(cell[entry_indices], cell[probe_indices])
        counts = (
            np.searchsorted(cell[entry_indices], cell[probe_indices], "right")
            - cell_starts
        )
        chunk_ids = lengths_to_offsets(counts)[:-1] // PAIRS_PER_STEP
        for chunk in np.split(
            np.arange(len(probe_indices)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            queries = fingerprint[probe_indices[chunk]].repeat(counts[chunk])
            candidates = fingerprint[
                entry_indices[
                    cell_starts[chunk].repeat(counts[chunk])
                    + positions_in_runs(counts[chunk])
                ]
            ]
            # Each matching pair is found in both directions, so keep only one.
            is_edge = (candidates < queries) & (
                _hamming_distance(candidates, queries) <= max_distance
            )
            yield pa.record_batch(
                list(build_star_edges(queries[is_edge], candidates[is_edge])),
                ["node", "parent"],
            )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return int.from_bytes(
        sum(1 << int(bit) for bit in bits).to_bytes(8, "little"), "little", signed=True
    )


def _masked_fingerprints(bit_groups: Sequence[Sequence[int]]) -> Column:
    return array(
        *[
            col("fingerprint").bitwiseAND(lit(_bit_mask(bits)).cast("long"))
            for bits in bit_groups
        ]
    )
