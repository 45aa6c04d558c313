"""Row positions, running totals and ranks over a total order, without sending a whole table or key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from featloom.operators.joins import with_group_aggregates
from featloom.session import materialize, create_small_dataframe

BLOCK = "_block"
HISTOGRAM_BITS = 10

Order = Sequence[Column | str]


class PositionedRows(NamedTuple):
    """A DataFrame with a position column, and its row count."""

    frame: DataFrame
    rows: int


class _RankSearch(NamedTuple):
    """Search state for the value at zero-based ``rank`` among a column's values in ``low..high``."""

    column: str
    low: int
    high: int
    rank: int


def with_sort_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows into blocks of similar size, numbered in sort order in the ``BLOCK`` column.

    The boundaries come from a sample, so the result is materialised to keep them fixed across retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> PositionedRows:
    """Add a consecutive, zero-based row index. ``order_by`` must not have ties.

    Rows are numbered within each sorted range partition, then offset by the row count of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks = materialize(
        sorted_df.withColumns(
            {BLOCK: spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    offsets, row_count = [], 0
    for block, size, first_id in sorted(
        blocks.groupBy(BLOCK).agg(F.count("*"), F.min(output_col)).collect()
    ):
        offsets.append((block, row_count - first_id))
        row_count += size
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, f"{BLOCK} INT, _shift BIGINT"
    )
    indexed = blocks.join(broadcast(offsets_df), BLOCK).withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return PositionedRows(indexed.drop(BLOCK, "_shift"), row_count)


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and ``group_size``. A group may span many tasks."""
    indexed = with_position(df, [*keys, *order_by]).frame
    grouped = with_group_aggregates(
        indexed, keys, _start=F.min("position"), group_size=F.count("*")
    )
    return grouped.withColumn("position", col("position") - col("_start")).drop(
        "_start"
    )


def with_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum ``running`` over the preceding rows with the same key, and ``overall`` over all rows with that key.

    ``blocks`` must have a ``BLOCK`` column that is non-decreasing in sort order, as added by ``with_sort_blocks``.
    The window is partitioned by key and block. Totals from the key's other blocks are prepended as a single
    offset row, so even a heavily skewed key stays distributed across all blocks.
    """
    overall = overall or {}
    zero = lit(0)
    block_totals = blocks.groupBy(*keys, BLOCK).agg(
        *[F.sum(value).alias(name) for name, value in {**running, **overall}.items()]
    )
    all_blocks = Window.partitionBy(*keys)
    preceding_blocks = all_blocks.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [F.sum(name).over(preceding_blocks).alias(name) for name in running]
    offset_cols += [F.sum(name).over(all_blocks).alias(name) for name in overall]
    offset_rows = block_totals.select(
        *keys, BLOCK, struct(*offset_cols).alias("_opening")
    )

    is_data = col("_opening").isNull()
    preceding_rows = Window.partitionBy(*keys, BLOCK).orderBy("_is_data", *order_by)
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    offsets = first("_opening").over(preceding_rows)
    totals = {name: coalesce(offsets[name], zero) for name in (*running, *overall)}
    for name, value in running.items():
        totals[name] += coalesce(F.sum(when(is_data, value)).over(preceding_rows), zero)
    combined = blocks.unionByName(offset_rows, allowMissingColumns=True).withColumn(
        "_is_data", is_data
    )
    return combined.withColumns(totals).filter("_is_data").drop("_opening", "_is_data")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return each group's first ``k`` rows with a one-based ``rank_no``. Tasks apply the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def top_and_bottom_k_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return each group's ``k`` highest- and ``k`` lowest-scoring rows, with their ``rank_no`` in the full ranking."""
    materialized = materialize(df)
    top = top_k_per_group(materialized, keys, [desc(score_col), asc(tie_breaker)], k)
    bottom = top_k_per_group(materialized, keys, [asc(score_col), desc(tie_breaker)], k)
    bottom = bottom.join(materialized.groupBy(*keys).count(), list(keys))
    bottom = bottom.withColumn("rank_no", col("count") + 1 - col("rank_no")).drop(
        "count"
    )
    return top.unionByName(bottom.filter(col("rank_no") > k))


class OrderStatistics:
    """Finds the exact k-th smallest values of non-null integer columns without sorting the table.

    Each scan builds a small histogram and narrows the range to the bucket that contains the rank, which
    takes at most seven scans for 64-bit values.
    """

    def __init__(self, df: DataFrame, columns: Mapping[str, Column]):
        self._values = df.select(
            *[value.cast("long").alias(name) for name, value in columns.items()]
        )
        ranges = [array(F.min(name), F.max(name)) for name in columns]
        self.rows, *bounds = self._values.agg(F.count("*"), *ranges).first()
        self._bounds = dict(zip(columns, bounds))

    def at(self, ranks: Sequence[int]) -> dict[str, list[int]]:
        """Return each column's values at the given zero-based ranks."""
        if not all(0 <= rank < self.rows for rank in ranks):
            raise ValueError(
                f"ranks {list(ranks)} do not all lie within {self.rows} rows"
            )
        searches = [
            _RankSearch(name, *bounds, rank)
            for name, bounds in self._bounds.items()
            for rank in ranks
        ]
        while ranges := sorted(
            {search[:3] for search in searches if search.low < search.high}
        ):
            histograms = dict(zip(ranges, self._histograms(ranges)))
            searches = [
                self._narrow(search, histograms.get(search[:3], []))
                for search in searches
            ]
        return {
            name: [search.low for search in searches if search.column == name]
            for name in self._bounds
        }

    def _histograms(
        self, ranges: Sequence[tuple[str, int, int]]
    ) -> list[list[tuple[int, int, int]]]:
        entries = []
        for index, (name, low, high) in enumerate(ranges):
            bucket = shiftright(
                name, max((high - low).bit_length() - HISTOGRAM_BITS, 0)
            )
            entry = struct(
                lit(index).alias("range"),
                bucket.alias("bucket"),
                col(name).alias("value"),
            )
            entries.append(when(col(name).between(low, high), entry))
        buckets = (
            self._values.select(inline(array(*entries)))
            .filter(col("range").isNotNull())
            .groupBy("range", "bucket")
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.count("*").alias("rows"),
            )
        )
        histograms = [[] for _ in ranges]
        for bucket in buckets.toArrow().to_pylist():
            histograms[bucket["range"]].append(
                (bucket["low"], bucket["high"], bucket["rows"])
            )
        return histograms

    @staticmethod
    def _narrow(
        search: _RankSearch, histogram: Sequence[tuple[int, int, int]]
    ) -> _RankSearch:
        rank = search.rank
        for low, high, count in sorted(histogram):
            if rank < count:
                return _RankSearch(
                    search.column,
                    high if rank == count - 1 else low,
                    low if rank == 0 else high,
                    rank,
                )
            rank -= count
        return search
