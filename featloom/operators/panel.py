"""Dense period x shop x item panels, with lags and group means.

A panel is many times larger than its source sales data, so it is kept as two small tables for as long
as possible: a row per shop and period, and a row per item and period with a map of its sales by shop.
Lags are computed on those tables. Joining them then yields the output rows, which are never shuffled and
stay partitioned by item for downstream window functions. The partition count scales with the output row
count, so those windows sort in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from featloom.operators.history import Lags, history_window, lag_name, with_lags
from featloom.operators.joins import SizedTable, broadcast_if_small, lookup, measure
from featloom.operators.ordering import PositionedRows, with_position
from featloom.session import (
    map_concurrently,
    parallelism,
    create_small_dataframe,
    estimate_task_count,
)

# Shops are hashed into blocks of about this many shop-periods, which bounds the work for one item in one task.
SHOP_PERIODS_PER_BLOCK = 20_000
# Estimated in-memory size, during a sort, of an output row with a few dozen features.
PANEL_ROW_BYTES = 320

Groups = Mapping[str, Sequence[str]]


class PanelKeys(NamedTuple):
    """The names of a panel's non-null key columns. Periods are integers."""

    period: str
    shop: str
    item: str

    @property
    def history(self) -> WindowSpec:
        """Window partitioned by item and shop, ordered by period."""
        return history_window([self.item, self.shop], self.period)


def densify(
    sparse_df: DataFrame,
    keys: PanelKeys,
    shops: DataFrame | None = None,
    items: DataFrame | None = None,
    lags: Lags | None = None,
    default: float | None = None,
) -> DataFrame:
    """Return one row for every shop and item active in the same period, filling missing measures with 0.

    ``sparse_df`` has unique keys and any numeric measures; the shops and items in it count as active.
    ``shops`` and ``items`` may list these and more, once per period, and their other columns are passed
    through. ``lags`` may name any measure or passthrough column. A lag is the value for the same shop-item
    pair exactly that many periods earlier, or ``default`` if the pair had no row in that period.
    """
    period, shop, item = keys
    lags = lags or {}
    measure_cols = [name for name in sparse_df.columns if name not in keys]
    passthrough_cols = [
        name
        for df in (shops, items)
        if df is not None
        for name in df.columns
        if name not in keys
    ]

    shops = sparse_df.select(period, shop).distinct() if shops is None else shops
    shop_side = measure(_with_entity_lags(shops, [shop], period, lags, "_open"))
    estimated_rows = _estimate_panel_rows(
        shop_side.frame, sparse_df if items is None else items, keys
    )
    n_blocks = math.ceil(shop_side.rows / SHOP_PERIODS_PER_BLOCK)
    if n_blocks > 1:
        block = pmod(F.hash(shop), lit(n_blocks))
        items = sparse_df.select(period, item).distinct() if items is None else items
        items, sparse_df = items.withColumn(
            "_block", _explode_range(n_blocks)
        ), sparse_df.withColumn("_block", block)
        shop_side = shop_side.with_columns({"_block": block})
    block_cols = ["_block"] if n_blocks > 1 else []

    union_df = (
        sparse_df
        if items is None
        else sparse_df.unionByName(items, allowMissingColumns=True)
    )
    item_side = (
        union_df.repartition(
            estimate_task_count(
                sparse_df.sparkSession, estimated_rows * PANEL_ROW_BYTES
            ),
            item,
            *block_cols,
        )
        .groupBy(period, item, *block_cols)
        .agg(
            *[_collect_shop_map(shop, name).alias(name) for name in measure_cols],
            *[
                first(name, ignorenulls=True).alias(name)
                for name in passthrough_cols
                if name in union_df.columns
            ],
        )
        .transform(_with_entity_lags, [item, *block_cols], period, lags, "_offered")
    )

    def value_expr(name: str, source_col: str) -> Column:
        return (
            coalesce(try_element_at(source_col, shop), lit(0))
            if name in measure_cols
            else col(source_col)
        )

    def lag_expr(name: str, lag: int) -> Column:
        had_row = col(lag_name("_open", lag)) & col(lag_name("_offered", lag))
        return (
            when(had_row, value_expr(name, lag_name(name, lag)))
            .otherwise(default)
            .alias(lag_name(name, lag))
        )

    return _join_items_to_shops(
        item_side, shop_side, item, [period, *block_cols]
    ).select(
        *keys,
        *[
            value_expr(name, name).alias(name)
            for name in (*measure_cols, *passthrough_cols)
        ],
        *[
            lag_expr(name, lag)
            for name, column_lags in lags.items()
            for lag in column_lags
        ],
    )


def compute_entity_means(
    sparse_df: DataFrame, keys: PanelKeys, side: str, target: str, name: str
) -> DataFrame:
    """Compute the dense panel's mean ``target`` per period and ``side`` (shop or item) from the sparse rows alone."""
    other_key = keys.item if side == keys.shop else keys.shop
    counts = sparse_df.groupBy(keys.period).agg(
        count_distinct(other_key).alias("_partners")
    )
    # One row per period is small enough to broadcast at any scale.
    totals = (
        sparse_df.groupBy(keys.period, side)
        .agg(F.sum(target).alias(name))
        .join(broadcast(counts), keys.period)
    )
    return totals.withColumn(name, col(name) / col("_partners")).drop("_partners")


def build_indexed_panel(sparse_df: DataFrame, keys: PanelKeys) -> PositionedRows:
    """Build the dense panel from materialized sparse rows, with a ``position`` ordered by period, shop and item.

    Only the shop and item tables are sorted. Positions are derived from their ranks and per-period row counts.
    """
    spark, (period, shop, item) = sparse_df.sparkSession, keys

    def rank_and_count(side: str) -> tuple[DataFrame, list]:
        ranked_df = with_position(
            sparse_df.select(period, side).distinct(),
            [period, side],
            f"_rank_of_{side}",
        ).frame
        return ranked_df, sorted(ranked_df.groupBy(period).count().collect())

    (shops, shop_counts), (items, item_counts) = map_concurrently(
        spark, rank_and_count, (shop, item)
    )
    offsets = []
    n_rows = 0
    shop_offset = 0
    item_offset = 0
    for (period_id, n_shops), (_, n_items) in zip(shop_counts, item_counts):
        offsets.append(
            (period_id, n_items, n_rows - shop_offset * n_items - item_offset)
        )
        n_rows = n_rows + n_shops * n_items
        shop_offset = shop_offset + n_shops
        item_offset = item_offset + n_items
    periods = broadcast(
        create_small_dataframe(
            spark, offsets, f"{period} INT, _items BIGINT, _shift BIGINT"
        )
    )
    base_position = (col("_shift") + col(f"_rank_of_{shop}") * col("_items")).alias(
        "_first"
    )
    panel = densify(
        sparse_df,
        keys,
        shops.join(periods, period).select(period, shop, base_position),
        items,
    )
    position = (col("_first") + col(f"_rank_of_{item}")).alias("position")
    return PositionedRows(panel.select(*sparse_df.columns, position), n_rows)


def compute_group_means(
    sparse_df: DataFrame,
    keys: PanelKeys,
    shops: DataFrame,
    items: DataFrame,
    target: str,
    groups: Groups,
) -> DataFrame:
    """Compute the dense panel's mean ``target`` by period and each group's attributes, in a column named for the group.

    The inputs are as for ``densify``, and attributes are the shop key or other columns of ``shops`` and ``items``.
    The result has one row per period and attribute combination, and a mean is null if any of its attributes is null.
    Items with equal attributes are pre-aggregated to avoid building the full panel.
    """
    period, shop, item = keys
    attributes = list(
        dict.fromkeys(name for group_cols in groups.values() for name in group_cols)
    )
    item_attrs = [name for name in attributes if name in items.columns]
    shop_attrs = [name for name in attributes if name not in (shop, *item_attrs)]

    item_groups = items.select(period, item, struct(*item_attrs).alias("_kind"))
    sums = (
        sparse_df.join(item_groups, [period, item])
        .groupBy(period, shop, "_kind")
        .agg(F.sum(target).alias("_sum"))
    )
    item_counts = item_groups.groupBy(period, "_kind").agg(count("*").alias("_cells"))
    group_panel = densify(
        sums,
        PanelKeys(period, shop, "_kind"),
        shops.select(period, shop, *shop_attrs),
        item_counts,
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("_sum", "_cells")]
    totals = measure(
        group_panel.select("*", "_kind.*").groupBy(period, *attributes).agg(*sum_exprs)
    )
    mean_exprs = [
        _null_if_any_null(group_cols, col(name)).alias(name)
        for name, group_cols in groups.items()
    ]
    return _compute_rollup_means(totals, period, groups).select(
        period, *attributes, *mean_exprs
    )


def with_lagged_means(
    panel: DataFrame, means: DataFrame, period: str, groups: Groups, had_row: Column
) -> DataFrame:
    """Add the ``compute_group_means`` output at lag 1 in one join; null unless the pair ``had_row`` in that period."""
    lag_names = {name: lag_name(name, 1) for name in groups}
    lagged_means = broadcast_if_small(
        means.withColumn(period, col(period) + 1).withColumnsRenamed(lag_names)
    )
    joined = lookup(panel, lagged_means, means.drop(*groups).columns)
    return joined.withColumns(
        {name: when(had_row, col(name)) for name in lag_names.values()}
    )


def lagged_item_mean(
    keys: PanelKeys, target: str, attributes: Sequence[str], lag: int = 0
) -> Column:
    """Return the mean ``target`` by item and ``attributes``, ``lag`` periods earlier, without shuffling the panel."""
    lag_window = history_window([keys.item, *attributes], keys.period).rangeBetween(
        -lag, -lag
    )
    return _null_if_any_null(attributes, avg(target).over(lag_window))


def _estimate_panel_rows(shops: DataFrame, items: DataFrame, keys: PanelKeys) -> int:
    """Estimate the panel's row count. ``items`` may contain duplicate items within a period."""
    item_counts = items.groupBy(keys.period).agg(
        approx_count_distinct(xxhash64(keys.item), 0.1).alias("items")
    )
    period_counts = (
        shops.groupBy(keys.period).count().join(broadcast(item_counts), keys.period)
    )
    return period_counts.agg(F.sum(col("count") * col("items"))).first()[0] or 0


def _compute_rollup_means(totals: SizedTable, period: str, groups: Groups) -> DataFrame:
    """Add group means using windows after one shuffle if ``totals`` is small, else an aggregate and join per group."""
    means = totals.frame
    if totals.is_small:
        means = means.repartition(parallelism(means.sparkSession), period)
    for name, attributes in groups.items():
        keys = [period, *attributes]
        sums = (F.sum("_sum"), F.sum("_cells"))
        if totals.is_small:
            means = means.withColumn(
                name,
                try_divide(*[total.over(Window.partitionBy(*keys)) for total in sums]),
            )
        else:
            means = lookup(
                means,
                totals.frame.groupBy(*keys).agg(try_divide(*sums).alias(name)),
                keys,
            )
    return means


def _null_if_any_null(attributes: Sequence[str], value: Column) -> Column:
    for name in attributes:
        value = when(col(name).isNotNull(), value)
    return value


def _collect_shop_map(shop: str, measure_col: str) -> Column:
    return map_from_entries(
        collect_list(when(col(measure_col) != 0, struct(shop, measure_col)))
    )


def _with_entity_lags(
    side: DataFrame, entity: Sequence[str], period: str, lags: Lags, marker: str
) -> DataFrame:
    """Lag the requested columns present in ``side``, plus a ``marker`` flag for whether the entity was active."""
    entity_lags = {
        name: column_lags for name, column_lags in lags.items() if name in side.columns
    }
    entity_lags[marker] = sorted(
        {lag for column_lags in lags.values() for lag in column_lags}
    )
    return with_lags(
        side.withColumn(marker, lit(True)), history_window(entity, period), entity_lags
    )


def _join_items_to_shops(
    item_side: DataFrame, shop_side: SizedTable, item: str, join_keys: Sequence[str]
) -> DataFrame:
    """Join the item and shop tables. There are few periods, so a shuffle join is salted by item to avoid skew."""
    if shop_side.is_small:
        return item_side.join(shop_side.join_side, list(join_keys))
    n_tasks = parallelism(item_side.sparkSession)
    n_salts = math.ceil(
        n_tasks * SHOP_PERIODS_PER_BLOCK / max(shop_side.rows, SHOP_PERIODS_PER_BLOCK)
    )
    items = item_side.withColumn("_salt", pmod(F.hash(item), lit(n_salts))).repartition(
        n_tasks, *join_keys, "_salt"
    )
    shops = shop_side.frame.withColumn("_salt", _explode_range(n_salts)).repartition(
        n_tasks, *join_keys, "_salt"
    )
    return items.join(shops.hint("shuffle_hash"), [*join_keys, "_salt"])


def _explode_range(limit: int) -> Column:
    return explode(sequence(lit(0), lit(limit - 1)))
