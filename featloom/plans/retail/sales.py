"""Shared definitions for retail jobs: key columns, business thresholds and monthly aggregations of daily sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from featloom.functions.dates import parse_dotted_date
from featloom.functions.numeric import clip, sum_or_zero
from featloom.operators.history import lag_name
from featloom.operators.panel import PanelKeys, densify
from featloom.session import parallelism, estimate_task_count

KEYS = PanelKeys("date_block_num", "shop_id", "item_id")
PERIOD, SHOP, ITEM = KEYS
CATEGORY = "item_category_id"
PRICE, UNITS = "item_price", "item_cnt_day"
TARGET = "item_cnt_month"
LAST_MONTH_UNITS = lag_name("y", 1)

# The year whose January is period 0.
FIRST_YEAR = 2013
# Prices and daily counts at or above these thresholds are data entry errors.
OUTLIER_LIMITS = {PRICE: 100_000, UNITS: 1001}
# Maps each duplicate shop id to its canonical id.
SHOP_MERGES = {0: 57, 1: 58, 10: 11}
# Monthly units are clipped to 0..20 for forecasting and scoring.
MAX_MONTHLY_UNITS = 20
# Lags used by the sales models, in months. The first twelve periods are only used to compute these lags.
LAGS = (1, 2, 3, 6, 12)
WARM_UP_PERIODS = 12
# Estimated aggregation memory for one (period, shop, item) cell with a few aggregates.
CELL_BYTES = 100


def sold_on() -> Column:
    """Parse ``sale_date``, returning null unless it is a valid dd.MM.yyyy date."""
    return parse_dotted_date(col("sale_date"))


def revenue() -> Column:
    """Compute revenue as price times units."""
    return col(PRICE) * col(UNITS)


def clip_units(units: Column) -> Column:
    """Clip monthly units to the forecast range."""
    return clip(units, 0, MAX_MONTHLY_UNITS)


def last_period(df: DataFrame) -> int:
    """Return the latest period, or -1 for an empty table."""
    return df.agg(coalesce(F.max(PERIOD), lit(-1))).first()[0]


def period_range(df: DataFrame) -> tuple[int, int]:
    """Return the earliest and latest periods, or the empty range (0, -1) for an empty table."""
    return tuple(
        df.agg(
            coalesce(F.min(PERIOD), lit(0)), coalesce(F.max(PERIOD), lit(-1))
        ).first()
    )


def group_by_cell(sales: DataFrame) -> GroupedData:
    """Group sales by period, shop and item.

    Most groups have few rows, so map-side aggregation holds much of each input file in memory. Large tables are
    therefore repartitioned by key first to bound the size of each task.
    """
    spark = sales.sparkSession
    n_partitions = (
        0
        if sales.isStreaming
        else estimate_task_count(spark, sales.count() * CELL_BYTES)
    )
    return (
        sales.repartition(n_partitions, *KEYS)
        if n_partitions > parallelism(spark)
        else sales
    ).groupBy(*KEYS)


def monthly_units(
    sales: DataFrame, output_col: str = TARGET, clipped: bool = True
) -> DataFrame:
    """Sum units, net of returns, for every period, shop and item with sales rows."""
    units = sum_or_zero(UNITS)
    return group_by_cell(sales).agg(
        (clip_units(units) if clipped else units).alias(output_col)
    )


def build_lagged_panel(sales: DataFrame) -> DataFrame:
    """Build the shop-item panel of clipped units ``y`` and their one-month lag ``LAST_MONTH_UNITS`` (0 if missing)."""
    return densify(monthly_units(sales, "y"), KEYS, lags={"y": [1]}, default=0.0)


def aggregate_priced_cells(sales: DataFrame) -> DataFrame:
    """Compute ``mean_price``, ``n_rows``, ``revenue`` and ``units`` per cell, skipping rows missing price or units."""
    return (
        sales.dropna(subset=[PRICE, UNITS])
        .groupBy(*KEYS)
        .agg(
            avg(PRICE).alias("mean_price"),
            count("*").alias("n_rows"),
            F.sum(revenue()).alias("revenue"),
            F.sum(UNITS).alias("units"),
        )
    )
