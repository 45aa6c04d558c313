"""Drift detection comparing the latest month's sales with a historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from featloom.operators.drift import (
    correlation_shift,
    numeric_shift,
    residual_shift,
    with_novelty_flags,
)
from featloom.plans import job
from featloom.plans.retail.sales import (
    CATEGORY,
    ITEM,
    KEYS,
    LAST_MONTH_UNITS,
    PERIOD,
    PRICE,
    SHOP,
    UNITS,
    last_period,
    aggregate_priced_cells,
    build_lagged_panel,
)
from featloom.sources.tables import load_table


@job
def out_of_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's sales that fall outside the baseline IQR fences or have an unseen shop or item."""
    sales = load_table(spark, data_dir, "daily_sales")
    latest_period = last_period(sales)
    numeric = {"price_outside": PRICE, "count_outside": UNITS}
    categorical = {"new_shop": SHOP, "new_item": ITEM}
    current = sales.filter(col(PERIOD) == latest_period)
    baseline = sales.filter(col(PERIOD) < latest_period)
    return with_novelty_flags(current, baseline, numeric, categorical).filter(
        greatest(*numeric, *categorical)
    )


@job
def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month's prices and counts with the historical baseline for each item category."""
    sales = load_table(spark, data_dir, "daily_sales")
    categories = (
        load_table(spark, data_dir, "catalog_items").select(ITEM, CATEGORY).dropna()
    )
    is_new = (col(PERIOD) == last_period(sales)).alias("is_new")
    value_counts = (
        sales.groupBy(ITEM, PRICE, UNITS, is_new).count().join(categories, ITEM)
    )
    return numeric_shift(
        value_counts, [CATEGORY], [PRICE, UNITS], col("is_new"), copies=col("count")
    )


@job
def correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure correlation drift between monthly features, and flag redundancy or target leakage."""
    sales = load_table(spark, data_dir, "daily_sales")
    monthly = aggregate_priced_cells(sales)
    is_new = col(PERIOD) == last_period(sales.dropna(subset=[PRICE, UNITS]))
    return correlation_shift(
        monthly, [name for name in monthly.columns if name not in KEYS], "units", is_new
    )


@job
def residual_drift(
    spark: SparkSession, data_dir: str, baseline_periods: int = 12
) -> DataFrame:
    """Compare monthly residuals of the naive lag-1 forecast with a baseline (its first year by default)."""
    forecast = build_lagged_panel(load_table(spark, data_dir, "daily_sales")).filter(
        col(PERIOD) >= 1
    )
    return residual_shift(
        forecast,
        PERIOD,
        col("y"),
        col(LAST_MONTH_UNITS),
        col(PERIOD) <= baseline_periods,
    )
