"""Validation rules and column profiling for the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, month, when, year

from featloom.functions.dates import period_of
from featloom.operators.joins import broadcast_if_small
from featloom.operators.quantiles import approximate_box_plot, box_plot
from featloom.operators.validation import (
    Rules,
    compute_failure_rates,
    profile,
    sketch_profile,
)
from featloom.plans import job
from featloom.plans.retail.sales import (
    FIRST_YEAR,
    ITEM,
    KEYS,
    OUTLIER_LIMITS,
    PERIOD,
    PRICE,
    SHOP,
    UNITS,
    sold_on,
)
from featloom.session import create_small_dataframe, estimate_task_count
from featloom.sources.tables import load_table

# Estimated size of a sales row in the aggregation hash tables, including its share of the group's counters.
GROUPED_ROW_BYTES = 160


def sales_rules() -> Rules:
    """Return the row-level sales validation rules shared by the batch and streaming checks."""
    return {
        "bad_date": sold_on().isNull(),
        "wrong_period": period_of(sold_on(), FIRST_YEAR) != col(PERIOD),
        "missing_price": col(PRICE).isNull(),
        "price_range": (col(PRICE) < 0) | (col(PRICE) >= OUTLIER_LIMITS[PRICE]),
        "missing_count": col(UNITS).isNull(),
        "count_range": col(UNITS) >= OUTLIER_LIMITS[UNITS],
    }


@job
def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, malformed, out-of-range, unmatched and duplicate sales rows per month and rule."""
    sales = load_table(spark, data_dir, "daily_sales")
    n_rows = col("count")
    failures = {
        name: when(is_violated, n_rows) for name, is_violated in sales_rules().items()
    }
    failures["repeated_row"] = n_rows - 1
    # Repartition first: nearly all rows are distinct, so map-side aggregation would only buffer each file in memory.
    repartitioned = sales.repartition(
        estimate_task_count(spark, sales.count() * GROUPED_ROW_BYTES), *KEYS
    )
    counts = repartitioned.groupBy(*sales.columns).count().groupBy(*KEYS)
    counts = counts.agg(
        F.sum(n_rows).alias("n_rows"),
        *[F.sum(expr).alias(name) for name, expr in failures.items()],
    )

    dimensions = {
        "unknown_shop": ("shops", SHOP),
        "unknown_item": ("catalog_items", ITEM),
    }
    for rule, (table, join_key) in dimensions.items():
        dimension_keys = broadcast_if_small(
            load_table(spark, data_dir, table).select(join_key, lit(0).alias(rule))
        )
        counts = counts.join(dimension_keys, join_key, "left").withColumn(
            rule, coalesce(rule, "n_rows")
        )
    return compute_failure_rates(counts, [PERIOD], [*failures, *dimensions])


@job
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each sales column. Dates become yyyyMMdd integers so they sort chronologically."""
    day = col("sale_date")
    sales = load_table(spark, data_dir, "daily_sales").withColumn(
        "sale_date", sold_on()
    )
    return profile(
        sales.withColumn(
            "sale_date", year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
        )
    )


@job
def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month's sales in a single pass, with approximate distinct counts."""
    return sketch_profile(load_table(spark, data_dir, "daily_sales"), PERIOD)


@job
def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for prices and daily counts, used to choose outlier thresholds."""
    values = load_table(spark, data_dir, "daily_sales").unpivot(
        [], [PRICE, UNITS], "column_name", "value"
    )
    columns = create_small_dataframe(spark, [(PRICE,), (UNITS,)], "column_name STRING")
    stats = columns.join(
        box_plot(values, ["column_name"], "value"), "column_name", "left"
    )
    return stats.fillna(0, ["n", "n_outliers"])


@job
def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every shop's price quartiles within a small rank error, and count its outliers exactly."""
    return approximate_box_plot(
        load_table(spark, data_dir, "daily_sales"), [SHOP], PRICE
    )
