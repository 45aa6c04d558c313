"""Sales summaries and rankings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    var_samp,
    when,
)

from featloom.functions.dates import period_start
from featloom.functions.numeric import sum_or_zero
from featloom.operators.ordering import top_and_bottom_k_per_group, with_position
from featloom.operators.series import SeriesKeys, fill_gaps
from featloom.plans import job
from featloom.plans.retail.sales import (
    CATEGORY,
    FIRST_YEAR,
    ITEM,
    PERIOD,
    PRICE,
    SHOP,
    UNITS,
    period_range,
    revenue,
    sold_on,
)
from featloom.session import materialize, materialize_as_parquet
from featloom.sources.tables import load_table
from featloom.sources.workspace import Workspace

SHOPS_PER_TABLE = 1000
SUMMER = (date(2014, 6, 1), date(2014, 8, 31))
SEPTEMBER = (date(2014, 9, 1), date(2014, 9, 30))
DECEMBER = (date(2014, 12, 1), date(2014, 12, 31))
REPORT_SHOP_ID = 25


@job
def retail_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top September shop, top summer category, constant-price item count and one shop's daily variance."""
    shops = load_table(spark, data_dir, "shops")
    catalog = load_table(spark, data_dir, "catalog_items")
    sales = load_table(spark, data_dir, "daily_sales").join(shops, SHOP, "left_semi")

    constant_price_items = (
        sales.groupBy(ITEM)
        .agg((F.min(PRICE) == F.max(PRICE)).alias("constant"))
        .filter("constant")
    )
    shop_sales = (
        filter_sales_by_date(sales, *DECEMBER)
        .filter(col(SHOP) == REPORT_SHOP_ID)
        .join(catalog, ITEM, "left_semi")
    )
    daily_units = shop_sales.groupBy("sale_date").agg(F.sum(UNITS).alias("units"))
    metrics = {
        "top_shop": _get_top_by_revenue(
            filter_sales_by_date(sales, *SEPTEMBER), shops, SHOP, "shop_name"
        ),
        "top_category": _get_top_by_revenue(
            filter_sales_by_date(sales, *SUMMER), catalog, ITEM, CATEGORY
        ),
        "constant_price_items": constant_price_items.join(
            catalog, ITEM, "left_semi"
        ).agg(count("*").alias("answer")),
        "daily_variance": daily_units.agg(var_samp("units").alias("answer")),
    }
    metric_dfs = [
        df.select(lit(name).alias("question"), "*") for name, df in metrics.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )


@job
def sales_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise units sold by period, by shop and by category. Items without a category form one group."""
    aggregates = {
        "n_rows": count("*"),
        "n_counts": count(UNITS),
        "total_units": F.sum(UNITS),
    }
    sales = load_table(spark, data_dir, "daily_sales")
    catalog = load_table(spark, data_dir, "catalog_items")
    totals = aggregate_by_dimension(sales, catalog, aggregates).filter(
        col("dimension") != "item"
    )
    return totals.withColumn("mean_units", try_divide("total_units", "n_counts"))


@job
def top_revenue_groups(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[date, date] = SUMMER,
    places: int = 5,
) -> DataFrame:
    """Rank shops, categories and items by revenue in a date range, keeping the top and bottom ``places`` of each."""
    sales = filter_sales_by_date(
        load_table(spark, data_dir, "daily_sales"), *dates
    ).dropna(subset=[PRICE, UNITS])
    totals = aggregate_by_dimension(
        sales,
        load_table(spark, data_dir, "catalog_items"),
        {"revenue": F.sum(revenue())},
    )
    groups = totals.filter((col("dimension") != "period") & col("group_id").isNotNull())
    rounded_totals = groups.withColumn("revenue", F.round("revenue", 2))
    return top_and_bottom_k_per_group(
        rounded_totals, ["dimension"], "revenue", "group_id", places
    )


@job
def shop_month_pivot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pivot monthly units into a zero-filled month x shop matrix, and also write it with one column per shop.

    To limit the column count, ``shop_month_units`` holds only the first ``SHOPS_PER_TABLE`` shops. Any remaining
    shops are written to ``shop_month_units_1``, ``shop_month_units_2`` and so on.
    """
    workspace = Workspace(spark, work_dir)
    sales = load_table(spark, data_dir, "daily_sales")
    totals = materialize(
        sales.groupBy(SHOP, PERIOD).agg(sum_or_zero(UNITS).alias("units"))
    )
    filled = materialize_as_parquet(
        fill_gaps(totals, SeriesKeys((SHOP,), PERIOD, "units"), *period_range(totals))
    )
    month_cols = [PERIOD, period_start(col(PERIOD), FIRST_YEAR).alias("month_start")]

    shops, n_shops = with_position(totals.select(SHOP).distinct(), [SHOP])
    for table_index, offset in enumerate(range(0, max(n_shops, 1), SHOPS_PER_TABLE)):
        shop_batch = shops.filter(
            col("position").between(offset, offset + SHOPS_PER_TABLE - 1)
        )
        shop_ids = sorted(row[SHOP] for row in shop_batch.collect())
        pivoted = (
            filled.filter(col(SHOP).isin(shop_ids))
            .groupBy(*month_cols)
            .pivot(SHOP, shop_ids)
            .sum("units")
        )
        renamed = pivoted.withColumnsRenamed(
            {str(shop_id): f"shop_{shop_id}" for shop_id in shop_ids}
        )
        workspace.table(
            f"shop_month_units_{table_index}" if table_index else "shop_month_units"
        ).write(renamed)

    entries = sort_array(collect_list(struct(SHOP, "units")))
    return filled.groupBy(*month_cols).agg(
        entries[SHOP].alias("shop_ids"), entries["units"].alias("units")
    )


def filter_sales_by_date(sales: DataFrame, first: date, last: date) -> DataFrame:
    """Return sales with a valid date between ``first`` and ``last``, inclusive."""
    # A cheap filter on the year substring avoids parsing the date for most rows.
    years = [f"{year:04d}" for year in range(first.year, last.year + 1)]
    return sales.filter(
        col("sale_date").substr(7, 4).isin(years) & sold_on().between(first, last)
    )


def aggregate_by_dimension(
    sales: DataFrame, catalog: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute additive aggregates by period, shop, item and category, keyed by ``dimension`` and ``group_id``.

    The sales are scanned once. Categories are rolled up from the item totals to avoid joining individual sales rows.
    """
    dimension = (
        when(grouping(PERIOD) == 0, "period")
        .when(grouping(SHOP) == 0, "shop")
        .otherwise("item")
    )
    base_totals = materialize(
        sales.groupingSets([[PERIOD], [SHOP], [ITEM]], PERIOD, SHOP, ITEM)
        .agg(
            dimension.alias("dimension"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(
            "dimension", coalesce(PERIOD, SHOP, ITEM).alias("group_id"), *aggregates
        )
    )
    category_totals = (
        base_totals.filter(col("dimension") == "item")
        .join(catalog, col("group_id") == col(ITEM), "left")
        .groupBy(lit("category").alias("dimension"), col(CATEGORY).alias("group_id"))
        .agg(*[F.sum(name).alias(name) for name in aggregates])
    )
    return base_totals.unionByName(category_totals)


def _get_top_by_revenue(
    sales: DataFrame, dimension: DataFrame, key: str, group_col: str
) -> DataFrame:
    group_revenue = (
        sales.groupBy(key)
        .agg(F.sum(revenue()).alias("revenue"))
        .join(dimension, key)
        .groupBy(group_col)
        .agg(F.round(F.sum("revenue"), 2).alias("revenue"))
        .dropna()
    )
    top_group = min_by(group_col, struct(-col("revenue"), group_col))
    return group_revenue.agg(
        top_group.cast("string").alias("subject"), F.max("revenue").alias("answer")
    )
