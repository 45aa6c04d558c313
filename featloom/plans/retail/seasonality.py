"""Monthly sales as time series: decomposition, seasonal forecasts and their disaggregation to items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    when,
)

from featloom.functions.dates import period_start
from featloom.functions.numeric import sum_or_zero
from featloom.models.autoregression import TOO_SHORT, dickey_fuller
from featloom.models.seasonal_arima import rank_seasonal_arima
from featloom.models.trend_season import COMPONENTS, TrendSeasonModel
from featloom.operators.joins import measure
from featloom.operators.series import (
    SeriesKeys,
    decompose,
    differenced_variants,
    fill_gaps,
)
from featloom.plans import job
from featloom.plans.retail.sales import (
    FIRST_YEAR,
    ITEM,
    PERIOD,
    SHOP,
    UNITS,
    last_period,
    period_range,
)
from featloom.session import materialize
from featloom.sources.tables import load_table

SERIES = SeriesKeys(("dimension", "series_id"), PERIOD)
MONTHS_PER_YEAR = 12
# Differencing lag for each variant, ordered from least to most differencing.
DIFFERENCING_LAGS = {"level": 0, "detrended": 1, "seasonal": MONTHS_PER_YEAR}


@job
def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose total, per-shop and per-item monthly sales into trend, seasonal and residual components."""
    series = monthly_series(
        load_table(spark, data_dir, "daily_sales"), ["total", "shop", "item"]
    )
    return decompose(series, SERIES, MONTHS_PER_YEAR)


@job
def sales_stationarity(
    spark: SparkSession,
    data_dir: str,
    min_length: int = 18,
    steps_per_lag: int = 6,
    min_noise: float = 1e-4,
) -> DataFrame:
    """Test which differencing makes total, per-shop and per-item monthly sales stationary.

    Each series spans its own first to last month with sales, and only gaps in between are zero-filled. The result has
    one row per series and variant, whose ``status`` explains any missing test result; see ``dickey_fuller`` for the
    statuses and parameters. ``least_differencing`` is the stationary variant with the smallest lag, if any.
    """
    series = materialize(
        monthly_series(
            load_table(spark, data_dir, "daily_sales"), ["total", "shop", "item"]
        )
    )
    variants, keys = differenced_variants(
        fill_gaps(series, SERIES), SERIES, DIFFERENCING_LAGS
    )
    test_results = dickey_fuller(variants, keys, min_length, steps_per_lag, min_noise)

    spans = series.groupBy(*SERIES.ids).agg(
        F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period")
    )
    expected_variants = spans.select(
        "*", posexplode(lit(list(DIFFERENCING_LAGS))).alias("severity", "variant")
    )
    least_differencing = min_by(
        "variant", when(col("stationary"), col("severity"))
    ).over(Window.partitionBy(*SERIES.ids))
    results = expected_variants.join(test_results, list(keys.ids), "left").fillna(
        {"status": TOO_SHORT}
    )
    return results.withColumn("least_differencing", least_differencing).drop("severity")


@job
def seasonal_arima_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 64 seasonal ARIMA orders to each shop's and item's monthly sales and rank the converged fits by AIC.

    Each series is zero-filled from its first sale to the latest month, so all forecasts are for the following month.
    Series too short to have any observations left after seasonal differencing are omitted.
    """
    series = materialize(
        monthly_series(load_table(spark, data_dir, "daily_sales"), ["shop", "item"])
    )
    return rank_seasonal_arima(
        fill_gaps(series, SERIES, last=last_period(series)), SERIES, MONTHS_PER_YEAR
    )


@job
def shop_seasonal_forecast(
    spark: SparkSession, data_dir: str, shop_horizon: int = 1, total_horizon: int = 5
) -> DataFrame:
    """Forecast per-shop and total monthly units, with trend, yearly seasonality and 80% intervals."""
    series = materialize(
        monthly_series(load_table(spark, data_dir, "daily_sales"), ["total", "shop"])
    )
    first, last = period_range(series)
    is_total = col("dimension") == "total"
    return (
        TrendSeasonModel()
        .forecast(series, SERIES, first, last, max(shop_horizon, total_horizon))
        .filter(
            col(PERIOD) <= last + when(is_total, total_horizon).otherwise(shop_horizon)
        )
        .select(
            when(is_total, "total")
            .otherwise(col("series_id").cast("string"))
            .alias("series"),
            PERIOD,
            period_start(col(PERIOD), FIRST_YEAR).alias("ds"),
            "y",
            *COMPONENTS,
        )
        .withColumnRenamed("seasonal", "yearly")
    )


@job
def forecast_middle_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month per shop, then aggregate to a total and disaggregate to items by historical unit share."""
    sales = load_table(spark, data_dir, "daily_sales")
    series = materialize(monthly_series(sales, ["shop"]))
    first, last = period_range(series)
    next_month = (
        TrendSeasonModel()
        .forecast(series, SERIES, first, last, horizon=1)
        .filter(col(PERIOD) > last)
    )
    forecasts = next_month.select(
        col("series_id").alias(SHOP), greatest("yhat", lit(0.0)).alias("shop_forecast")
    )

    shop_item_units = materialize(
        sales.groupBy(SHOP, ITEM)
        .agg(F.sum(UNITS).alias("units"))
        .filter(col("units") > 0)
    )
    shop_totals = measure(
        shop_item_units.groupBy(SHOP)
        .agg(F.sum("units").alias("shop_units"))
        .join(forecasts, SHOP)
    )
    share = col("units") / col("shop_units")
    return shop_item_units.join(shop_totals.join_side, SHOP).select(
        SHOP,
        ITEM,
        "units",
        share.alias("share"),
        "shop_forecast",
        (share * col("shop_forecast")).alias("item_forecast"),
        shop_totals.frame.agg(F.sum("shop_forecast")).scalar().alias("total_forecast"),
    )


def monthly_series(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum units as ``y`` per series and period with sales, for the given dimensions (``total``, ``shop``, ``item``)."""
    series_ids = {"total": lit(0).cast("long"), "shop": col(SHOP), "item": col(ITEM)}
    series_id_map = create_map(
        *[expr for name in dimensions for expr in (lit(name), series_ids[name])]
    )
    exploded_sales = sales.select(
        explode(series_id_map).alias(*SERIES.ids), PERIOD, UNITS
    )
    return exploded_sales.groupBy(*SERIES.ids, PERIOD).agg(
        sum_or_zero(UNITS).alias("y")
    )
