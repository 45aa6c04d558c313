"""Time series diagnostics: trend, autocorrelation, distribution and stationarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featloom.models.autoregression import TOO_SHORT, select_arma_orders, dickey_fuller
from featloom.operators.series import (
    autocorrelations,
    difference,
    differenced_variants,
    fit_linear_trends,
    normal_qq,
)
from featloom.plans import job
from featloom.plans.series.stations import KEYS, SEASON_LENGTH, load_series


@job
def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to determine its direction."""
    return fit_linear_trends(load_series(spark, data_dir), KEYS)


@job
def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 12
) -> DataFrame:
    """Compute each series' autocorrelations (ACF) and partial autocorrelations (PACF) for model selection."""
    return autocorrelations(load_series(spark, data_dir), KEYS, max_lag)


@job
def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each series to assess normality."""
    return normal_qq(load_series(spark, data_dir), KEYS)


@job
def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a unit root, before and after seasonal differencing."""
    results = dickey_fuller(
        *differenced_variants(
            load_series(spark, data_dir), KEYS, {"level": 0, "seasonal": SEASON_LENGTH}
        )
    )
    return results.filter(results.status != TOO_SHORT).drop(
        "status", "critical_1", "critical_10"
    )


@job
def arma_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ARMA orders with the lowest AIC for each seasonally differenced series."""
    differenced = (
        load_series(spark, data_dir)
        .withColumn("y", difference(KEYS, SEASON_LENGTH))
        .dropna(subset="y")
    )
    return select_arma_orders(differenced, KEYS)
