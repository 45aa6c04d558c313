"""One-step-ahead temperature forecasts and their backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from featloom.functions.ensembles import best_blend_weight, stack_weights
from featloom.functions.metrics import r2, regression_metrics
from featloom.models.autoregression import fit_autoregressions, with_window_forecasts
from featloom.models.linear import moments
from featloom.operators.history import lag_name
from featloom.operators.series import difference, with_baseline_forecasts
from featloom.operators.splits import TRAIN
from featloom.plans import job
from featloom.plans.series.stations import (
    KEYS,
    SEASON_LENGTH,
    STATION,
    export_readings,
    load_series,
    read_readings,
    sliding_windows,
    station_series,
)
from featloom.session import materialize
from featloom.sources.workspace import Workspace

BASELINES = ("naive", "moving_average", "seasonal", "smoothed")
BACKTEST_FROM = 1100


@job
def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and seasonal differences and four baseline forecasts for each time step of every series."""
    differences = {f"diff_{lag}": difference(KEYS, lag) for lag in (1, SEASON_LENGTH)}
    return with_baseline_forecasts(
        load_series(spark, data_dir).withColumns(differences), KEYS, SEASON_LENGTH
    )


@job
def baseline_forecast_errors(
    spark: SparkSession, data_dir: str, test_from: int = BACKTEST_FROM
) -> DataFrame:
    """Backtest the four baseline forecasts and return error metrics per station and method."""
    test_df = baseline_forecasts(spark, data_dir).filter(col("t") >= test_from)
    metrics = [
        struct(lit(method).alias("method"), *regression_metrics(col("y"), col(method)))
        for method in BASELINES
    ]
    return (
        test_df.groupBy(STATION)
        .agg(array(*metrics).alias("errors"))
        .select(STATION, inline("errors"))
    )


@job
def blend_and_stack_forecasts(
    spark: SparkSession, data_dir: str, test_from: int = BACKTEST_FROM
) -> DataFrame:
    """Fit and evaluate a convex blend and a linear stack of each series' naive and moving-average forecasts."""
    naive = col("naive")
    moving_avg = col("moving_average")
    y = col("y")
    is_test = col("t") >= test_from
    forecasts = materialize(
        baseline_forecasts(spark, data_dir)
        .select(STATION, "t", y, naive, moving_avg)
        .dropna()
    )
    weights = (
        forecasts.filter(~is_test)
        .groupBy(STATION)
        .agg(
            best_blend_weight(y, naive, moving_avg).alias("alpha"),
            stack_weights(y, naive, moving_avg).alias("stack"),
        )
        .select(STATION, "alpha", "stack.*")
    )
    blend = col("alpha") * naive + (1 - col("alpha")) * moving_avg
    stack = col("intercept") + col("weight_a") * naive + col("weight_b") * moving_avg
    test_df = forecasts.filter(is_test).join(weights, STATION)
    return test_df.groupBy(*weights.columns).agg(
        r2(y, blend).alias("blend_r2"), r2(y, stack).alias("stack_r2")
    )


@job
def pooled_window_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, size: int = 20
) -> DataFrame:
    """Fit one linear model on all stations' training windows, including short series, and forecast held-out steps."""
    workspace = Workspace(spark, work_dir)
    lags = {
        lag_name("y", size - index): col("window_values")[index]
        for index in range(size)
    }
    windows = sliding_windows(spark, data_dir, size).withColumns(lags)
    model = moments(windows.filter(col("split") == TRAIN), [*lags, "label"]).fit(
        list(lags), "label"
    )
    model.save(workspace.model("pooled_windows"))

    validation_df = windows.filter(col("split") != TRAIN).withColumn(
        "forecast", model.prediction()
    )
    forecasts = materialize(
        validation_df.select(STATION, "t", col("label").alias("y"), "forecast")
    )
    workspace.report(
        "validation", forecasts.agg(*regression_metrics(col("y"), col("forecast")))
    )
    return forecasts


@job
def temperature_window_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a 64-lag autoregressive temperature model per station and evaluate it on the held-out years."""
    workspace = Workspace(spark, work_dir)
    return forecast_from_windows(
        read_readings(spark, export_readings(spark, data_dir, workspace)), workspace
    )


def forecast_from_windows(
    readings: DataFrame,
    workspace: Workspace,
    window_size: int = 64,
    validation_from: int = 2500,
) -> DataFrame:
    """Fit a model per station with validation data, forecast the validation steps, and save the models and metrics."""
    series = station_series(readings).withColumn(
        "last_step", F.max("t").over(KEYS.whole)
    )
    series = materialize(
        series.filter(col("last_step") >= validation_from).drop("last_step")
    )
    fitted_models = fit_autoregressions(
        series.filter(col("t") < validation_from), KEYS, window_size
    )
    models = workspace.table("station_models").write(fitted_models)
    forecasts = materialize(
        with_window_forecasts(series, KEYS, models, window_size, validation_from)
    )
    metrics = forecasts.groupBy(STATION).agg(
        *regression_metrics(col("y"), col("forecast"))
    )
    workspace.table("station_errors").write(metrics)
    return forecasts
