"""Build daily calendars, time series and training windows from raw station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featloom.operators.series import (
    SeriesKeys,
    build_daily_calendar,
    build_mean_series,
    with_windows,
)
from featloom.operators.splits import split_by_time
from featloom.plans import job
from featloom.session import repartition_if_small
from featloom.sources.delimited import read_csv, write_csv
from featloom.sources.tables import SCHEMAS, load_table
from featloom.sources.workspace import Workspace

STATION = "station_id"
DATE = "reading_date"
TEMPERATURE = "min_temp"
KEYS = SeriesKeys((STATION,))
SEASON_LENGTH = 365


@job
def series_csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, horizon: int = 5
) -> DataFrame:
    """Ingest CSV readings into a daily calendar table with time steps, missing dates and the forecast horizon."""
    workspace = Workspace(spark, work_dir)
    readings = read_readings(spark, export_readings(spark, data_dir, workspace))
    return workspace.table("station_days").write(
        build_daily_calendar(readings, KEYS, DATE, TEMPERATURE, horizon)
    )


@job
def sliding_windows(
    spark: SparkSession, data_dir: str, size: int = 20, validation_from: int = 1000
) -> DataFrame:
    """Build sliding-window training examples from each series, using the next value as the label."""
    windows = with_windows(load_series(spark, data_dir), KEYS, size)
    split = split_by_time(col("t"), validation_from)
    return windows.select(
        STATION, "t", "window_values", col("y").alias("label"), split.alias("split")
    )


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings table as one time series per station."""
    return station_series(load_table(spark, data_dir, "station_readings"))


def station_series(readings: DataFrame) -> DataFrame:
    """Return the mean temperature ``y`` per station and date, indexed by time step ``t``."""
    return build_mean_series(readings, KEYS, DATE, TEMPERATURE)


def export_readings(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    """Write the readings as CSV files with headers and return the output directory."""
    readings = repartition_if_small(load_table(spark, data_dir, "station_readings"))
    return workspace.export("station_readings").publish(
        lambda path: write_csv(readings, path)
    )


def read_readings(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the station, date (yyyy-MM-dd) and temperature columns by position from CSV files with headers."""
    return read_csv(spark, csv_path, SCHEMAS["station_readings"])
