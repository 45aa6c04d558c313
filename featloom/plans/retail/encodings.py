"""Item target encodings and min-max scaling of monthly features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from featloom.functions.numeric import pearson
from featloom.operators.encoding import SCHEMES, MinMaxScaler, panel_target_encodings
from featloom.operators.splits import TRAIN, split_by_time
from featloom.plans import job
from featloom.plans.retail.sales import (
    KEYS,
    PERIOD,
    last_period,
    monthly_units,
    aggregate_priced_cells,
)
from featloom.session import materialize
from featloom.sources.tables import load_table


@job
def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode items by mean units with the plain, k-fold, leave-one-out, smoothed and expanding schemes."""
    return _build_encoded_panel(spark, data_dir).drop("prior")


@job
def mean_encoding_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five item encodings by correlation with the target. Target leakage inflates the correlation."""
    correlations = [pearson(f"enc_{scheme}", "y").alias(scheme) for scheme in SCHEMES]
    summary = _build_encoded_panel(spark, data_dir).agg(
        count("*").alias("n_rows"), F.max("prior").alias("prior"), *correlations
    )
    by_scheme = summary.unpivot(
        ["n_rows", "prior"], list(SCHEMES), "scheme", "correlation"
    )
    return by_scheme.select("scheme", "n_rows", "prior", "correlation")


@job
def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a min-max scaler on the training months and apply it to all months, including the latest (validation)."""
    cells = materialize(
        aggregate_priced_cells(load_table(spark, data_dir, "daily_sales"))
    )
    feature_cols = [name for name in cells.columns if name not in KEYS]
    split = split_by_time(col(PERIOD), validation_from=last_period(cells))
    scaler = MinMaxScaler.fit(cells.filter(split == TRAIN), feature_cols)
    scaled_cols = [scaler.scaled(name).alias(f"{name}_scaled") for name in feature_cols]
    return cells.select(*KEYS, split.alias("split"), *scaled_cols)


def _build_encoded_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = materialize(
        monthly_units(load_table(spark, data_dir, "daily_sales"), "y", clipped=False)
    )
    return panel_target_encodings(cells, KEYS, "y")
