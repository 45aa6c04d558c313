"""Data drift metrics against a baseline. ``is_new`` is a non-null boolean column that is false for baseline rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from featloom.functions.metrics import rmse
from featloom.functions.numeric import pearson
from featloom.operators.joins import lookup
from featloom.operators.quantiles import QUARTILES, beyond, describe, with_fences
from featloom.session import materialize

MIN_SD = 1e-9
SIDES = {"base": False, "new": True}


def numeric_shift(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    is_new: Column,
    copies: Column | int = 1,
) -> DataFrame:
    """Compare baseline and new count, mean, SD and quartiles per group and ``feature``; ``mean_shift`` is in SDs."""
    flagged = df.withColumns({"_new": is_new, "_copies": lit(copies)})
    unpivoted = flagged.unpivot(
        [*keys, "_new", "_copies"], list(features), "feature", "value"
    )
    summary = describe(unpivoted, [*keys, "feature", "_new"], "value", col("_copies"))
    metrics = {name: col(name) for name in ("n", "mean", "sd", *QUARTILES)}
    pivoted = summary.groupBy(*keys, "feature").agg(*_pivot_base_and_new(metrics))
    shift = when(
        col("base_sd") >= MIN_SD, (col("new_mean") - col("base_mean")) / col("base_sd")
    )
    return pivoted.fillna(0, ["base_n", "new_n"]).withColumn("mean_shift", shift)


def class_shift(df: DataFrame, features: Sequence[str], is_new: Column) -> DataFrame:
    """Compare baseline and new category counts and proportions, with a total variation ``distance`` per feature."""
    unpivoted = df.withColumn("_new", is_new).unpivot(
        "_new", list(features), "feature", "value"
    )
    count_exprs = [
        count_if(col("_new") == flag).alias(f"{side}_n") for side, flag in SIDES.items()
    ]
    counts = materialize(unpivoted.groupBy("feature", "value").agg(*count_exprs))
    totals = (
        counts.filter(col("feature") == features[0])
        .agg(*[F.sum(f"{side}_n") for side in SIDES])
        .first()
    )
    proportions = counts.withColumns(
        {
            f"{side}_share": try_divide(f"{side}_n", lit(total or 0))
            for side, total in zip(SIDES, totals)
        }
    )
    distance = F.sum(F.abs(col("base_share") - col("new_share"))) / 2
    feature_distances = proportions.groupBy("feature").agg(distance.alias("distance"))
    return proportions.withColumn("unseen", col("base_n") == 0).join(
        broadcast(feature_distances), "feature"
    )


def correlation_shift(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    is_new: Column,
    threshold: float = 0.9,
) -> DataFrame:
    """Compute the baseline and new correlations, and their ``change``, for each pair of columns.

    An absolute baseline correlation of at least ``threshold`` is flagged as ``leak`` if the pair includes the
    target, and as ``redundant`` otherwise.
    """
    pairs = list(combinations(sorted(columns), 2))
    corr_by_side = df.groupBy(is_new.alias("_new")).agg(
        array(*[pearson(a, b) for a, b in pairs]).alias("r")
    )
    pair_structs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            *_pivot_base_and_new({"corr": col("r")[i]}),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    has_target = lit(target).isin(col("column_a"), col("column_b"))
    flag = when(
        F.abs("base_corr") >= threshold, when(has_target, "leak").otherwise("redundant")
    ).otherwise("none")
    correlations = corr_by_side.agg(array(*pair_structs).alias("pairs")).select(
        inline("pairs")
    )
    return correlations.withColumns(
        {"change": col("new_corr") - col("base_corr"), "flag": flag}
    )


def with_novelty_flags(
    new_df: DataFrame,
    baseline_df: DataFrame,
    numeric: Mapping[str, str],
    categorical: Mapping[str, str],
) -> DataFrame:
    """Flag values outside the baseline's exact IQR fences and categories not seen in the baseline.

    ``numeric`` and ``categorical`` map each output flag name to the column it checks.
    """
    unpivoted = baseline_df.unpivot([], list(numeric.values()), "feature", "value")
    feature_stats = with_fences(describe(unpivoted, ["feature"], "value")).collect()
    fences = {
        row["feature"]: (row["lower_fence"], row["upper_fence"])
        for row in feature_stats
    }
    flagged = new_df.withColumns(
        {
            flag: beyond(col(name), *map(lit, fences.get(name, (None, None))))
            for flag, name in numeric.items()
        }
    )
    for flag, name in categorical.items():
        unseen = (
            new_df.select(name).distinct().subtract(baseline_df.select(name).distinct())
        )
        flagged = lookup(
            flagged, unseen.withColumn(flag, lit(True)), [name], defaults={flag: False}
        )
    return flagged


def residual_shift(
    df: DataFrame, period: str, label: Column, prediction: Column, in_baseline: Column
) -> DataFrame:
    """Summarise labels, predictions and residuals per period, and compare the error metrics with the baseline."""
    residual = label - prediction
    # Duplicate baseline rows under a null period so one aggregation yields both per-period and baseline metrics.
    group_keys = when(in_baseline, array(period, lit(None))).otherwise(array(period))
    summaries = materialize(
        df.withColumn(period, explode(group_keys))
        .groupBy(period)
        .agg(
            count("*").alias("n_cells"),
            avg(label).alias("label_mean"),
            avg(prediction).alias("prediction_mean"),
            avg(residual).alias("residual_mean"),
            stddev_samp(residual).alias("residual_sd"),
            rmse(label, prediction).alias("rmse"),
        )
    )
    baseline_summary = summaries.filter(col(period).isNull())
    baseline_stats = baseline_summary.select(
        struct("residual_mean", "residual_sd", "rmse")
    ).scalar()
    base = col("_base")
    drift_metrics = {
        "residual_shift": try_divide(
            col("residual_mean") - base["residual_mean"], base["residual_sd"]
        ),
        "rmse_ratio": try_divide("rmse", base["rmse"]),
    }
    return (
        summaries.dropna(subset=period)
        .withColumn("_base", baseline_stats)
        .withColumns(drift_metrics)
        .drop("_base")
    )


def _pivot_base_and_new(metrics: Mapping[str, Column]) -> list[Column]:
    """Build aggregate expressions that pivot the baseline and new rows into ``base_`` and ``new_`` columns."""
    return [
        F.max(when(col("_new") == flag, metric)).alias(f"{side}_{name}")
        for side, flag in SIDES.items()
        for name, metric in metrics.items()
    ]
