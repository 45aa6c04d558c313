"""Window operators over multiple time series in long format.

A series has one value per calendar step. Raw readings are first reduced to that grain with map-side
aggregation, so the series that a task sorts is bounded by the calendar length, however many rows its key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    reverse,
    row_number,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featloom.functions.arrays import array_sum
from featloom.functions.numeric import normal_quantile
from featloom.session import parallelism

MIN_SPREAD = 1e-9


class SeriesKeys(NamedTuple):
    """The names of the series ID, integer time step and value columns."""

    ids: tuple[str, ...]
    t: str = "t"
    y: str = "y"

    @property
    def whole(self) -> WindowSpec:
        """Unordered window over all rows of a series."""
        return Window.partitionBy(*self.ids)

    @property
    def steps(self) -> WindowSpec:
        """Window partitioned by series and ordered by time step."""
        return self.whole.orderBy(self.t)


def build_mean_series(
    readings: DataFrame, keys: SeriesKeys, date_col: str, value_col: str
) -> DataFrame:
    """Average the readings per series and date, and add a zero-based time step. Dates without a value are skipped."""
    daily = (
        readings.dropna(subset=value_col)
        .groupBy(*keys.ids, date_col)
        .agg(avg(value_col).alias(keys.y))
    )
    step = row_number().over(keys.whole.orderBy(date_col)) - 1
    return partition_by_series(daily, keys).select(
        *keys.ids, step.alias(keys.t), date_col, keys.y
    )


def build_daily_calendar(
    readings: DataFrame, keys: SeriesKeys, date_col: str, value_col: str, horizon: int
) -> DataFrame:
    """Return one row per day, including gaps, from each series' first reading to ``horizon`` days after its last.

    ``status`` is ``observed``, ``missing`` or ``future``. Only observed days have a value and a time step.
    """
    daily = readings.groupBy(*keys.ids, date_col).agg(
        count("*").alias("n_readings"), avg(value_col).alias(keys.y)
    )
    date_window = keys.whole.orderBy(date_col)
    indexed = partition_by_series(daily, keys).withColumns(
        {
            keys.t: (count(keys.y).over(date_window) - 1).cast("int"),
            "_next": lead(date_col).over(date_window),
        }
    )
    end_date = coalesce(date_sub("_next", 1), date_add(date_col, horizon))
    has_rows = col("_day") == col(date_col)
    is_observed = has_rows & col(keys.y).isNotNull()
    status = (
        when(is_observed, "observed")
        .when(~has_rows & col("_next").isNull(), "future")
        .otherwise("missing")
    )
    return indexed.withColumn("_day", explode(sequence(date_col, end_date))).select(
        *keys.ids,
        col("_day").alias(date_col),
        when(has_rows, col("n_readings")).otherwise(0).alias("n_readings"),
        when(is_observed, col(keys.y)).alias(keys.y),
        when(is_observed, col(keys.t)).alias(keys.t),
        status.alias("status"),
    )


def fill_gaps(
    series: DataFrame,
    keys: SeriesKeys,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Fill missing time steps in ``first..last`` with 0. The range must cover all existing steps.

    The bounds default to each series' own first and last step.
    """
    t = col(keys.t)
    start = coalesce(when(F.lag(t).over(keys.steps).isNull(), lit(first)), t)
    end = coalesce(lead(t).over(keys.steps) - 1, lit(last), t)
    step_ranges = partition_by_series(series, keys).withColumn(
        "_covers", sequence(start, end)
    )
    value = when(col("_step") == t, col(keys.y)).otherwise(0)
    exploded = step_ranges.withColumn("_step", explode("_covers"))
    return exploded.select(*keys.ids, col("_step").alias(keys.t), value.alias(keys.y))


def partition_by_series(df: DataFrame, keys: SeriesKeys) -> DataFrame:
    """Repartition by series ID so that later per-series windows and aggregations run without a shuffle."""
    return df.repartition(parallelism(df.sparkSession), *keys.ids)


def difference(keys: SeriesKeys, lag: int = 1) -> Column:
    """Return the lagged difference, which removes a trend (lag 1) or seasonality (lag equal to the season length)."""
    return col(keys.y) - F.lag(keys.y, lag).over(keys.steps)


def differenced_variants(
    series: DataFrame, keys: SeriesKeys, lags: Mapping[str, int]
) -> tuple[DataFrame, SeriesKeys]:
    """Return one differenced ``variant`` of each series per lag, and the updated keys. Lag 0 leaves it unchanged."""
    values = {
        name: difference(keys, lag) if lag else col(keys.y)
        for name, lag in lags.items()
    }
    wide = series.select(
        *keys.ids, keys.t, *[value.alias(name) for name, value in values.items()]
    )
    variant_map = map_from_arrays(lit(list(lags)), array(*lags))
    variants = wide.select(
        *keys.ids, keys.t, explode(variant_map).alias("variant", keys.y)
    ).dropna(subset=keys.y)
    return variants, keys._replace(ids=(*keys.ids, "variant"))


def lagged_rolling_mean(
    keys: SeriesKeys, column: str, max_lag: int, min_lag: int = 1
) -> Column:
    """Return the rolling mean over lags ``min_lag..max_lag``, or null if there is no value at ``max_lag``."""
    mean = avg(column).over(keys.steps.rowsBetween(-max_lag, -min_lag))
    return when(F.lag(column, max_lag).over(keys.steps).isNotNull(), mean)


def with_baseline_forecasts(
    series: DataFrame,
    keys: SeriesKeys,
    season_length: int,
    window: int = 30,
    diff_window: int = 50,
    smoothing: int = 10,
) -> DataFrame:
    """Add four one-step-ahead baseline forecasts that use only past values.

    ``naive`` is the previous value and ``moving_average`` is the mean of the last ``window`` values. ``seasonal``
    adds the mean of the last ``diff_window`` seasonal differences to the value one season ago, and
    ``smoothed`` adds it to the mean of ``smoothing`` values around that step.
    """
    mean_diff = lagged_rolling_mean(keys, "_change", diff_window)
    max_lag = season_length + smoothing // 2
    forecasts = {
        "naive": F.lag(keys.y).over(keys.steps),
        "moving_average": lagged_rolling_mean(keys, keys.y, window),
        "seasonal": col("_mean_change") + F.lag(keys.y, season_length).over(keys.steps),
        "smoothed": col("_mean_change")
        + lagged_rolling_mean(keys, keys.y, max_lag, max_lag - smoothing + 1),
    }
    differenced = series.withColumn(
        "_change", difference(keys, season_length)
    ).withColumn("_mean_change", mean_diff)
    return differenced.withColumns(forecasts).drop("_change", "_mean_change")


def with_windows(
    series: DataFrame,
    keys: SeriesKeys,
    size: int,
    stride: int = 1,
    drop_partial: bool = True,
) -> DataFrame:
    """Return every ``stride``-th step from step ``size`` on, with the preceding ``size`` values as ``window_values``.

    The row's own value is the window's label. If ``drop_partial`` is false, partial windows at the start are kept.
    Time steps must be consecutive and start at 0.
    """
    windows = series.withColumn(
        "window_values", collect_list(keys.y).over(keys.steps.rowsBetween(-size, -1))
    )
    t = col(keys.t)
    return windows.where(
        (t >= (size if drop_partial else 1)) & ((t - size) % stride == 0)
    )


def fit_linear_trends(series: DataFrame, keys: SeriesKeys) -> DataFrame:
    """Return each series' count ``n`` and least-squares ``slope`` and ``intercept`` (both null for a single value)."""
    return series.groupBy(*keys.ids).agg(
        count(keys.y).alias("n"),
        regr_slope(keys.y, keys.t).alias("slope"),
        regr_intercept(keys.y, keys.t).alias("intercept"),
    )


def decompose(series: DataFrame, keys: SeriesKeys, season_length: int) -> DataFrame:
    """Add the ``trend``, ``seasonal`` and ``residual`` components of a classical multiplicative decomposition.

    A series must span at least two seasons, have no gaps and be strictly positive; other series are
    dropped. The trend is a centred moving average, so it is null for half a season at either end.
    """
    t, y = col(keys.t), col(keys.y)
    length = count(y).over(keys.whole)
    is_contiguous = length == F.max(t).over(keys.whole) - F.min(t).over(keys.whole) + 1
    is_valid = (
        is_contiguous & (length >= 2 * season_length) & (F.min(y).over(keys.whole) > 0)
    )

    half_season = season_length // 2
    edge_sum = F.lag(y, half_season).over(keys.steps) + lead(y, half_season).over(
        keys.steps
    )
    edge_discount = 0.5 if season_length % 2 == 0 else 0.0
    trend = (
        F.sum(y).over(keys.steps.rowsBetween(-half_season, half_season))
        - edge_discount * edge_sum
    ) / season_length
    seasonal_index = avg(y / col("trend")).over(
        Window.partitionBy(*keys.ids, pmod(t, lit(season_length)))
    )
    first_season = when(col("_age") < season_length, col("_index"))
    return (
        series.withColumns({"_usable": is_valid, "_age": t - F.min(t).over(keys.whole)})
        .where("_usable")
        .withColumn("trend", trend)
        .withColumn("_index", seasonal_index)
        .withColumn("seasonal", col("_index") / avg(first_season).over(keys.whole))
        .withColumn("residual", y / (col("trend") * col("seasonal")))
        .drop("_usable", "_age", "_index")
    )


def autocorrelations(series: DataFrame, keys: SeriesKeys, max_lag: int) -> DataFrame:
    """Compute ``acf`` and ``pacf`` per ``lag_k`` in ``1..max_lag`` for non-constant series longer than ``2 * max_lag``."""
    centred = series.withColumn("_centred", col(keys.y) - avg(keys.y).over(keys.whole))
    value = col("_centred")
    products = {
        f"_product_{lag}": value * F.lag(value, lag).over(keys.steps)
        for lag in range(1, max_lag + 1)
    }
    acf = array(*[try_divide(F.sum(name), F.sum(value * value)) for name in products])
    is_valid = (count(keys.y) > 2 * max_lag) & (
        F.max(keys.y) - F.min(keys.y) >= MIN_SPREAD
    )
    correlations = (
        centred.withColumns(products)
        .groupBy(*keys.ids)
        .agg(acf.alias("acf"), is_valid.alias("_usable"))
    )
    correlations = correlations.where("_usable").withColumn(
        "pacf", _partial_autocorrelations(col("acf"))
    )
    exploded = correlations.select(
        *keys.ids, posexplode(arrays_zip("acf", "pacf")).alias("_place", "_point")
    )
    return exploded.select(*keys.ids, (col("_place") + 1).alias("lag_k"), "_point.*")


def normal_qq(series: DataFrame, keys: SeriesKeys) -> DataFrame:
    """Return normal Q-Q plot points per series: ranked values, their z-scores ``z`` and the theoretical quantiles."""
    ranked = series.select(
        *keys.ids,
        row_number().over(keys.whole.orderBy(keys.y)).alias("rank_no"),
        keys.y,
        count(keys.y).over(keys.whole).alias("_count"),
        avg(keys.y).over(keys.whole).alias("_mean"),
        stddev_pop(keys.y).over(keys.whole).alias("_sd"),
    )
    z = when(col("_sd") >= MIN_SPREAD, (col(keys.y) - col("_mean")) / col("_sd"))
    probability = col("rank_no") / (col("_count") + 1)
    points = ranked.select(
        *keys.ids, "rank_no", keys.y, z.alias("z"), probability.alias("probability")
    )
    return points.withColumn("normal_quantile", normal_quantile(col("probability")))


def collect_series_arrays(series: DataFrame, keys: SeriesKeys) -> DataFrame:
    """Collect each series into one row with its IDs and time-ordered ``values``. The series must have no gaps."""
    values = sort_array(collect_list(struct(keys.t, keys.y)))[keys.y]
    return series.groupBy(*keys.ids).agg(values.cast("array<double>").alias("values"))


def fit_per_series(
    series: DataFrame,
    keys: SeriesKeys,
    fit: Callable[[np.ndarray], Iterable[Sequence]],
    result_ddl: str,
) -> DataFrame:
    """Call ``fit`` on each series' values. Each tuple it yields becomes a row, prefixed with the series ID columns."""
    arrays = collect_series_arrays(series, keys)
    result_schema = StructType.fromDDL(result_ddl)
    result_type = pa.struct(to_arrow_schema(result_schema))
    id_cols = list(keys.ids)

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [list(fit(values.values.to_numpy())) for values in batch["values"]]
            series_ids = batch.select(id_cols).take(
                np.repeat(np.arange(len(fits)), [len(rows) for rows in fits])
            )
            results = pa.array(
                [tuple(row) for rows in fits for row in rows], result_type
            )
            yield pa.record_batch(
                [*series_ids.columns, *results.flatten()],
                names=[*id_cols, *result_schema.names],
            )

    return arrays.mapInArrow(
        fit_batches, StructType([*arrays.select(*id_cols).schema, *result_schema])
    )


def _partial_autocorrelations(acf: Column) -> Column:
    """Compute the PACF with the Durbin-Levinson recursion, solving the Yule-Walker equations one order at a time."""

    def update_state(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        previous_acf = F.slice(acf, 1, F.size(weights))

        def weighted_sum(correlations: Column) -> Column:
            return array_sum(
                zip_with(weights, correlations, lambda weight, value: weight * value)
            )

        pacf = try_divide(
            correlation - weighted_sum(reverse(previous_acf)),
            1 - weighted_sum(previous_acf),
        )
        updated = zip_with(
            weights,
            reverse(weights),
            lambda weight, reversed_weight: weight - pacf * reversed_weight,
        )
        return struct(
            array_append(updated, pacf).alias("weights"),
            array_append(state["pacf"], pacf).alias("pacf"),
        )

    empty = array().cast("array<double>")
    return aggregate(
        acf, struct(empty.alias("weights"), empty.alias("pacf")), update_state
    )["pacf"]
