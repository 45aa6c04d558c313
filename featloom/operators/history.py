"""Lag and recency features. Each entity must have at most one row per integer period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, when

Lags = Mapping[str, Sequence[int]]


def history_window(entity_keys: Sequence[str], period: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by period. Features over the same window share one sort."""
    return Window.partitionBy(*entity_keys).orderBy(period)


def lag_name(column: str, lag: int) -> str:
    """Return the output column name for ``column`` lagged by ``lag`` periods."""
    return f"{column}_lag_{lag}"


def with_lags(df: DataFrame, window: WindowSpec, lags: Lags) -> DataFrame:
    """Add lagged columns. Lags are measured in periods rather than rows, so a missing period yields null."""
    return df.withColumns(
        {
            lag_name(column, lag): first(column).over(window.rangeBetween(-lag, -lag))
            for column, column_lags in lags.items()
            for lag in column_lags
        }
    )


def periods_since_last(
    event: Column, period: str, window: WindowSpec, default: int = -1
) -> Column:
    """Return the number of periods since the last preceding row where ``event`` was true, or ``default`` if none."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(
        col(period) - F.max(when(event, col(period))).over(preceding), lit(default)
    )


def periods_since_first(period: str, window: WindowSpec) -> Column:
    """Return the number of periods since the entity's first row."""
    return col(period) - F.min(period).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
