"""Row-level validation rules and column profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from featloom.functions.numeric import sum_or_zero

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

Rules = Mapping[str, Column]


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails. A rule fails only when its condition is true."""
    return concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )


def compute_failure_rates(
    counts: DataFrame, keys: Sequence[str], rules: Sequence[str]
) -> DataFrame:
    """Aggregate ``n_rows`` and per-rule failure count columns into ``n_failed`` and ``share`` by group and ``rule``."""
    totals = counts.groupBy(*keys).agg(
        *[sum_or_zero(name).alias(name) for name in ("n_rows", *rules)]
    )
    by_rule = totals.unpivot([*keys, "n_rows"], list(rules), "rule", "n_failed")
    return by_rule.select(
        *keys,
        "rule",
        "n_rows",
        "n_failed",
        (col("n_failed") / col("n_rows")).alias("share"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min and max of each numeric column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in df.columns
    ]
    return df.agg(array(*summaries).alias("columns")).select(inline("columns"))


def sketch_profile(df: DataFrame, period: str) -> DataFrame:
    """Profile columns by period with exact row and null counts and approximate distinct counts.

    Distinct counts are both per-period and cumulative. Only one HyperLogLog sketch per period and column is
    shuffled; cumulative counts merge the sketches instead of rescanning earlier periods.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_null"),
            hll_sketch_agg(
                when(col(name).isNotNull(), xxhash64(name)), SKETCH_BITS
            ).alias("own"),
        )
        for name in df.columns
        if name != period
    ]
    sketches = (
        df.groupBy(period)
        .agg(array(*summaries).alias("columns"))
        .select(period, inline("columns"))
    )
    cumulative_sketch = hll_union_agg("own").over(
        Window.partitionBy("column_name").orderBy(period)
    )
    estimates = {
        "n_distinct": _estimate_distinct_count("own"),
        "n_distinct_so_far": _estimate_distinct_count("so_far"),
    }
    return (
        sketches.withColumn("so_far", cumulative_sketch)
        .withColumns(estimates)
        .drop("own", "so_far")
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    # Union the sketch with itself, because an unmerged sketch uses an estimator that depends on input order.
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))
