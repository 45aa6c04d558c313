"""Test that approximate column profiles stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, floor, lit, log2

from featloom.operators.validation import sketch_profile
from featloom.plans.quality import checks
from tests.support import (
    assert_close,
    assert_same_rows,
    frame,
    read_rows,
    collect_records,
)


@pytest.fixture(scope="module")
def sales(tables):
    return pd.DataFrame(read_rows(tables, "daily_sales"))


def test_approx_distinct_counts_are_within_tolerance(spark, tables, sales):
    rows = collect_records(checks.profile_columns_approx(spark, tables))
    assert len(rows) == 5 * sales.date_block_num.nunique()
    for row in rows:
        column = sales[row["column_name"]]
        period_values = column[sales.date_block_num == row["date_block_num"]]
        cumulative_values = column[sales.date_block_num <= row["date_block_num"]]
        assert (row["n_rows"], row["n_null"]) == (
            len(period_values),
            period_values.isna().sum(),
        )
        assert row["n_distinct"] == pytest.approx(
            period_values.nunique(), rel=0.05, abs=2
        )
        assert row["n_distinct_so_far"] == pytest.approx(
            cumulative_values.nunique(), rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 2**17, 1, 1).select(
        floor(log2(col("id") + 1)).alias("period"),
        (col("id") / 7).alias("value"),
        lit(None).cast("string").alias("blank"),
    )
    profile = sketch_profile(df, "period")
    duplicated_profile = sketch_profile(
        df.union(df).repartition(5).sortWithinPartitions(desc("value")), "period"
    )
    assert_same_rows(
        duplicated_profile,
        profile.withColumns({name: 2 * col(name) for name in ("n_rows", "n_null")}),
    )
    result = frame(profile.where("period < 17"), "column_name", "period")
    assert_close(
        result.n_distinct, [0] * 17 + [2**period for period in range(17)], 0.03
    )


def test_approx_quartiles_have_bounded_rank_error(spark, tables, sales):
    prices = {
        shop: np.sort(group)
        for shop, group in sales.dropna(subset="item_price")
        .groupby("shop_id")
        .item_price
    }
    for row in collect_records(checks.box_stats_approx(spark, tables)):
        values = prices.pop(row["shop_id"])
        max_rank_error = 0.001 * len(values) + 1
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert (
                np.abs(
                    np.flatnonzero(values == row[name]) + 1 - quantile * len(values)
                ).min()
                <= max_rank_error
            )
        assert_close(
            row["upper_fence"] - row["lower_fence"], 4 * (row["q3"] - row["q1"])
        )
        assert (row["n"], row["n_outliers"]) == (
            len(values),
            np.sum((values < row["lower_fence"]) | (values > row["upper_fence"])),
        )
    assert not prices
