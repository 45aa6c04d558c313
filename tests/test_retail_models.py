"""Test sales models against NumPy reference fits, and the lifecycle of their persisted outputs."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, sin

from featloom.functions.randomness import seeded_choice
from featloom.plans.retail import features_sql, lifecycle
from featloom.plans.retail.sales import KEYS, LAGS
from featloom.sources.tables import load_table
from tests.support import (
    assert_close,
    assert_same_rows,
    frame,
    least_squares,
    read_rows,
    root_mean_square,
    run_sql,
    add_intercept_column,
    write_tables,
)

FEATURE_COLUMNS = [f"item_cnt_month_lag_{lag}" for lag in LAGS]


@pytest.fixture(scope="module")
def panel(tables):
    return (
        frame(run_sql(tables, features_sql.PANEL_LAGS), *KEYS)
        .fillna(0)
        .rename(columns={"item_cnt_month": "y"})
    )


@pytest.fixture(scope="module")
def split(panel):
    last_period = panel.date_block_num.max()
    return (
        panel[panel.date_block_num.between(12, last_period - 1)],
        panel[panel.date_block_num == last_period],
    )


def fit_ridge(x, y, alpha):
    design = add_intercept_column(x)
    return np.linalg.solve(
        design.T @ design + np.diag([0] + [alpha] * x.shape[1]), design.T @ y
    )


def assert_beats_mean_baseline(result, split):
    train, valid = split
    assert_close(result.y, valid.y)
    assert result.prediction.between(0, 20).all()
    assert root_mean_square(result.y - result.prediction) < root_mean_square(
        valid.y - train.y.mean()
    )


def make_noisy_sine_df(spark):
    noise = seeded_choice(1000, 0, "id") / 400
    return spark.range(600).select(
        "id", (col("id") % 37).alias("x"), (sin(col("id") % 37) + noise).alias("y")
    )


def test_each_feature_table_version_matches_full_recompute(spark, tables, workspace):
    expected_sql = """
        WITH versions AS (
            SELECT version_no, item_id, count(*) AS n_rows, coalesce(sum(item_cnt_day), 0) AS units,
                   avg(item_price) AS mean_price, max(date_block_num) AS last_period
            FROM (SELECT *, unnest([1, 2, 3, 4]) AS version_no, unnest([2, 1, 0, 1]) AS behind FROM daily_sales)
            WHERE date_block_num <= (SELECT max(date_block_num) FROM daily_sales) - behind GROUP BY ALL
        )
        SELECT now.*, CASE WHEN was.n_rows IS NULL THEN 'inserted' WHEN was.n_rows <> now.n_rows THEN 'updated'
                           ELSE 'unchanged' END AS change
        FROM versions now LEFT JOIN versions was ON was.item_id = now.item_id AND was.version_no = now.version_no - 1
    """
    for _ in range(2):
        assert_same_rows(
            lifecycle.versioned_feature_table(spark, tables, workspace.root),
            run_sql(tables, expected_sql),
        )


def test_repeated_or_failed_merges_create_no_new_version(spark, tables, workspace):
    sales_df = load_table(spark, tables, "daily_sales")
    table = workspace.table("items")
    lifecycle.merge_months(table, sales_df, through=5)
    lifecycle.merge_months(table, sales_df, through=5)
    with pytest.raises(Exception, match="lost on purpose"):
        lifecycle.merge_months(
            table,
            sales_df.withColumn(
                "item_price", raise_error("lost on purpose").cast("double")
            ),
            6,
        )
    assert [version.notes for version in table.history()] == [{"through_period": 5}]
    assert (
        table.read().agg(F.sum("n_rows")).first()[0]
        == sales_df.where("date_block_num <= 5").count()
    )


def test_retraining_resumes_and_keeps_the_better_model(spark, tables, panel, workspace):
    last_period = int(panel.date_block_num.max())
    expected, deployed = [], None
    for period in range(last_period - 5, last_period + 1):
        train, test = (
            panel[panel.date_block_num.between(period - 12, period - 1)],
            panel[panel.date_block_num == period],
        )
        coefficients = least_squares(train[FEATURE_COLUMNS[0]], train.y)
        candidate_rmse, deployed_rmse = (
            (
                root_mean_square(
                    test.y
                    - np.clip(
                        add_intercept_column(test[FEATURE_COLUMNS[0]]) @ model[1], 0, 20
                    )
                )
                if model
                else np.nan
            )
            for model in ((period, coefficients), deployed)
        )
        deployed = (
            deployed if candidate_rmse >= deployed_rmse else (period, coefficients)
        )
        expected.append(
            (period, *coefficients, candidate_rmse, deployed_rmse, deployed[0])
        )

    registry = workspace.model("monthly_candidates")
    lifecycle.retrain(
        registry,
        load_table(spark, tables, "daily_sales"),
        range(last_period - 5, last_period - 2),
    )
    assert_close(
        frame(
            lifecycle.dynamic_retraining(spark, tables, workspace.root),
            "date_block_num",
        ),
        expected,
    )
    assert registry.latest() == 6


def test_candidate_with_undefined_slope_is_not_deployed(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        daily_sales=[(None, period, 1, period, 1.0, 2.0) for period in range(4)],
    )
    result = (
        lifecycle.dynamic_retraining(spark, input_dir)
        .toPandas()
        .set_index("date_block_num")
    )
    assert list(result.index) == list(range(-2, 4)) and result.isna().all(axis=None)


def test_serving_table_holds_one_prediction_per_key(spark, tables, panel, workspace):
    train = panel[panel.date_block_num >= 12]
    period = panel.date_block_num.max() + 1
    keys = pd.DataFrame(read_rows(tables, "scoring_keys")).sort_values("key_id")
    lags = [
        keys.merge(panel[panel.date_block_num == period - lag], how="left").y.fillna(0)
        for lag in LAGS
    ]
    expected = np.clip(
        add_intercept_column(np.column_stack(lags))
        @ least_squares(train[FEATURE_COLUMNS], train.y),
        0,
        20,
    )

    initial_df = lifecycle.static_serving_table(spark, tables, workspace.root)
    inputs = (
        load_table(spark, tables, name) for name in ("daily_sales", "scoring_keys")
    )
    for result in (
        frame(initial_df, "key_id"),
        frame(lifecycle.publish_predictions(*inputs, workspace), "key_id"),
    ):
        assert (
            list(result.key_id) == list(keys.key_id)
            and (result.date_block_num == period).all()
        )
        assert_close(result.prediction, expected)
