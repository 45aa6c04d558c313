"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
)

from featloom.operators import joins
from featloom.operators.joins import (
    BROADCAST_SETTING,
    measure,
    salted_join,
    skewed_lookup,
)
from featloom.operators.language_model import take_moves
from featloom.operators.ordering import top_k_per_group
from featloom.plans.retail import encodings, reports
from featloom.plans.series import diagnostics, forecasts
from tests.support import assert_same_rows, final_plan, frame, collect_records

SHUFFLE = re.compile(r"(?<!Broadcast)(?<!Reused)Exchange ")


def test_target_encodings_sort_panel_once_without_shuffle(spark, tables):
    plan_after_expansion = final_plan(encodings.target_encodings(spark, tables)).split(
        "BroadcastHashJoin"
    )[0]
    assert plan_after_expansion.count("Sort [") == 1 and not SHUFFLE.search(
        plan_after_expansion
    )


@pytest.mark.parametrize(
    "job", [forecasts.baseline_forecast_errors, diagnostics.stationarity_test]
)
def test_series_are_aggregated_and_then_partitioned_once(spark, tables, job):
    assert len(SHUFFLE.findall(final_plan(job(spark, tables)))) == 2


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    )
    assert "WindowGroupLimit" in SHUFFLE.split(final_plan(top_k_df))[1]


def test_only_tables_within_size_threshold_are_broadcast(spark, configure):
    configure({BROADCAST_SETTING: "10000"})
    narrow_df = spark.range(100)
    assert measure(narrow_df).is_small
    assert not measure(
        narrow_df.withColumn("texts", array(repeat(lit("x"), 200)))
    ).is_small


def test_skewed_lookup_distributes_hot_keys_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "broadcast_if_small", broadcast)
    skewed_df = spark.range(0, 4000, 1, 8).select(
        "id",
        expr("CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 8 END").alias("key"),
    )
    lookup_df = spark.range(3000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skewed_lookup(skewed_df, measure(lookup_df), "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max_partition_rows(joined_df) <= 500


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_salted_join_distributes_hot_null_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(6000).withColumn("key", when(col("id") % 3 == 0, col("id")))
    lookup_df = spark.range(3000).select(
        nullif("id", lit(7)).alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    assert_same_rows(joined_df, joins.lookup(skewed_df, lookup_df, ["key"]))
    assert max_partition_rows(joined_df) < 800


def test_hot_transition_does_not_skew_partitions(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(10_000).withColumn(
        "move", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    joined_df = take_moves(
        skewed_df,
        "id",
        spark.range(10_000).select(col("id").alias("move"), F.hex("id").alias("word")),
    )
    assert (
        joined_df.filter(F.hex("move") == col("word")).count() == 10_000
        and max_partition_rows(joined_df) < 1600
    )


def test_wide_pivot_is_split_across_tables(spark, tables, workspace, monkeypatch):
    monkeypatch.setattr(reports, "SHOPS_PER_TABLE", 3)
    months = collect_records(
        reports.shop_month_pivot(spark, tables, workspace.root), "date_block_num"
    )
    shop_ids = months[0]["shop_ids"]
    for index, start in enumerate(range(0, len(shop_ids), 3)):
        chunk = frame(
            workspace.table("shop_month_units" + f"_{index}" * bool(index)).read(),
            "date_block_num",
        )
        assert list(chunk)[2:] == [
            f"shop_{shop_id}" for shop_id in shop_ids[start : start + 3]
        ]
        assert chunk.iloc[:, 2:].to_numpy().tolist() == [
            month["units"][start : start + 3] for month in months
        ]
