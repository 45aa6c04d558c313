"""Test row positions, running totals, order statistics and the dataset splits built on them."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from featloom.operators.ordering import (
    BLOCK,
    OrderStatistics,
    with_position,
    with_running_totals,
    with_sort_blocks,
)
from featloom.operators.splits import (
    mark_sample,
    split_by_position,
    split_stratified,
    with_folds,
)
from featloom.plans.access.encodings import assign_folds
from featloom.session import create_small_dataframe
from tests.support import assert_close, assert_same_rows, frame


def test_positions_are_global_across_partitions(spark, as_if_large):
    numbered_df, row_count = with_position(
        spark.range(5000).repartition(7), [desc("id")]
    )
    assert row_count == 5000 and numbered_df.where("position + id <> 4999").isEmpty()


def test_running_totals_split_hot_key_across_blocks(spark, as_if_large):
    df = spark.range(3000).select(
        "id", expr("if(id % 2 = 0, NULL, id % 7)").alias("key")
    )
    totals_df = with_running_totals(
        with_sort_blocks(df, ["id"]),
        ["key"],
        ["id"],
        {"before": col("id")},
        {"n": lit(1)},
    )
    result = frame(totals_df, "id")
    groups = result.groupby("key", dropna=False).id
    assert_close(result.before, groups.cumsum() - result.id)
    assert_close(result.n, groups.transform("size"))
    assert result[BLOCK][result.key.isna()].value_counts(normalize=True).max() < 0.5


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [3] * 40,
        [-(2**63), 2**63 - 1, 0, -1, 1],
        [*range(3000), 2**62],
        [2**n for n in range(62)] * 2,
    ],
    ids=["one", "equal", "extremes", "outlier", "powers"],
)
def test_order_statistics_are_exact(spark, values):
    df = create_small_dataframe(
        spark,
        [(value,) for value in random.Random(0).sample(values, len(values))],
        "value BIGINT",
    )
    ranks = [0, len(values) // 3, len(values) // 2, len(values) - 1]
    assert OrderStatistics(df, {"value": col("value")}).at(ranks)["value"] == [
        sorted(values)[rank] for rank in ranks
    ]


@pytest.mark.parametrize(
    ("rows", "share", "train"),
    [(2225, 0.8, 1780), (100, 0.29, 29), (1, 0.8, 0), (0, 0.8, 0)],
)
def test_positional_split_sizes(spark, rows, share, train):
    split = frame(split_by_position(spark.range(rows), "id", share), "id").split
    assert list(split) == ["train"] * train + ["validation"] * (rows - train)


def test_stratified_split_sizes_round_half_to_even(spark, as_if_large):
    sizes = {"large": 12499, "five": 5, "fifteen": 15}
    df = create_small_dataframe(
        spark,
        [(f"{label}/{n}", label) for label in sizes for n in range(sizes[label])],
        "key STRING, label STRING",
    )
    train_df = split_stratified(df, "key", "label", 0.9, seed=1).where(
        "split = 'train'"
    )
    assert dict(train_df.groupBy("label").count().collect()) == {
        "large": 11249,
        "five": 4,
        "fifteen": 14,
    }


def test_sample_depends_on_seed_not_partitioning(spark):
    df = spark.range(0, 30_000, 3)
    marked_df = mark_sample(df, "id", 0.1, seed=42)
    assert_same_rows(
        mark_sample(
            df.repartition(5).sortWithinPartitions(desc("id")), "id", 0.1, seed=42
        ),
        marked_df,
    )
    first_mask = frame(marked_df, "id").sampled
    second_mask = frame(mark_sample(df, "id", 0.1, seed=43), "id").sampled
    assert first_mask.sum() == second_mask.sum() == 1000
    assert (
        60 < (first_mask & second_mask).sum() < 140
        and 430 < first_mask[:5000].sum() < 570
    )


def test_folds_have_exact_sizes_in_every_repeat(spark, tables):
    result = frame(assign_folds(spark, tables), "request_id")
    sizes = [len(fold) for fold in np.array_split(range(len(result)), 5)]
    assert list(result.fold) == list(np.repeat(range(5), sizes))
    folds = pd.DataFrame(
        np.column_stack([result.fold, np.stack(result.shuffled_folds)])
    )
    assert [list(np.bincount(folds[repeat])) for repeat in folds] == [sizes] * 4
    assert_close(folds.corr(), np.eye(4), 0.15)


def test_fewer_rows_than_folds(spark):
    assert list(frame(with_folds(spark.range(3), "id", folds=5), "id").fold) == [
        0,
        1,
        2,
    ]
