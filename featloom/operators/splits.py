"""Splits, samples, folds and batches with exact sizes, independent of partitioning and row order.

``key`` always names a unique, non-null column. For integer IDs, only the boundary values are
computed, so the table itself is neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bround, col, expr, lit, when

from featloom.functions.randomness import seeded_hash
from featloom.operators.ordering import (
    OrderStatistics,
    with_group_position,
    with_position,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def split_by_time(
    time: Column, validation_from: int, test_from: int | None = None
) -> Column:
    """Assign ``train`` before ``validation_from``, ``test`` from ``test_from`` on, and ``validation`` in between."""
    split = when(time < validation_from, TRAIN)
    return (
        split if test_from is None else split.when(time >= test_from, TEST)
    ).otherwise(VALIDATION)


def split_by_position(df: DataFrame, key: str, train_fraction: float) -> DataFrame:
    """Add ``split``: ``train`` for the lowest ``floor(train_fraction * n)`` IDs and ``validation`` for the rest."""
    is_train = _is_in_lowest_fraction(df, col(key), train_fraction)
    return df.withColumn("split", when(is_train, TRAIN).otherwise(VALIDATION))


def mark_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add a ``sampled`` flag that is true for exactly ``floor(fraction * n)`` IDs, sampled without replacement."""
    return df.withColumn(
        "sampled", _is_in_lowest_fraction(df, _hash_id(key, seed), fraction)
    )


def split_stratified(
    df: DataFrame,
    key: str,
    label_col: str,
    train_fraction: float,
    seed: int | None,
    split_names: Sequence[str] = (TRAIN, VALIDATION),
) -> DataFrame:
    """Add ``split``, assigning ``round(train_fraction * n)`` of each label's rows to ``split_names[0]``.

    Rounding is half to even. Rows are sampled at random, or taken in key order if ``seed`` is None.
    """
    ranked = with_group_position(
        df, [label_col], [key] if seed is None else [seeded_hash(seed, key), key]
    )
    is_train = col("position") < bround(
        col("group_size") * lit(Decimal(str(train_fraction)))
    )
    return ranked.select(
        *df.columns,
        when(is_train, split_names[0]).otherwise(split_names[1]).alias("split"),
    )


def with_folds(
    df: DataFrame, key: str, folds: int, repeats: int = 0, seed: int = 0
) -> DataFrame:
    """Add ``fold``, contiguous in ID order, and ``shuffled_folds``, with one random fold assignment per repeat."""
    sort_keys = {"fold": col(key)}
    sort_keys.update(
        {f"repeat_{n}": _hash_id(key, seed * repeats + n) for n in range(repeats)}
    )
    statistics = OrderStatistics(df, sort_keys)
    boundaries = statistics.at(fold_starts(statistics.rows, folds))
    contiguous, *shuffled = (
        bucket_index(sort_key, boundaries[name]) for name, sort_key in sort_keys.items()
    )
    return df.withColumns(
        {"fold": contiguous, "shuffled_folds": array(*shuffled).cast("array<int>")}
    )


def fold_starts(row_count: int, folds: int) -> list[int]:
    """Return the start position of each non-empty fold after the first. Larger folds come first."""
    size, remainder = divmod(row_count, folds)
    starts = (fold * size + min(fold, remainder) for fold in range(1, folds))
    return [start for start in starts if start < row_count]


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Return the bucket index of ``value``: the number of boundaries less than or equal to it."""
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))


def with_shuffled_batches(
    df: DataFrame, key: str, batch_size: int, seed: int
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` from a global random ordering. Only the last batch may be incomplete."""
    shuffled = with_position(df, [seeded_hash(seed, key), key], "_position").frame
    batch_cols = {
        "batch_no": expr(f"_position div {batch_size:d}"),
        "slot": (col("_position") % batch_size).cast("int"),
    }
    return shuffled.withColumns(batch_cols).drop("_position")


def _hash_id(key: str, seed: int) -> Column:
    return seeded_hash(seed, col(key).cast("long"))


def _is_in_lowest_fraction(df: DataFrame, sort_key: Column, fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie in 0..1, not {fraction}")
    statistics = OrderStatistics(df, {"order": sort_key})
    target_count = int(Decimal(str(fraction)) * statistics.rows)
    return (
        sort_key <= statistics.at([target_count - 1])["order"][0]
        if target_count
        else lit(False)
    )
