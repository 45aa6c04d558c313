"""Joins and lookups that handle key skew and choose whether to broadcast based on measured table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from featloom.functions.arrays import array_sum
from featloom.session import materialize, parallelism

BROADCAST_SETTING = "spark.featloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
HOT_KEYS = 50_000
ROWS_PER_SALT = 64
FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """A materialised table with its row count and whether it is small enough to broadcast."""

    frame: DataFrame
    rows: int
    is_small: bool

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small. Large tables rely on a skew-aware shuffle join."""
        return broadcast(self.frame) if self.is_small else self.frame

    def with_columns(self, columns: Mapping[str, Column]) -> SizedTable:
        """Add columns without re-estimating the table size. Intended for a few narrow columns."""
        return SizedTable(
            self.frame.withColumns(dict(columns)), self.rows, self.is_small
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure(df: DataFrame, allowance: int = 1) -> SizedTable:
    """Materialise ``df`` and compare its estimated size with ``allowance`` times ``spark.featloom.broadcastBytes``."""
    max_bytes = allowance * broadcast_limit(df.sparkSession)
    materialized = materialize(df)
    row_bytes = sum(
        _byte_size(materialized[field.name], field.dataType)
        for field in materialized.schema
    )
    row_count, total_bytes = materialized.agg(count("*"), F.sum(row_bytes)).first()
    return SizedTable(materialized, row_count, (total_bytes or 0) <= max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if it is small, to avoid shuffling the other side of a join."""
    return measure(df).join_side


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``table`` with null-safe equality on ``keys``, then fill nulls from ``defaults``."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    joined = rows.join(table.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )
    fill_exprs = {
        name: coalesce(name, lit(value)) for name, value in (defaults or {}).items()
    }
    return joined.withColumns(fill_exprs)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates back to each row. Unlike a window function, no task has to hold an entire group."""
    aggregated = df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return lookup(df, broadcast_if_small(aggregated), keys)


def skewed_lookup(
    rows: DataFrame, table: SizedTable, key: str, weight: str | None = None
) -> DataFrame:
    """Left-join rows with heavily skewed keys, such as words, to a table with one row per key.

    A small table is broadcast in full. For a large table, only the hot keys are broadcast and the remaining
    rows are shuffled; each remaining key accounts for less than ``1 / HOT_KEYS`` of all rows. ``weight`` names
    a key frequency column in the table. If it is omitted, frequencies are counted from ``rows``.
    """
    if table.is_small:
        return rows.join(table.join_side, key, "left")
    frequencies = table.frame if weight else rows.groupBy(key).count()
    hot_keys = frequencies.orderBy(desc(weight or "count"), key).limit(HOT_KEYS)
    hot_lookup = broadcast_if_small(
        hot_keys.select(key, lit(True).alias("_hot")).join(table.frame, key, "left")
    )
    flagged = rows.join(hot_lookup, key, "left")
    is_cold = col("_hot").isNull() & col(key).isNotNull()
    cold_joined = (
        flagged.filter(is_cold).select(*rows.columns).join(table.frame, key, "left")
    )
    return flagged.filter(~is_cold).drop("_hot").unionByName(cold_joined)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner or left join to a table of any size, salting hot keys to handle skew.

    Rows of each hot key are distributed across tasks by hashing ``salt_by``, and the matching table rows are
    replicated for each salt. At most ``HOT_KEYS`` key hashes are broadcast; any key beyond that limit accounts
    for less than ``1 / HOT_KEYS`` of all rows. ``rows`` is scanned twice, so it should be materialised.
    """
    counts = (
        rows.groupBy(xxhash64(key).alias("_hot"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(parallelism(rows.sparkSession))
    ).cast("int")
    hot_keys = materialize(
        counts.orderBy(desc("count"), "_hot")
        .limit(HOT_KEYS)
        .select("_hot", n_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt_col: str, salt_expr: Column) -> DataFrame:
        joined = df.withColumn("_hot", xxhash64(key)).join(
            broadcast(hot_keys), "_hot", "left"
        )
        return joined.withColumn(salt_col, salt_expr).drop("_hot", "_salts")

    n_buckets = coalesce("_salts", lit(1))
    salted = add_salt(rows, "_salt", pmod(F.hash(salt_by), n_buckets))
    replicated = add_salt(
        table, "_copy", explode(sequence(lit(0), n_buckets - 1))
    ).withColumnRenamed(key, "_key")
    join_condition = col(key).eqNullSafe(col("_key")) & (col("_salt") == col("_copy"))
    return salted.join(replicated, join_condition, how).drop("_key", "_salt", "_copy")


def broadcast_or_salted_lookup(
    rows: DataFrame, table: SizedTable, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join ``rows`` to ``table``, using a broadcast join if the table is small and ``salted_join`` otherwise."""
    if table.is_small:
        return lookup(rows, table.join_side, [key])
    return salted_join(materialize(rows), table.frame, key, salt_by, "left")


def map_elements(
    df: DataFrame,
    row_key: str,
    array_col: str,
    table: SizedTable,
    *,
    on: str,
    value: Column,
    output: str,
    weight: str | None = None,
) -> DataFrame:
    """Replace ``array_col`` with the array column ``output`` by looking up each element in ``table``.

    Elements are joined to the table's ``on`` column. ``value`` is an expression over the table's columns,
    which are null for unmatched elements. Null values are dropped and element order is preserved.
    ``row_key`` must be unique. Rows with an empty or null array are kept, with an empty ``output``.
    """
    other_cols = [name for name in df.columns if name != array_col]
    # Repartition before exploding so each row is shuffled once and the groupBy after a broadcast join stays local.
    partitioned = (
        df.repartition(parallelism(df.sparkSession), row_key) if table.is_small else df
    )
    exploded = partitioned.select(
        *other_cols, posexplode_outer(array_col).alias("_place", on)
    )
    # Attach the other columns to the first element only, to avoid duplicating them.
    row_struct = when(coalesce("_place", lit(0)) == 0, struct(*other_cols)).alias(
        "_row"
    )
    joined = skewed_lookup(
        exploded.select(row_key, "_place", on, row_struct), table, on, weight
    )

    entry = when(
        col("_place").isNotNull() & value.isNotNull(),
        struct("_place", value.alias("value")),
    )
    ordered = sort_array(collect_list(entry))["value"]
    grouped = joined.groupBy(row_key).agg(
        first("_row", ignorenulls=True).alias("_row"), ordered.alias(output)
    )
    return grouped.select(
        *[
            name if name == row_key else col("_row")[name].alias(name)
            for name in other_cols
        ],
        output,
    )


@dataclass(frozen=True)
class ArrowLookupTable:
    """A small table broadcast as Arrow arrays, used to look up array elements without exploding the arrays."""

    entries: Broadcast
    value_type: DataType

    @classmethod
    def of(cls, table: SizedTable, on: str, value: str) -> ArrowLookupTable | None:
        """Broadcast ``table``. Return None if it is too large or has duplicate keys; use ``map_elements`` instead."""
        if not table.is_small:
            return None
        arrow_table = (
            table.frame.filter(col(on).isNotNull()).select(on, value).toArrow()
        )
        keys, values = (column.combine_chunks() for column in arrow_table.columns)
        if len(keys.unique()) < len(keys):
            return None
        return cls(
            table.frame.sparkSession.sparkContext.broadcast((keys, values)),
            table.frame.schema[value].dataType,
        )

    def values_of(self, key_lists: pa.Array) -> pa.Array:
        """Look up keys in order within a task, dropping unmatched keys and null values. Null lists become empty."""
        keys, values = self.entries.value
        indices = pc.index_in(key_lists.flatten().cast(keys.type), value_set=keys)
        has_value = values.is_valid().take(indices).fill_null(False)
        offsets = np.cumsum(np.append(0, key_lists.value_lengths().fill_null(0)))
        cumulative_matches = np.cumsum(
            np.append(0, has_value.to_numpy(zero_copy_only=False))
        )
        return pa.ListArray.from_arrays(
            cumulative_matches[offsets], values.take(indices.filter(has_value))
        )

    def values(self, array_col: Column) -> Column:
        """Apply ``values_of`` to an array column using an Arrow UDF."""

        @arrow_udf(ArrayType(self.value_type))
        def look_up(key_lists: pa.Array) -> pa.Array:
            return self.values_of(key_lists)

        return look_up(array_col)


def filter_known_keys(
    rows: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key values all appear in ``reference_df``, checking each key column independently."""
    return reduce(
        lambda acc, key: acc.join(
            reference_df.select(key).distinct(), key, "left_semi"
        ),
        keys,
        rows,
    )


def _byte_size(value: Column, dtype: DataType) -> Column:
    fixed_bytes = lit(FIELD_BYTES).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        return fixed_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, ArrayType):
        element_sizes = transform(
            value, lambda element: _byte_size(element, dtype.elementType)
        )
        return fixed_bytes + coalesce(array_sum(element_sizes, "long"), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_byte_size(value[field.name], field.dataType) for field in dtype),
            fixed_bytes,
        )
    return fixed_bytes
