"""Helpers for comparing results and for building small input tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featloom.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write tuples as Parquet input tables with their declared schemas. Requires an active Spark session."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(directory), name)
        )
    return str(directory)


def read_rows(directory: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(table_path(directory, table_name)).to_pylist()


def run_sql(directory: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if os.path.exists(table_path(directory, name)):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{table_path(directory, name)}'"
                )
        return pa.table(connection.sql(query))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dictionaries, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def frame(data: DataFrame | pa.Table, *order_by: str) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by the given columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().sort_values(list(order_by), ignore_index=True)


def least_squares(x, y) -> np.ndarray:
    """Regress ``y`` on the columns of ``x`` and return the least-squares intercept and coefficients."""
    return np.linalg.lstsq(add_intercept_column(x), np.asarray(y, float))[0]


def add_intercept_column(x) -> np.ndarray:
    """Build a design matrix by prepending a column of ones to ``x``."""
    return np.column_stack([np.ones(len(x)), np.asarray(x, float)])


def root_mean_square(errors) -> float:
    """Compute the RMSE from the given errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that values are equal within a relative and absolute tolerance. Null positions must match."""
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), tolerance, tolerance
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column.cast(pa.float64()), 5)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    names = [str(i) for i in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, names=names), [(name, "ascending") for name in names]
        )
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_nested(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual, expected.cast(actual.type), tolerance, tolerance, False, name
        )
    else:
        np.testing.assert_array_equal(np.asarray(actual), np.asarray(expected), name)
