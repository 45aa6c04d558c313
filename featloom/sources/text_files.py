"""Readers and writers for text formats: lines, JSON arrays and word vectors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    to_json,
    trim,
    xxhash64,
)

from featloom.session import materialize

RECORDS_PER_JSON_FILE = 50_000


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one line per row. Embedded line feeds become spaces, and nulls become empty lines."""
    # Also prefix a leading byte-order mark with a space, since readers drop a BOM at the start of a file.
    df.select(regexp_replace(column, r"\n|\A(?=\ufeff)", " ")).write.text(
        path, lineSep="\n"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines into a ``text`` column, splitting on line feeds only."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "text")


def write_json_arrays(
    df: DataFrame,
    row_key: str,
    path: str,
    records_per_file: int = RECORDS_PER_JSON_FILE,
) -> None:
    """Write files that each contain one JSON array of about ``records_per_file`` records."""
    n_files = max(math.ceil(df.count() / records_per_file), 1)
    records = array_join(collect_list(to_json(struct(*df.columns))), ",\n")
    arrays = df.groupBy(pmod(xxhash64(row_key), lit(n_files))).agg(
        format_string("[%s]", records).alias("value")
    )
    arrays.select("value").write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON array files into one row per record. A malformed file fails the job."""
    return spark.read.schema(schema).json(
        path, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )


def write_word_vectors(vectors: DataFrame, path: str) -> None:
    """Write each ``word`` and its ``vector`` components as a space-separated line."""
    line = concat_ws(" ", "word", col("vector").cast("array<string>"))
    write_lines(vectors.select(line.alias("line")), "line", path)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``vector`` from space-separated lines. Blank lines are skipped."""
    lines = (
        read_lines(spark, path)
        .filter(trim("text") != "")
        .select(split(trim("text"), " ", 2).alias("parts"))
    )
    parts = col("parts")
    return lines.select(
        parts[0].alias("word"),
        split(parts[1], " ").cast("array<float>").alias("vector"),
    )


def write_aligned_vectors(vectors: DataFrame, order_by: str, path: str) -> None:
    """Write ``words/`` and tab-separated ``vectors/``, aligned line by line when read in file name order."""
    sorted_df = materialize(vectors.orderBy(order_by).select("word", "vector"))
    write_lines(sorted_df, "word", f"{path}/words")
    vector_line = array_join(col("vector").cast("array<string>"), "\t")
    sorted_df.select(vector_line).write.text(f"{path}/vectors", lineSep="\n")
