"""Helpers for loading the documents table and replacing document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, length

from featloom.sources.tables import table_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
MIN_SPLIT_BYTES = 4 << 20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table."""
    return repartition_if_small(
        spark.read.schema(SCHEMA).parquet(table_path(data_dir, "documents"))
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use every core. Return larger tables unchanged."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        docs.repartition(num_cores)
        if size_bytes < num_cores * MIN_SPLIT_BYTES
        else docs
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, to the new length."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def unpack_with_text(df: DataFrame, struct_col: str, text: Column) -> DataFrame:
    """Like ``with_text``, but unpack documents that were packed into a struct to avoid column name collisions."""
    return with_text(
        df.select(inline(array(col(struct_col).withField("text", text)))), col("text")
    )
