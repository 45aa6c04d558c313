"""Parquet file stream sources and a helper for running queries with the available-now trigger."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from featloom.sources.tables import SCHEMAS, load_table, table_path
from featloom.sources.workspace import Workspace

MIN_FILES_PER_BATCH = 4


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def replay_table(
    data_dir: str, table: str, workspace: Workspace, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, in no particular order, as in a backfill.

    A table with enough files is streamed in place. Otherwise it is split into files in the workspace without a
    shuffle. The split happens only once, so a restart sees the same input files.
    """
    spark = workspace.spark
    staging = workspace.export(f"{table}_arrivals")
    df = load_table(spark, data_dir, table)
    source_dir = table_path(data_dir, table)
    if not staging.latest() and len(df.inputFiles()) < max(n_batches, 2):
        rows_per_file = df.count() // (n_batches * MIN_FILES_PER_BATCH) + 1
        staging.publish(df.write.option("maxRecordsPerFile", rows_per_file).parquet)
    if staging.latest():
        source_dir = staging.path()
    n_files = len(spark.read.schema(SCHEMAS[table]).parquet(source_dir).inputFiles())
    return read_file_stream(
        spark, source_dir, table, max(math.ceil(n_files / n_batches), 1)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``start`` on the writer instead to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()
