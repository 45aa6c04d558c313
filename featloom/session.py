"""Spark session configuration and execution helpers shared by all operators."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featloom.sources.storage import Storage

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 12
TASK_BYTES = 128 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 2 << 20


def build_session(
    app_name: str = "featloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Operators also work in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="featloom-"))
    return sc.getCheckpointDir()


def temporary_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory and mark it for deletion on application exit."""
    return Storage(spark).create_temporary_folder(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, **options: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows column pruning and filter pushdown."""
    return _write_and_read_parquet(
        f"{temporary_dir(df.sparkSession)}/rows", df, **options
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` for one job phase, deleting its tables when the block exits.

    Within the block, Spark deletes each action's shuffle files immediately instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with Storage(spark).scratch_folder(shared_dir(spark)) as scratch_dir:
            yield lambda df: _write_and_read_parquet(
                f"{scratch_dir}/{uuid.uuid4().hex}", df
            )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Python workers' Arrow batches at about ``SMALL_BATCH_BYTES``, for wide rows such as images."""
    previous_value = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, previous_value)


def _write_and_read_parquet(path: str, df: DataFrame, **options: str) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that are compute-heavy relative to their input size.

    Adaptive query execution would coalesce such a stage into a few tasks. Use one task per core instead, or
    ``spark.sql.shuffle.partitions`` if that is larger.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def estimate_task_count(spark: SparkSession, held_bytes: float) -> int:
    """Estimate the task count needed to sort or group ``held_bytes`` with at most about ``TASK_BYTES`` per task.

    Adaptive query execution sees only compressed shuffle sizes and never adds tasks to a stage without skew.
    """
    return max(parallelism(spark), math.ceil(held_bytes / TASK_BYTES))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work. Large scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, via Arrow so reading it needs no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently so that short iterative jobs keep the cluster busy."""
    shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), value)
            for value in inputs
        ]
        return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames concurrently."""
    return map_concurrently(spark, lambda build: materialize(build()), builders)
