"""Streaming validation and monthly feature aggregation for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when
from pyspark.sql.streaming import DataStreamWriter

from featloom.functions.numeric import sum_or_zero
from featloom.operators.validation import failed_rules
from featloom.plans import job
from featloom.plans.quality.checks import sales_rules
from featloom.plans.retail.sales import KEYS, PRICE, TARGET, UNITS, clip_units, revenue
from featloom.sources.tables import SCHEMAS
from featloom.sources.versions import VersionedTable
from featloom.sources.workspace import Workspace
from featloom.streaming.arrivals import run_available_now, replay_table

TOTALS_SCHEMA = (
    "date_block_num INT, shop_id BIGINT, item_id BIGINT, n_rows BIGINT, units DOUBLE, revenue DOUBLE, "
    "price_sum DOUBLE, n_prices BIGINT"
)


@job
def stream_validate_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate streaming sales, accepting valid rows and quarantining invalid ones with their failed rules."""
    workspace = Workspace(spark, work_dir)
    run_available_now(
        validation_writer(replay_table(data_dir, "daily_sales", workspace), workspace)
    )
    return checked_sales(workspace)


def validation_writer(sales: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Build a writer partitioned by ``verdict``; one sink log commits accepted and quarantined rows exactly once."""
    df = sales.withColumn("failed_rules", failed_rules(sales_rules()))
    df = df.withColumn(
        "verdict", when(col("failed_rules") == "", "accepted").otherwise("quarantined")
    )
    writer = df.writeStream.format("parquet").option(
        "path", workspace.stream("checked_sales")
    )
    return writer.partitionBy("verdict").option(
        "checkpointLocation", workspace.stream("validation_progress")
    )


def checked_sales(workspace: Workspace) -> DataFrame:
    """Read all committed rows. Filtering on ``verdict`` prunes the scan to the accepted or quarantined partition."""
    schema = f"{SCHEMAS['daily_sales']}, failed_rules STRING, verdict STRING"
    return workspace.spark.read.schema(schema).parquet(
        workspace.stream("checked_sales")
    )


@job
def stream_monthly_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a shared table of monthly shop-item features by upserting streaming sales."""
    workspace = Workspace(spark, work_dir)
    run_available_now(
        monthly_features_writer(
            replay_table(data_dir, "daily_sales", workspace), workspace
        )
    )
    return read_monthly_features(workspace.table("monthly_features"))


def monthly_features_writer(sales: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into the ``monthly_features`` table."""
    table = workspace.table("monthly_features")
    writer = sales.writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_monthly_features(table, batch_df, batch_id)
    )
    return writer.option(
        "checkpointLocation", workspace.stream("monthly_features_progress")
    )


def upsert_monthly_features(
    table: VersionedTable, sales: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch's totals by month, shop and item.

    Only the batch's partial aggregates are written. They are merged with earlier totals on read, and permanently
    during compaction, so the cost scales with the batch size rather than the size of the affected months.
    """
    batch_totals = sales.groupBy(*KEYS).agg(
        count("*").alias("n_rows"),
        F.sum(UNITS).alias("units"),
        F.sum(revenue()).alias("revenue"),
        F.sum(PRICE).alias("price_sum"),
        count(PRICE).alias("n_prices"),
    )
    table.append_batch(batch_totals, batch_id, compact=_sum_by_cell)


def read_monthly_features(table: VersionedTable) -> DataFrame:
    """Return the current features, with one row per month, shop and item."""
    derived_cols = {
        "mean_price": try_divide("price_sum", "n_prices"),
        TARGET: clip_units(col("units")),
    }
    return (
        _sum_by_cell(table.read_as(TOTALS_SCHEMA))
        .withColumns(derived_cols)
        .drop("price_sum", "n_prices")
    )


def _sum_by_cell(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEYS).agg(
        *[sum_or_zero(name).alias(name) for name in totals.drop(*KEYS).columns]
    )
