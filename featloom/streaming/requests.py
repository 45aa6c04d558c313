"""Daily drift monitoring of streaming access requests against a fixed baseline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from featloom.functions.numeric import sum_or_zero
from featloom.operators.joins import broadcast_if_small, lookup
from featloom.plans import job
from featloom.plans.access.encodings import LABEL
from featloom.sources.tables import load_table
from featloom.sources.workspace import Workspace
from featloom.streaming.arrivals import run_available_now, replay_table
from featloom.streaming.totals import upsert_totals

MONITOR_FROM = date(2015, 9, 21)
DAILY_SCHEMA = (
    "request_day DATE, n_requests BIGINT, approval_rate DOUBLE, rate_change DOUBLE, division_distance DOUBLE, "
    "n_unseen BIGINT"
)


@dataclass(frozen=True)
class DriftBaseline:
    """Reference statistics for drift detection: approval rate, division distribution and known departments."""

    rows: int
    approval_rate: float | None
    shares: DataFrame
    departments: DataFrame

    @classmethod
    def of(cls, counts: DataFrame) -> DriftBaseline:
        """Build a baseline from the ``request_counts`` of the reference period."""
        n_requests, rate = counts.agg(sum_or_zero("requests"), _approval_rate()).first()
        shares = counts.groupBy("division").agg(
            (F.sum("requests") / max(n_requests, 1)).alias("baseline_share")
        )
        departments = (
            counts.select("department").distinct().withColumn("seen", lit(True))
        )
        return cls(
            n_requests,
            rate,
            broadcast_if_small(shares),
            broadcast_if_small(departments),
        )


@job
def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    monitor_from: date = MONITOR_FROM,
) -> DataFrame:
    """Monitor daily requests for approval rate drift, division distribution shift and unseen departments."""
    workspace = Workspace(spark, work_dir)
    baseline = workspace.table("baseline")
    if not baseline.latest():
        baseline.write(
            request_counts(
                load_table(spark, data_dir, "access_requests").filter(
                    _day() < monitor_from
                )
            )
        )
    request_stream = replay_table(data_dir, "access_requests", workspace).filter(
        _day() >= monitor_from
    )
    run_available_now(
        drift_writer(request_stream, DriftBaseline.of(baseline.read()), workspace)
    )
    return workspace.table("daily_drift").read_as(DAILY_SCHEMA)


def request_counts(requests: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count requests, decisions and approvals by division, department and any extra grouping keys."""
    return requests.groupBy(*extra_keys, "division", "department").agg(
        count("*").alias("requests"),
        count(LABEL).alias("decided"),
        sum_or_zero(LABEL).alias("approvals"),
    )


def drift_writer(
    requests: DataFrame, baseline: DriftBaseline, workspace: Workspace
) -> DataStreamWriter:
    """Build a writer that incrementally updates the ``daily_drift`` table.

    Each micro-batch is upserted into the stored counts, and metrics are recomputed for the affected weeks. Late
    requests therefore count towards their event date, and a replayed batch only recomputes the metrics.
    """
    counts_table = workspace.table("request_counts")
    drift_table = workspace.table("daily_drift")
    keys = ["week", "request_day", "division", "department"]

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        weeks = upsert_totals(
            counts_table,
            request_counts(batch_df, _day()).withColumn("week", _week_start()),
            keys,
            batch_id,
        )
        drift_df = daily_drift(counts_table.read(parts=weeks), baseline)
        drift_table.replace_parts(drift_df.withColumn("week", _week_start()), "week")

    return requests.writeStream.foreachBatch(update_drift).option(
        "checkpointLocation", workspace.stream("drift_progress")
    )


def daily_drift(counts: DataFrame, baseline: DriftBaseline) -> DataFrame:
    """Compute drift from the baseline for each ``request_day`` in the output of ``request_counts``."""
    daily_df = (
        lookup(counts, baseline.departments, ["department"], defaults={"seen": False})
        .groupBy("request_day")
        .agg(
            F.sum("requests").alias("n_requests"),
            _approval_rate().alias("approval_rate"),
            (_approval_rate() - lit(baseline.approval_rate)).alias("rate_change"),
            sum_or_zero(when(~col("seen"), col("requests"))).alias("n_unseen"),
        )
    )
    division_df = counts.groupBy("request_day", "division").agg(
        F.sum("requests").alias("requests")
    )
    joined_df = lookup(
        division_df, baseline.shares, ["division"], {"baseline_share": 0.0}
    ).join(daily_df, "request_day")
    # Total variation distance (half the L1 distance) equals 1 minus the overlap of the two distributions.
    overlap = F.sum(least(col("requests") / col("n_requests"), "baseline_share"))
    distance = when(lit(baseline.rows > 0), greatest(1 - overlap, lit(0.0)))
    return joined_df.groupBy(*daily_df.columns).agg(distance.alias("division_distance"))


def _week_start() -> Column:
    return trunc("request_day", "week")


def _day() -> Column:
    return to_date("requested_at").alias("request_day")


def _approval_rate() -> Column:
    return try_divide(F.sum("approvals"), F.sum("decided"))
