"""Running totals of a stream, stored in a versioned table.

State is stored in the table, so unlike a streaming aggregation it needs no watermark to bound memory use. Late
rows always count towards their event-time period, and other jobs can read the totals at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from featloom.functions.numeric import sum_or_zero
from featloom.session import materialize
from featloom.sources.versions import VersionedTable


def upsert_totals(
    table: VersionedTable, totals: DataFrame, keys: Sequence[str], batch_id: int
) -> list:
    """Add a micro-batch's totals to the stored totals by key, and return the affected partition values.

    The first key is the partition column. Affected partitions are rewritten, which suits small partitions; prefer
    ``append_batch`` for large ones. The batch ID is committed atomically with the data, so replaying a batch is
    a no-op.
    """
    partition_col = keys[0]
    totals = materialize(totals)
    affected_partitions = totals.agg(collect_set(partition_col)).first()[0]
    last_batch_id = table.notes().get("batch")
    if last_batch_id is not None:
        if batch_id <= last_batch_id:
            return affected_partitions
        totals = totals.union(
            table.read(parts=affected_partitions).select(*totals.columns)
        )
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in totals.columns if name not in keys
    ]
    merged_df = totals.groupBy(*keys).agg(*sum_exprs)
    table.replace_parts(
        merged_df.hint("rebalance", partition_col), partition_col, batch=batch_id
    )
    return affected_partitions
