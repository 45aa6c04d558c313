"""Prepare MLlib training data with deterministic partitioning suited to iterative fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from featloom.session import materialize

# Sentinel for a null feature, such as the code of an unknown category.
MISSING = -1
MIN_VALUES_PER_TASK = 2_000_000
MAX_VALUES_PER_TASK = 50_000_000


def array_features(values: Column) -> Column:
    """Convert a numeric array to a vector column named ``features``."""
    return array_to_vector(values).alias("features")


def feature_values(features: Sequence[str]) -> Column:
    """Combine numeric columns into an array, replacing nulls with ``MISSING``."""
    return array(
        *[coalesce(col(name).cast("double"), lit(MISSING)) for name in features]
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Return ``feature_values`` as a vector column named ``features``."""
    return array_features(feature_values(features))


def prepare_training_data(
    examples: DataFrame, row_key: Sequence[str], values_per_row: Column | int
) -> DataFrame:
    """Repartition and materialise examples for iterative training, dropping the ``row_key`` columns.

    MLlib seeds its sampling per partition, so the partition count depends only on the sum of ``values_per_row``, and
    rows are partitioned and sorted by key: the same seed gives the same model on any cluster. Training runs hundreds
    of short stages, so the count grows with the square root of that sum until partitions reach their maximum size.
    """
    n_values = examples.agg(F.sum(lit(values_per_row))).first()[0] or 0
    max_partitions = math.ceil(n_values / MIN_VALUES_PER_TASK)
    n_partitions = max(
        min(max_partitions, 2 * math.isqrt(max_partitions)),
        math.ceil(n_values / MAX_VALUES_PER_TASK),
        1,
    )
    return materialize(
        examples.repartition(n_partitions, *row_key)
        .sortWithinPartitions(*row_key)
        .drop(*row_key)
    )
