"""Train/validation splits, cross-validation folds and categorical encodings for access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from featloom.operators.drift import class_shift
from featloom.operators.encoding import CategoryMeans, one_hot
from featloom.operators.splits import TRAIN, split_by_position, with_folds
from featloom.plans import job
from featloom.sources.tables import load_table

REQUEST, LABEL = "request_id", "approved"
CATEGORIES = (
    "resource_id",
    "manager_id",
    "division",
    "department",
    "job_title",
    "job_family",
)
TRAIN_SHARE = 0.8


@job
def ordered_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use ordered target encoding to avoid label leakage, and apply the fitted rates to later requests."""
    _, encoded = fit_approval_rates(load_table(spark, data_dir, "access_requests"))
    return encoded.drop(LABEL)


@job
def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse one-hot encoding of the six categorical features on the training split and encode all requests."""
    requests = split_by_position(
        load_table(spark, data_dir, "access_requests"), REQUEST, TRAIN_SHARE
    )
    encoded = one_hot(
        requests.select(REQUEST, "split", *CATEGORIES),
        REQUEST,
        CATEGORIES,
        col("split") == TRAIN,
    )
    return encoded.select(REQUEST, "split", "width", "active_slots")


@job
def assign_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 3, seed: int = 1
) -> DataFrame:
    """Assign requests to cross-validation folds, once contiguously and once per shuffled repeat."""
    return with_folds(
        load_table(spark, data_dir, "access_requests").select(REQUEST),
        REQUEST,
        folds,
        repeats,
        seed,
    )


@job
def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label and categorical feature distributions between training and later requests."""
    requests = split_by_position(
        load_table(spark, data_dir, "access_requests"), REQUEST, TRAIN_SHARE
    )
    return class_shift(
        requests, [LABEL, *CATEGORIES], is_new=col("split") != TRAIN
    ).select(
        "feature",
        coalesce(col("value").cast("string"), lit("null")).alias("feature_value"),
        col("base_n").alias("train_n"),
        col("new_n").alias("serve_n"),
        col("base_share").alias("train_share"),
        col("new_share").alias("serve_share"),
        "unseen",
        "distance",
    )


def split_requests(requests: DataFrame) -> DataFrame:
    """Add ``split``: train or validation by arrival order for labeled requests, and ``undecided`` for the rest."""
    labeled = split_by_position(
        requests.filter(col(LABEL).isNotNull()), REQUEST, TRAIN_SHARE
    )
    return labeled.unionByName(
        requests.filter(col(LABEL).isNull()).withColumn("split", lit("undecided"))
    )


def fit_approval_rates(
    requests: DataFrame, prior_weight: float = 0.0
) -> tuple[CategoryMeans, DataFrame]:
    """Fit a target encoder on the training split.

    Return the encoder and a DataFrame with every request's key, ``split``, label and encoded features.
    """
    split_df = split_requests(requests).select(REQUEST, "split", LABEL, *CATEGORIES)
    train = split_df.filter(col("split") == TRAIN)
    held_out = split_df.filter(col("split") != TRAIN)
    encoder = CategoryMeans.fit(train, CATEGORIES, LABEL, prior_weight)
    return encoder, encoder.encode_in_order(train, [REQUEST], LABEL).unionByName(
        encoder.encode(held_out)
    )
