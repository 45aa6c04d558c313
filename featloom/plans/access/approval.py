"""Gradient-boosted tree models and experiments for predicting access request approval."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from featloom.functions.metrics import accuracy, binary_log_loss
from featloom.models.stopping import best_step, patience_step, threshold_step
from featloom.models.trees import (
    Boosting,
    first_trees,
    fit_classifiers,
    staged_probabilities,
    tree_examples,
    with_probability,
)
from featloom.operators.encoding import CategoryMeans
from featloom.operators.splits import VALIDATION
from featloom.plans import job
from featloom.plans.access.encodings import (
    CATEGORIES,
    LABEL,
    REQUEST,
    fit_approval_rates,
)
from featloom.session import materialize, create_small_dataframe
from featloom.sources.tables import load_table
from featloom.sources.workspace import Workspace

FEATURES = tuple(f"enc_{name}" for name in CATEGORIES)
# Smoothing pseudo-count that shrinks rare categories towards the global approval rate.
PRIOR_WEIGHT = 10.0
BOOSTING = Boosting(
    rate=0.1,
    max_trees=300,
    max_depth=3,
    min_leaf_rows=50,
    row_share=0.8,
    feature_share=0.8,
)
EXPERIMENTS = (
    *(replace(BOOSTING, patience=20, seed=seed) for seed in range(10)),
    *(
        replace(BOOSTING, rate=rate, max_trees=1000, patience=20, seed=64)
        for rate in (0.5, 0.05)
    ),
)
MONITORED_RUN = replace(BOOSTING, rate=0.5, max_trees=100)


@dataclass(frozen=True)
class ApprovalModel:
    """The target encoder and GBT classifier needed to score new requests."""

    rates: CategoryMeans
    trees: GBTClassificationModel

    def save(self, workspace: Workspace) -> None:
        """Save the encoder, then publish the classifier with the matching encoder version in its metadata."""
        rates_version = self.rates.save(workspace.table("approval_rates"))
        workspace.model("approval").publish(
            self.trees.save, rates_version=rates_version
        )

    @classmethod
    def load(cls, workspace: Workspace) -> ApprovalModel:
        """Load the latest saved model."""
        model_store = workspace.model("approval")
        encoder = CategoryMeans.load(
            workspace.table("approval_rates"), model_store.notes()["rates_version"]
        )
        return cls(encoder, GBTClassificationModel.load(model_store.path()))

    def score(self, requests: DataFrame) -> DataFrame:
        """Predict the approval ``probability`` for requests not seen during training."""
        encoded = self.rates.encode(requests.select(REQUEST, *CATEGORIES))
        return with_probability(encoded, FEATURES, self.trees).drop(*FEATURES)


@job
def access_approval_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train an approval classifier on categorical features only, and score every request.

    All 300 trees are trained, then the ensemble is truncated at the iteration with the lowest validation loss.
    """
    workspace = Workspace(spark, work_dir)
    requests = load_table(spark, data_dir, "access_requests")
    workspace.report("rows_per_label", requests.groupBy(LABEL).count())
    distinct_values = requests.unpivot(
        [], list(CATEGORIES), "feature", "value"
    ).distinct()
    workspace.report("distinct_values", distinct_values.groupBy("feature").count())

    encoder, encoded, examples = _prepare_training_data(requests)
    model = BOOSTING.fit_classifier(examples).best
    ApprovalModel(encoder, model).save(workspace)
    scored = (
        with_probability(encoded, FEATURES, model)
        .drop(*FEATURES)
        .withColumn("predicted", _predicted_label())
    )
    metrics = scored.filter(col("split") == VALIDATION).agg(*_scores(col(LABEL)))
    workspace.report(
        "validation", metrics.withColumn("n_trees", lit(model.getNumTrees))
    )
    return scored


@job
def compare_runs(
    spark: SparkSession, data_dir: str, experiments: Sequence[Boosting] = EXPERIMENTS
) -> DataFrame:
    """Retrain the approval model across seeds and learning rates to distinguish real improvements from noise."""
    _, _, examples = _prepare_training_data(
        load_table(spark, data_dir, "access_requests"), len(experiments)
    )

    rows = []
    for boosting, run in zip(experiments, fit_classifiers(examples, experiments)):
        best = (
            (best_step([-loss for loss in run.losses]), min(run.losses))
            if run.losses
            else (None, None)
        )
        rows.append((Decimal(f"{boosting.rate:.2f}"), boosting.seed, *best))

    schema = "learning_rate DECIMAL(3,2), seed INT, best_round INT, best_logloss DOUBLE"
    rate_window = Window.partitionBy("learning_rate")
    return create_small_dataframe(spark, rows, schema).select(
        "learning_rate",
        "seed",
        count("*").over(rate_window).cast("int").alias("n_runs"),
        "best_round",
        "best_logloss",
        avg("best_logloss").over(rate_window).alias("mean_logloss"),
        stddev_pop("best_logloss").over(rate_window).alias("sd_logloss"),
    )


@job
def best_iteration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    boosting: Boosting = MONITORED_RUN,
    patience: int = 10,
    good_accuracy: float = 0.8,
) -> DataFrame:
    """Record validation metrics per iteration, flag the early stopping points, and save the best model."""
    encoder, _, examples = _prepare_training_data(
        load_table(spark, data_dir, "access_requests")
    )
    model = boosting.fit_classifier(examples).grown
    staged = staged_probabilities(
        examples.filter("held_out"), model, boosting.max_trees
    )
    metrics_by_step = {
        row[0]: row
        for row in staged.groupBy("n_trees").agg(*_scores(col("label"))).collect()
    }
    history = [
        metrics_by_step.get(step, (step, 0, None, None))
        for step in range(1, boosting.max_trees + 1)
    ]

    accuracies = [row[2] or 0.0 for row in history]
    stop_steps = (
        best_step(accuracies),
        patience_step(accuracies, patience),
        threshold_step(accuracies, good_accuracy),
    )
    ApprovalModel(encoder, first_trees(model, stop_steps[0])).save(
        Workspace(spark, work_dir)
    )

    schema = (
        "round_no INT, n_valid BIGINT, valid_accuracy DOUBLE, valid_logloss DOUBLE, "
        "is_best BOOLEAN, patience_stop BOOLEAN, threshold_stop BOOLEAN"
    )
    return create_small_dataframe(
        spark,
        [(*row, *[row[0] == step for step in stop_steps]) for row in history],
        schema,
    )


def _prepare_training_data(
    requests: DataFrame, n_models: int = 1
) -> tuple[CategoryMeans, DataFrame, DataFrame]:
    """Return the fitted encoder, all encoded requests, and labeled examples prepared for ``n_models`` models."""
    encoder, encoded = fit_approval_rates(requests, PRIOR_WEIGHT)
    encoded = materialize(encoded)
    labeled = encoded.dropna(subset=LABEL)
    return (
        encoder,
        encoded,
        tree_examples(
            labeled, [REQUEST], FEATURES, LABEL, col("split") == VALIDATION, n_models
        ),
    )


def _predicted_label() -> Column:
    return (col("probability") > 0.5).cast("int")


def _scores(label: Column) -> list[Column]:
    return [
        count("*").alias("n"),
        accuracy(label, _predicted_label()).alias("accuracy"),
        binary_log_loss(label == 1, col("probability")).alias("log_loss"),
    ]
