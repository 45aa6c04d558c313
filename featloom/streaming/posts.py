"""Streaming sentiment scoring of posts with a saved model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter

from featloom.functions.numeric import sigmoid
from featloom.functions.text import words
from featloom.models.classifiers import fit_log_odds
from featloom.models.linear import LinearModel
from featloom.operators.joins import SizedTable, measure
from featloom.operators.vocabulary import class_counts, class_sums
from featloom.plans import job
from featloom.plans.text.classifiers import CLASS_SUMS
from featloom.plans.text.corpora import POST, load_texts, sentiment_label
from featloom.sources.workspace import Workspace
from featloom.streaming.arrivals import run_available_now, replay_table

SERVE_FROM = date(2015, 4, 1)
SCORES_SCHEMA = f"{POST} BIGINT, pos_sum BIGINT, neg_sum BIGINT, probability DOUBLE"


@dataclass(frozen=True)
class SentimentModel:
    """A log-odds model on summed per-class word counts. Training, batch and streaming use the same feature logic."""

    counts: SizedTable
    log_odds: LinearModel

    @classmethod
    def fit(cls, posts: DataFrame) -> SentimentModel:
        """Fit the model on posts labelled positive or negative."""
        corpus = _tokenize_posts(posts, sentiment_label().alias("label")).dropna(
            subset="label"
        )
        counts = measure(class_counts(corpus, col("label") == 1))
        return cls(
            counts, fit_log_odds(class_sums(corpus, counts), CLASS_SUMS, "label")
        )

    def save(self, workspace: Workspace) -> None:
        """Save the word counts, then the model with a reference to that version of the counts."""
        table = workspace.table("word_counts")
        table.write(self.counts.frame)
        self.log_odds.save(
            workspace.model("sentiment"), counts_version=table.version().number
        )

    @classmethod
    def load(cls, workspace: Workspace) -> SentimentModel:
        """Load the most recently saved model."""
        model_folder = workspace.model("sentiment")
        counts = workspace.table("word_counts").read(
            model_folder.notes()["counts_version"]
        )
        return cls(measure(counts), LinearModel.load(model_folder))

    def score(self, posts: DataFrame) -> DataFrame:
        """Return each post's key, per-class word count sums and positive-class ``probability``."""
        return class_sums(_tokenize_posts(posts), self.counts).withColumn(
            "probability", sigmoid(self.log_odds.prediction())
        )


@job
def stream_score_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    serve_from: date = SERVE_FROM,
) -> DataFrame:
    """Train and save a sentiment model on earlier posts, then reload it to score later ones as they arrive."""
    workspace = Workspace(spark, work_dir)
    is_serving = to_date("posted_at") >= serve_from
    if not workspace.model("sentiment").latest():
        SentimentModel.fit(
            load_texts(spark, data_dir, "short_posts").filter(~is_serving)
        ).save(workspace)
    run_available_now(
        scoring_writer(
            replay_table(data_dir, "short_posts", workspace).filter(is_serving),
            workspace,
        )
    )
    return workspace.table("post_scores").read_as(SCORES_SCHEMA)


def scoring_writer(posts: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Build a writer that appends the saved model's scores to ``post_scores``, skipping replayed batch IDs."""
    model = SentimentModel.load(workspace)
    table = workspace.table("post_scores")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(model.score(batch_df), batch_id)

    return posts.writeStream.foreachBatch(score_batch).option(
        "checkpointLocation", workspace.stream("scoring_progress")
    )


def _tokenize_posts(posts: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return posts.select(POST, *passthrough_cols, words(col("text")).alias("words"))
