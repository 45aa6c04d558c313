"""Shared helpers for loading, labelling and splitting text corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, trim, when

from featloom.functions.text import words
from featloom.operators.splits import split_by_position
from featloom.session import repartition_if_small
from featloom.sources.delimited import read_csv, write_csv
from featloom.sources.tables import load_table
from featloom.sources.text_files import read_word_vectors, write_word_vectors
from featloom.sources.workspace import Workspace

ARTICLE = "article_id"
POST = "line_id"
DOCUMENT = "doc_id"
ROW_KEYS = {
    "news_articles": ARTICLE,
    "short_posts": POST,
    "documents": DOCUMENT,
    "word_vectors": "word",
}
ARTICLE_CSV_SCHEMA = f"{ARTICLE} BIGINT, category STRING, text STRING"
# Polarity codes for negative and positive posts.
NEGATIVE, POSITIVE = "0", "4"
VECTOR_DIMENSIONS = 100


def load_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a text table, repartitioning by its key if it has fewer partitions than there are cores."""
    return repartition_if_small(load_table(spark, data_dir, table), ROW_KEYS[table])


def load_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load and tokenize a text table, returning each row's key and ``words``."""
    return load_texts(spark, data_dir, table).select(
        ROW_KEYS[table], words(col("text")).alias("words")
    )


def sentiment_label() -> Column:
    """Return a label column: 1 for positive posts, 0 for negative posts and null otherwise."""
    return when(col("polarity") == POSITIVE, 1).when(col("polarity") == NEGATIVE, 0)


def labelled_posts(posts: DataFrame, train_fraction: float = 0.9) -> DataFrame:
    """Return the key, ``split``, ``label`` and ``text`` of the positive and negative posts."""
    labelled = posts.withColumn("label", sentiment_label()).filter(
        col("polarity").isin(NEGATIVE, POSITIVE)
    )
    return split_by_position(labelled, POST, train_fraction).select(
        POST, "split", "label", "text"
    )


def articles_with_topics(articles: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Return the key, ``split``, normalized ``topic`` and ``text`` of the articles that have a category."""
    labelled = articles.withColumn("topic", lower(trim("category"))).filter(
        trim("category") != ""
    )
    return split_by_position(labelled, ARTICLE, train_fraction).select(
        ARTICLE, "split", "topic", "text"
    )


def round_trip_articles_csv(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Export article ID, category and text as multiline CSV with headers, then read the columns back by position."""
    articles = load_texts(spark, data_dir, "news_articles").select(
        ARTICLE, "category", "text"
    )
    path = workspace.export("articles").publish(
        lambda output_dir: write_csv(articles, output_dir)
    )
    return read_csv(spark, path, ARTICLE_CSV_SCHEMA, line_breaks=True)


def round_trip_vectors_text(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    """Export the pretrained word vectors in their standard text format, then read them back."""
    vectors = load_texts(spark, data_dir, "word_vectors")
    path = workspace.export("word_vectors").publish(
        lambda output_dir: write_word_vectors(vectors, output_dir)
    )
    return read_word_vectors(spark, path)
