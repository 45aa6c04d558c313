"""Jobs that look up, pool and train word embeddings, and export them for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featloom.operators.embeddings import align_vectors, learn_vectors, pool_vectors
from featloom.operators.vocabulary import (
    OOV_ID,
    OOV_WORD,
    PAD_ID,
    Vocabulary,
    word_index,
)
from featloom.plans import job
from featloom.plans.text.corpora import (
    ARTICLE,
    POST,
    VECTOR_DIMENSIONS,
    load_corpus,
    round_trip_vectors_text,
)
from featloom.session import materialize, create_small_dataframe
from featloom.sources.tables import load_table
from featloom.sources.text_files import write_aligned_vectors
from featloom.sources.workspace import Workspace

POST_SEQUENCE_LENGTH = 16


@job
def embedding_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each ID in the posts' vocabulary to its pretrained vector, and export line-aligned words and vectors."""
    workspace = Workspace(spark, work_dir)
    special_tokens = create_small_dataframe(
        spark, [(PAD_ID, None), (OOV_ID, OOV_WORD)], "word_id INT, word STRING"
    )
    index = word_index(
        load_corpus(spark, data_dir, "short_posts"), POST, OOV_ID + 1
    ).select(*special_tokens.columns)
    pretrained_vectors = round_trip_vectors_text(spark, data_dir, workspace)
    matrix = materialize(
        align_vectors(
            special_tokens.union(index), pretrained_vectors, VECTOR_DIMENSIONS
        )
    )
    _export_embeddings(matrix.filter(col("word_id") != PAD_ID), workspace)
    return matrix


@job
def pool_embeddings(
    spark: SparkSession, data_dir: str, places: int = POST_SEQUENCE_LENGTH
) -> DataFrame:
    """Mean-pool and max-pool the pretrained vectors of each post, padded or truncated to ``places`` tokens."""
    vectors = load_table(spark, data_dir, "word_vectors")
    return pool_vectors(
        load_corpus(spark, data_dir, "short_posts"),
        POST,
        vectors,
        VECTOR_DIMENSIONS,
        places,
    )


@job
def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dimensions: int = 16,
    id_limit: int = 10_000,
) -> DataFrame:
    """Train low-dimensional embeddings for frequent article words, and export line-aligned words and vectors."""
    corpus = load_corpus(spark, data_dir, "news_articles")
    vocabulary = Vocabulary.fit(corpus, ARTICLE, oov=True, id_limit=id_limit)
    vectors = materialize(learn_vectors(corpus, ARTICLE, vocabulary, dimensions))
    _export_embeddings(vectors, Workspace(spark, work_dir))
    return vectors


def _export_embeddings(vectors: DataFrame, workspace: Workspace) -> None:
    workspace.export("embeddings").publish(
        lambda output_dir: write_aligned_vectors(vectors, "word_id", output_dir)
    )
