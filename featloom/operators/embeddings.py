"""Word embeddings: align pretrained vectors with a vocabulary, pool them per document and train new ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
)

from featloom.functions.arrays import truncate
from featloom.models.training import prepare_training_data
from featloom.operators.joins import ArrowLookupTable, map_elements, measure
from featloom.operators.vocabulary import Vocabulary
from featloom.session import parallelism

POOLING_BATCH_SIZE = 1024


def align_vectors(
    word_index: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Join each ``word`` to its pretrained ``vector``. Unmatched words get a zero vector and a false ``found`` flag."""
    zero_vector = array_repeat(lit(0).cast("float"), dimensions)
    aligned = word_index.join(vectors, "word", "left").withColumn(
        "found", col("vector").isNotNull()
    )
    return aligned.select(
        *word_index.columns, "found", coalesce("vector", zero_vector).alias("vector")
    )


def can_broadcast_vectors(vectors: DataFrame) -> bool:
    """Return whether ``pool_vectors`` can broadcast this table: it must be small and have no duplicate words."""
    table = measure(vectors)
    return (
        table.is_small and table.frame.select("word").distinct().count() == table.rows
    )


def pool_vectors(
    corpus: DataFrame,
    row_key: str | None,
    vectors: DataFrame,
    dimensions: int,
    max_len: int,
) -> DataFrame:
    """Replace ``words`` with ``n_known`` and the mean- and max-pooled embeddings over ``max_len`` positions.

    Only the first ``max_len`` words are used. Padding and out-of-vocabulary words are pooled as zero vectors.
    A small vector table is broadcast to avoid copying a vector into the row for every word. If
    ``can_broadcast_vectors`` is true, ``row_key`` may be None, which preserves partitioning and row order.
    """
    table = measure(vectors)
    broadcast_table = ArrowLookupTable.of(table, "word", "vector")
    if not (broadcast_table or row_key):
        raise ValueError(
            "a large table of vectors, or one with repeated words, needs a row key"
        )

    def pool(embeddings: pa.Array) -> pa.Array:
        counts = embeddings.value_lengths().to_numpy()
        padded = np.zeros((len(embeddings), max_len, dimensions), dtype=np.float32)
        padded[np.arange(max_len) < counts[:, None]] = (
            embeddings.flatten().flatten().to_numpy().reshape(-1, dimensions)
        )
        offsets = np.arange(len(embeddings) + 1) * dimensions
        pooled = (padded.mean(axis=1, dtype=float), padded.max(axis=1).astype(float))
        columns = [
            counts,
            *[pa.ListArray.from_arrays(offsets, matrix.ravel()) for matrix in pooled],
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_known", "mean_vector", "max_vector"]
        )

    @arrow_udf("n_known INT, mean_vector ARRAY<DOUBLE>, max_vector ARRAY<DOUBLE>")
    def pool_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), POOLING_BATCH_SIZE):
                chunk = batch.slice(start, POOLING_BATCH_SIZE)
                yield pool(
                    broadcast_table.values_of(chunk) if broadcast_table else chunk
                )

    truncated = corpus.withColumn("words", truncate(col("words"), max_len, "post"))
    if broadcast_table:
        partitioned = (
            truncated.repartition(parallelism(corpus.sparkSession), row_key)
            if row_key
            else truncated
        )
        inputs = partitioned.withColumnRenamed("words", "_pooled")
    else:
        inputs = map_elements(
            truncated,
            row_key,
            "words",
            table,
            on="word",
            value=col("vector"),
            output="_pooled",
        )
    return (
        inputs.withColumn("_pooled", pool_batches("_pooled"))
        .select("*", "_pooled.*")
        .drop("_pooled")
    )


def learn_vectors(
    corpus: DataFrame,
    row_key: str,
    vocabulary: Vocabulary,
    dimensions: int,
    epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Train skip-gram Word2Vec embeddings and return the vocabulary with a ``vector`` for each word.

    The vocabulary must be fitted on this corpus. Its size must be capped because every task holds the full model.
    """
    word_index = vocabulary.table.frame
    if not vocabulary.table.rows:
        return word_index.withColumn("vector", array().cast("array<float>"))
    sentences = vocabulary.encode(corpus, row_key).select(
        row_key, col("ids").cast("array<string>")
    )
    sentences = prepare_training_data(sentences, [row_key], size("ids") * dimensions)
    n_partitions = sentences.rdd.getNumPartitions()
    model = Word2Vec(
        inputCol="ids",
        vectorSize=dimensions,
        minCount=1,
        maxIter=epochs,
        numPartitions=n_partitions,
        seed=seed,
    )
    embeddings = (
        model.fit(sentences)
        .getVectors()
        .withColumn("vector", vector_to_array(col("vector"), "float32"))
    )
    vectors = embeddings.select(col("word").cast("int").alias("word_id"), "vector")
    return word_index.join(vectors, "word_id").select(*word_index.columns, "vector")
