"""Turn raw documents into packed training sequences. Each stage reads the previous stage's materialized output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featloom.llm.documents import load_documents
from featloom.llm.language import LanguageTagger, filter_by_language_score
from featloom.llm.mixing import document_sizes, mix_sources, assign_cyclic_weights
from featloom.llm.packing import pack_documents
from featloom.llm.queries import SOURCE_WEIGHTS
from featloom.llm.secret_scan import redact_secrets
from featloom.llm.simhash import drop_near_duplicates
from featloom.session import materialize_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language tagger on the labelled documents and drop texts where no language covers half the words.

    Null texts and texts without letters are also dropped. Other rows are unchanged, even if duplicated or unlabelled.
    """
    return filter_by_language_score(docs, LanguageTagger.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per group of near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random keys. No rows are dropped, and clean or null texts are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to their target weights. A document appears at most three times.

    Copies keep their id and are truncated where a block ends mid-document. Texts without words are dropped.
    """
    sizes = document_sizes(docs)
    return mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).documents(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the segments with their ids."""
    return pack_documents(docs, sequence_tokens=2048, separator=1)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces an empty result."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
