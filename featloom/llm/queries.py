"""Reports that run the corpus operators on the full ``documents`` table with production settings."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from featloom.llm.batches import make_arrow_udf
from featloom.llm.documents import load_documents
from featloom.llm.expressions import format_spans
from featloom.llm.language import LanguageTagger, identify_languages
from featloom.llm.mixing import document_sizes, mix_sources, assign_cyclic_weights
from featloom.llm.packing import pack_documents
from featloom.llm.passages import find_repeated_passages
from featloom.llm.personal_data import CERTAIN_KINDS, find_personal_data
from featloom.llm.quality import assess_documents
from featloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from featloom.llm.simhash import find_near_duplicate_groups

SOURCE_WEIGHTS = (5, 2, 1)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of 50 words or more that a document repeats from an earlier one, exactly or with edits."""
    return find_repeated_passages(load_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        load_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secret assignments, access keys and hex keys per document, and list them with random-looking tokens."""
    pattern_spans = F.filter("spans", lambda span: span.kind.isin(*PATTERN_KINDS))
    return _span_report(
        find_secrets(load_documents(spark, data_dir)), pattern_spans, PATTERN_KINDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 for at most three epochs, and report each document's contribution."""
    sizes = document_sizes(load_documents(spark, data_dir))
    return mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS)).taken()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag those that pass both document- and source-level checks."""
    return assess_documents(load_documents(spark, data_dir), host="source")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and list the pieces with a checksum of their token ids."""

    def compute_checksums(pieces: pa.Array) -> pa.Array:
        ids = pieces.values.to_numpy().astype("<u4")
        offsets = pieces.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    checksum = make_arrow_udf(compute_checksums, "BIGINT")("ids").alias("ids_crc32")
    pieces = pack_documents(
        load_documents(spark, data_dir), sequence_tokens=2048, separator=1
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers per document, and list all PII spans."""
    certain_spans = F.filter("spans", lambda span: span.certain)
    return _span_report(
        find_personal_data(load_documents(spark, data_dir)),
        certain_spans,
        CERTAIN_KINDS,
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on three quarters of the documents, and predict the language of every document."""
    docs = load_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    predictions = identify_languages(docs, LanguageTagger.fit(docs.filter(fold != 2)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "switches"
    )


def _span_report(
    detections: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the threshold-independent ``base_spans``, plus all spans as text."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
