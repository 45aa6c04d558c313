"""Reversible subword tokenization using greedy longest match with byte fallback."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from featloom.operators.joins import (
    ArrowLookupTable,
    SizedTable,
    map_elements,
    measure,
    skewed_lookup,
)
from featloom.operators.ordering import with_position
from featloom.session import materialize, estimate_task_count

BYTE_VALUES = 256
IDS_PER_CHUNK = 256
# Estimated memory used during aggregation by the matches at one chunk offset.
OFFSET_BYTES = 128


@dataclass(frozen=True)
class SubwordTable:
    """Vocabulary of P subwords with IDs 1..P in code-point order. IDs above P represent single UTF-8 bytes."""

    pieces: SizedTable
    longest: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> SubwordTable:
        """Build a vocabulary from a column of distinct, non-empty subwords that contain no whitespace."""
        ranked = with_position(df.select(col(column).alias("piece")), ["piece"]).frame
        pieces = measure(
            ranked.select("piece", (col("position") + 1).cast("int").alias("piece_id"))
        )
        return cls(pieces, pieces.frame.agg(F.max(length("piece"))).first()[0] or 1)

    @property
    def id_limit(self) -> int:
        """Exclusive upper bound of the token IDs."""
        return self.pieces.rows + 1 + BYTE_VALUES

    def encode(self, texts: DataFrame, row_key: str) -> DataFrame:
        """Replace ``text`` with its token ``ids``. Null text produces no IDs.

        Subwords never span whitespace, so text is split on whitespace and each distinct chunk is tokenized only once.
        """
        chunked = texts.withColumn(
            "chunks", regexp_extract_all("text", lit(r"\S+\s?|\s"), 0)
        ).drop("text")
        distinct_chunks = (
            chunked.select(explode_outer("chunks").alias("chunk")).dropna().distinct()
        )
        encodings = measure(self._encode_chunks(distinct_chunks))
        if lookup := ArrowLookupTable.of(encodings, "chunk", "chunk_ids"):
            return chunked.withColumn(
                "ids", flatten(lookup.values(col("chunks")))
            ).drop("chunks")
        nested = map_elements(
            chunked,
            row_key,
            "chunks",
            encodings,
            on="chunk",
            value=col("chunk_ids"),
            output="ids",
        )
        return nested.withColumn("ids", flatten("ids"))

    def decode(self, sequences: DataFrame, row_key: str) -> DataFrame:
        """Decode the token ``ids`` into a new ``text`` column."""
        fallback_byte = unhex(F.hex(col("piece_id") - self.pieces.rows - 1))
        content = coalesce(col("piece").cast("binary"), fallback_byte)
        if self.pieces.is_small:
            ids = sequences.sparkSession.range(self.id_limit).toDF("piece_id")
            vocabulary = ids.join(self.pieces.join_side, "piece_id", "left").withColumn(
                "digits", F.hex(content)
            )
            lookup = ArrowLookupTable.of(
                SizedTable(vocabulary, self.id_limit, True), "piece_id", "digits"
            )
            return sequences.withColumn(
                "text", unhex(array_join(lookup.values(col("ids")), "")).cast("string")
            )
        copied = sequences.withColumn("_ids", col("ids"))
        parts = map_elements(
            copied,
            row_key,
            "_ids",
            self.pieces,
            on="piece_id",
            value=F.hex(content),
            output="text",
        )
        return parts.withColumn("text", unhex(array_join("text", "")).cast("string"))

    def _encode_chunks(self, chunks: DataFrame) -> DataFrame:
        """Join candidate substrings to the vocabulary and tokenize each chunk by greedy longest match."""
        lookaheads = regexp_extract_all(
            "chunk", lit(f"(?s)(?=(.{{1,{self.longest}}}))."), 1
        )
        # Key substrings by chunk ID to avoid copying the chunk text, which may be very long.
        indexed = materialize(
            chunks.withColumn("chunk_no", monotonically_increasing_id())
        )
        n_offsets = indexed.agg(F.sum(length("chunk"))).first()[0] or 0
        substrings = (
            indexed.repartition(
                estimate_task_count(chunks.sparkSession, n_offsets * OFFSET_BYTES),
                "chunk_no",
            )
            .select("chunk_no", posexplode(lookaheads).alias("offset", "ahead"))
            .withColumn("length", explode(sequence(lit(1), length("ahead"))))
            .withColumn("piece", left("ahead", "length"))
        )
        matches = skewed_lookup(substrings.drop("ahead"), self.pieces, "piece")
        in_vocabulary = col("piece_id").isNotNull()
        ids = when(in_vocabulary, array("piece_id")).otherwise(
            self._byte_ids(col("piece"))
        )
        match = struct(
            "offset", (-col("length")).alias("minus_length"), ids.alias("ids")
        )
        sorted_matches = sort_array(collect_list(match))
        candidates = matches.filter(in_vocabulary | (col("length") == 1))
        tokenized = candidates.groupBy("chunk_no").agg(
            _greedy_tokenize(sorted_matches).alias("chunk_ids")
        )
        return indexed.join(tokenized, "chunk_no").drop("chunk_no")

    def _byte_ids(self, character: Column) -> Column:
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        return transform(
            hex_bytes,
            lambda hex_byte: conv(hex_byte, 16, 10).cast("int") + self.pieces.rows + 1,
        )


def _greedy_tokenize(matches: Column) -> Column:
    """Collect token IDs from offset 0 by repeatedly taking the first match and advancing to its end.

    Appending copies the array, so IDs accumulate in a small buffer that is flushed when full.
    """

    def merge(acc: Column, match: Column) -> Column:
        is_full = size(acc["ids"]) >= IDS_PER_CHUNK
        runs = when(is_full, concat(acc["runs"], array(acc["ids"]))).otherwise(
            acc["runs"]
        )
        ids = when(is_full, match["ids"]).otherwise(concat(acc["ids"], match["ids"]))
        merged = struct(
            (acc["offset"] - match["minus_length"]).alias("offset"),
            ids.alias("ids"),
            runs.alias("runs"),
        )
        return when(match["offset"] == acc["offset"], merged).otherwise(acc)

    init = struct(lit(0), array(), array()).cast(
        "struct<offset int, ids array<int>, runs array<array<int>>>"
    )
    return aggregate(
        matches, init, merge, lambda acc: concat(flatten(acc["runs"]), acc["ids"])
    )
