"""Mix sources to target weights in blocks of words. All data processing runs in the JVM.

Each source's documents are concatenated in random order and split into blocks. Every output shard samples its
per-source block counts from a multinomial distribution. A source's draws are numbered across shards, and a per-epoch
pseudorandom permutation maps each draw to a block index, so blocks are sampled without replacement within an epoch.
The plan is computed from document sizes alone; text is only shuffled when the output requires it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from featloom.functions.randomness import seeded_hash
from featloom.llm.documents import unpack_with_text
from featloom.llm.expressions import SPACE, WORD, let, integer_divide, text_or_empty
from featloom.operators.joins import lookup, salted_join
from featloom.operators.ordering import (
    BLOCK,
    top_k_per_group,
    with_running_totals,
    with_sort_blocks,
)
from featloom.session import materialize, parallelism, materialize_as_parquet

SHUFFLE_ROUNDS = 48
RANGES_PER_TASK = 8
# Duplicates of a row are distributed in chunks of this size to avoid task skew.
COPIES_PER_CHUNK = 256


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sizes`` is the result of ``document_sizes``. ``sources`` holds the ``source_size`` and ``target`` of each
    ``source``. Each row of ``pieces`` maps ``length`` words, beginning at word ``start`` of document ``row``, to word
    ``offset`` of the block identified by ``shard`` and ``slot``, and records the source ``epoch`` that sampled them.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        rows = salted_join(
            self.sizes,
            self.sources.select("source", "source_size", "target"),
            "source",
            "row",
        )
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        rows_with_counts = rows.join(sampled_counts, "row", "left").fillna({"taken": 0})
        return rows_with_counts.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as blocks, with the ``source`` and ``words`` for each ``shard`` and ``slot``."""
        piece = struct("shard", "slot", "offset", "start", "length")
        rows = self._with_documents(
            self.pieces.groupBy("row").agg(collect_list(piece).alias("pieces")), docs
        )

        def attach_words(words: Column) -> Column:
            return transform(
                "pieces",
                lambda piece: piece.withField(
                    "words", _slice_piece_words(words, piece)
                ),
            )

        exploded = rows.select(
            "source",
            inline(
                let(regexp_extract_all("document.text", lit(WORD), 0), attach_words)
            ),
        )
        words = flatten(sort_array(collect_list(struct("offset", "words"))).words)
        return exploded.groupBy("shard", "slot", "source").agg(words.alias("words"))

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as documents with all their columns, one row per sampled document and epoch.

        Fully sampled documents are unchanged. Partially sampled ones keep only the sampled words, in original order.
        Duplicates on id, source and text all take their other columns from one deterministically chosen row.
        """
        pieces = sort_array(collect_list(struct("start", "length"))).alias("pieces")
        epochs = self.pieces.groupBy("row", "epoch").agg(
            struct(pieces, F.sum("length").alias("words")).alias("take")
        )
        rows = self._with_documents(
            epochs.groupBy("row").agg(collect_list("take").alias("takes")), docs
        )

        def concat_pieces(words: Column) -> Column:
            return array_join(
                flatten(
                    transform(
                        "take.pieces", lambda piece: _slice_piece_words(words, piece)
                    )
                ),
                "",
            )

        partial_text = let(
            regexp_extract_all("document.text", lit(f"{WORD}{SPACE}*"), 0),
            concat_pieces,
        )
        text = when(col("take.words") < col("size"), partial_text).otherwise(
            col("document.text")
        )
        copies = rows.select("document", "size", explode("takes").alias("take"))
        return unpack_with_text(copies, "document", text)

    def _with_documents(self, rows: DataFrame, docs: DataFrame) -> DataFrame:
        """Join each row to its full ``document`` struct, deduplicating documents by digest."""
        keyed_docs = docs.select(
            _document_digest().alias("digest"), struct("*").alias("document")
        )
        unique_docs = top_k_per_group(
            keyed_docs, ["digest"], [to_json(col("document").dropFields("text"))], 1
        )
        rows_with_sizes = rows.join(self.sizes, "row")
        first_chunks = rows_with_sizes.filter("lot = 0").join(unique_docs, "digest")
        extra_chunks = self.sizes.filter("lot > 0").select("digest", "lot")
        if extra_chunks.isEmpty():
            return first_chunks
        # Only documents whose duplicates span multiple chunks are shuffled a second time.
        docs_per_chunk = unique_docs.join(extra_chunks.distinct(), "digest")
        return first_chunks.unionByName(
            rows_with_sizes.filter("lot > 0").join(docs_per_chunk, ["digest", "lot"])
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and word count (``size``), with a unique ``row`` id.

    Duplicates on id, source and text share a ``digest``. Each gets a zero-based ``copy`` index and a chunk number,
    ``lot``. Duplicates are aggregated to counts before the shuffle, then exploded again per chunk.
    """
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    sizes = docs.select(
        _document_digest().alias("digest"), "doc_id", "source", size.alias("size")
    )
    last_copy = col("count") - 1
    chunk_start = col("lot") * COPIES_PER_CHUNK
    chunk_ids = sequence(lit(0), integer_divide(last_copy, COPIES_PER_CHUNK))
    chunks = sizes.groupBy(*sizes.columns).count().withColumn("lot", explode(chunk_ids))
    copy_id = explode(
        sequence(chunk_start, least(chunk_start + COPIES_PER_CHUNK - 1, last_copy))
    ).alias("copy")
    copies = chunks.repartition("digest", "lot").select(*sizes.columns, "lot", copy_id)
    return materialize_as_parquet(
        copies.withColumn("row", monotonically_increasing_id())
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted in code-point order, nulls last."""
    order = [asc_nulls_last("source")]
    sources = with_sort_blocks(sizes.select("source").distinct(), order)
    ranked = with_running_totals(sources, [], order, {"position": lit(1)})
    weight_array = array(*[lit(float(weight)) for weight in weights])
    return ranked.select(
        "source", weight_array[col("position") % len(weights)].alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the total word count, allocated to sources by ``weight``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to other sources.
    Targets are met to the nearest word: draws over a source's quota are dropped, one final shard fills any sampling
    shortfall, and the source's last block is truncated. The same rows and seed give the same result on any cluster.

    Null is treated as a regular source. Sources with no weight and null or empty texts contribute nothing. Long
    documents span multiple blocks. Duplicate rows and rows with null ids are treated as separate documents, each
    with its own random position.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = lookup(
        totals, weights.select("source", "weight"), ["source"], {"weight": 0.0}
    )
    sources = _with_targets(materialize(weighted), budget, max_epochs)

    size = col("source_size")
    target_words = F.round("target").cast("long")
    num_blocks = integer_divide(size + block_words - 1, block_words)
    quota = integer_divide(target_words, size) * num_blocks + integer_divide(
        target_words % size + block_words - 1, block_words
    )
    quota_columns = {
        "stream": _source_join_key(),
        "words": target_words,
        "blocks": num_blocks,
        "quota": quota,
    }
    slots = _assign_block_slots(
        sources.filter(target_words > 0).withColumns(quota_columns), shard_blocks, seed
    )

    # A source's partial block comes last in every epoch, so a draw's word offset can be derived from its index.
    epoch = integer_divide("draw", col("blocks"))
    position = col("draw") % col("blocks")
    num_full_blocks = integer_divide(size, block_words)
    key = seeded_hash(seed, "stream", epoch)
    sampled_blocks = slots.select(
        "stream",
        when(position < num_full_blocks, permuted_index(position, num_full_blocks, key))
        .otherwise(position)
        .alias("block"),
        "shard",
        (
            row_number().over(
                Window.partitionBy("shard").orderBy(xxhash64(key, "draw"), "stream")
            )
            - 1
        ).alias("slot"),
        epoch.alias("epoch"),
        (col("words") - epoch * size - position * block_words).alias("wanted"),
    )
    pieces = _pack_blocks(sizes, block_words, seed).join(
        sampled_blocks, ["stream", "block"]
    )
    pieces = pieces.withColumn(
        "length", least("length", col("wanted") - col("offset"))
    ).filter("length > 0")
    return Mixture(
        sizes,
        sources,
        pieces.select("shard", "slot", "offset", "row", "start", "length", "epoch"),
    )


def permuted_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0..size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway: each round pairs up the values, and a hash shared by
    the pair decides whether they swap. It needs no lookup table and works for any size.
    """

    def apply_round(value: Column, round_id: Column, domain: Column) -> Column:
        partner = pmod(
            pmod(xxhash64(domain.key, round_id), domain.values) - value, domain.values
        )
        return when(
            xxhash64(domain.key, round_id, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    def permute(domain: Column) -> Column:
        round_ids = sequence(lit(1), lit(SHUFFLE_ROUNDS))
        return aggregate(
            round_ids,
            index.cast("long"),
            lambda acc, round_id: apply_round(acc, round_id, domain),
        )

    return let(struct(size.alias("values"), key.alias("key")), permute)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    max_words = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = max_words <= level * col("weight")
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        if (
            not uncapped_weight
            or (next_level := (budget * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.withColumn(
                "target", least(max_words.cast("double"), level * col("weight"))
            )
        level = next_level


def _assign_block_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return one row per output block, with its ``shard``, source columns and per-source ``draw`` index."""
    spark = sources.sparkSession
    sources = materialize(
        _with_cumulative_offset(
            sources, [], seeded_hash(seed, "stream"), ["stream"], "quota"
        )
    )
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0

    # Each slot samples an integer below ``total_blocks``. Each source covers an interval the size of its quota.
    bin_size = total_blocks // (RANGES_PER_TASK * parallelism(spark)) + 1
    lower = col("before")
    upper = col("before") + col("quota") - 1
    source_bins = sources.withColumn(
        "range",
        explode(
            sequence(integer_divide(lower, bin_size), integer_divide(upper, bin_size))
        ),
    )
    sample = pmod(seeded_hash(seed, "id"), lit(max(total_blocks, 1)))
    samples = spark.range(total_blocks).select(
        integer_divide("id", shard_blocks).alias("shard"), sample.alias("ticket")
    )
    assignments = samples.join(
        source_bins,
        (integer_divide("ticket", bin_size) == col("range"))
        & col("ticket").between(lower, upper),
    )

    source_columns = ["stream", "source_size", "words", "blocks", "quota"]
    final_shard = sources.select(
        *source_columns,
        lit(-(-total_blocks // shard_blocks)).alias("shard"),
        col("quota").alias("count"),
    )
    counts = (
        assignments.groupBy(*source_columns, "shard").count().unionByName(final_shard)
    )
    counts = materialize(
        counts.withColumn(BLOCK, integer_divide("shard", bin_size // shard_blocks + 1))
    )
    counts = with_running_totals(
        counts, ["stream"], ["shard"], {"first_draw": col("count")}
    )
    draws = sequence("first_draw", least(col("first_draw") + col("count"), "quota") - 1)
    # Repartition by shard before exploding the counts, so numbering the slots needs no further shuffle.
    repartitioned = counts.filter("first_draw < quota").repartition(
        parallelism(spark), "shard"
    )
    return repartitioned.select(*source_columns, "shard", explode(draws).alias("draw"))


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, splitting them into pieces at block boundaries."""
    rows = sizes.filter("size > 0").select(
        _source_join_key().alias("stream"), "row", "digest", "copy", "size"
    )
    rows = _with_cumulative_offset(
        rows,
        ["stream"],
        seeded_hash(seed, "digest", "copy"),
        ["digest", "copy"],
        "size",
    )
    doc_start = col("before")
    doc_end = col("before") + col("size")
    block_ids = sequence(
        integer_divide(doc_start, block_words), integer_divide(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_words)
    spans = (
        (start - doc_start).alias("start"),
        (start - block_start).alias("offset"),
        (end - start).alias("length"),
    )
    return rows.withColumn("block", explode(block_ids)).select(
        "stream", "block", "row", *spans
    )


def _with_cumulative_offset(
    df: DataFrame,
    keys: Sequence[str],
    sort_hash: Column,
    tiebreakers: Sequence[str],
    length_col: str,
) -> DataFrame:
    """Add ``before``, the sum of ``length_col`` over a key's earlier rows by hash. Top hash bits split hot keys."""
    bits = (RANGES_PER_TASK * parallelism(df.sparkSession)).bit_length()
    blocks = df.withColumns(
        {"order": sort_hash, BLOCK: shiftright(sort_hash, 64 - bits)}
    )
    return with_running_totals(
        blocks, keys, ["order", *tiebreakers], {"before": col(length_col)}
    ).drop("order", BLOCK)


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _document_digest() -> Column:
    """Hash id, source and text to identify a document, since ids may be null or duplicated."""
    return unhex(
        md5(to_json(struct("doc_id", "source", xxhash64("text").alias("text"))))
    )


def _slice_piece_words(words: Column, piece: Column) -> Column:
    return F.slice(words, (piece.start + 1).cast("int"), piece.length.cast("int"))
