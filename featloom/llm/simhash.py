"""Near-duplicate detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    md5,
    monotonically_increasing_id,
    some,
    struct,
    to_json,
)

from featloom.llm.batches import apply_text_kernel
from featloom.llm.components import connected_components
from featloom.llm.pigeonhole import BITS, unpack_bits, build_hamming_edges
from featloom.operators.joins import broadcast_if_small, salted_join
from featloom.operators.ordering import top_k_per_group
from featloom.session import materialize_as_parquet

HASH_SEED = 42
SHINGLES_PER_STEP = 65_535


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a BIGINT fingerprint whose bits are those set in over half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, words in a shingle are joined by one space, and repeated shingles count each time.
    A text shorter than ``shingle_words`` is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            bit_counts += unpack_bits(hashes[start : start + SHINGLES_PER_STEP]).sum(
                axis=0, dtype=np.uint16
            )
        return int(
            np.packbits(2 * bit_counts > len(hashes), bitorder="little").view(np.int64)[
                0
            ]
        )

    return apply_text_kernel(text, compute_fingerprint, "BIGINT")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact.
    Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null and empty texts share fingerprint 0 and are matched normally. Matching uses only the text: duplicate rows
    are all returned, and sharing an id does not connect two texts. Rows with a null id are also matched normally,
    and ``component_id`` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, n_partitions
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the minimum id and preserving all columns.

    Null ids rank last. Ties are broken by row content, so the result is deterministic. Texts that share an id
    but belong to different groups are deduplicated independently.
    """
    groups = materialize_as_parquet(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
    )
    has_id = col("doc_id").isNotNull()
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = (
        groups.filter(has_id)
        .groupBy("doc_id")
        .agg(some(has_min_id).alias("leads"), count("*").alias("rows"))
    )
    # List only dropped or repeated ids: while there are few, they can be broadcast to avoid shuffling the texts.
    duplicate_ids = broadcast_if_small(
        id_stats.filter("NOT leads OR rows > 1").drop("rows")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    unambiguous = rows.filter(has_id).join(duplicate_ids, "doc_id", "left_anti")

    # A null or repeated id does not uniquely identify a row, so recompute these rows' fingerprints for the join key.
    ambiguous = (
        rows.filter(has_id)
        .join(duplicate_ids.filter("leads"), "doc_id", "left_semi")
        .union(rows.filter(~has_id))
    )
    join_key = struct("doc_id", "fingerprint").alias("identity")
    ambiguous = ambiguous.withColumn(
        "fingerprint", simhash(col("row.text"), shingle_words)
    ).select(join_key, "row")
    representatives = (
        groups.filter(has_min_id)
        .groupBy("root", "doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    deduplicated = top_k_per_group(ambiguous, ["identity"], [md5(to_json("row"))], 1)
    resolved = deduplicated.join(
        representatives.select(join_key), "identity", "left_semi"
    )
    return unambiguous.select("row.*").union(resolved.select("row.*"))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    n_partitions: int | None = None,
) -> DataFrame:
    """Return ``find_near_duplicate_groups`` output plus ``root``, a unique group key (its minimum fingerprint)."""
    rows = docs.select(
        col("doc_id").cast("long"),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )
    rows = materialize_as_parquet(rows.withColumn("row", monotonically_increasing_id()))
    nodes = materialize_as_parquet(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots = connected_components(
        build_hamming_edges(nodes, max_distance, n_partitions)
    ).toDF("fingerprint", "root")
    component_ids = (
        nodes.join(roots, "fingerprint")
        .groupBy("root")
        .agg(F.min("least_id").alias("component_id"))
    )
    groups = nodes.join(
        salted_join(roots, component_ids, "root", "fingerprint"), "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("component_id", "least_id").alias("component_id"),
        coalesce("root", "fingerprint").alias("root"),
    )
    return salted_join(rows, groups, "fingerprint", "row").drop("row")
