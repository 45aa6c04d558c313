"""Bottom-k sketches, which summarize a text's shingle set by its ``k`` smallest hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from featloom.llm.batches import apply_text_kernel, hash_shingles, hash_words
from featloom.llm.expressions import let
from featloom.operators.ordering import top_k_per_group

HASH_RANGE = float(1 << 63)
WHITE_SPACE = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds ``k``-hash sketches of ``shingle_words``-word shingles to estimate similarity and cardinality.

    A sketch is an ascending array of non-negative BIGINTs. Estimates are exact while the sets have fewer than
    ``k`` shingles, and otherwise have a relative error near ``1 / sqrt(k)``. Two empty sets have similarity 1, and
    the empty set is contained in any other.
    """

    k: int = 128
    shingle_words: int = 5
    part_bytes: int = 1 << 20

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text, ignoring differences in ASCII case and whitespace.

        Long texts are sketched in chunks of about ``part_bytes`` and the results merged. A text of fewer than
        ``shingle_words`` words is one shingle. Nulls and texts without words produce an empty sketch. The result
        depends only on the text, so duplicate rows get identical sketches.
        """
        return apply_text_kernel(text, self._sketch, "ARRAY<BIGINT>")

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of their union."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches grouped by ``keys``, including null keys. Each task emits at most ``k`` hashes per group."""
        hashes = df.select(
            struct(*keys).alias("key"), explode_outer(sketch_col).alias("hash")
        ).distinct()
        bottom_k = top_k_per_group(hashes, ["key"], [asc_nulls_last("hash")], self.k)
        merged = bottom_k.groupBy("key").agg(
            sort_array(collect_list("hash")).alias("hashes")
        )
        return merged.select("key.*", col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity as the fraction of the merged sketch present in both inputs."""

        def compute_jaccard(union: Column) -> Column:
            return try_divide(
                size(array_intersect(array_intersect(left, right), union)), size(union)
            )

        return coalesce(let(self.merge(left, right), compute_jaccard), lit(1.0))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles in ``reference``, using the hash range both sketches cover.

        Return null if ``reference`` is so much larger that no hash of ``query`` falls in that range.
        """

        def compute_containment(hashes_in_range: Column) -> Column:
            return try_divide(
                size(array_intersect(hashes_in_range, reference)), size(hashes_in_range)
            )

        hashes_in_range = F.filter(
            query, lambda value: value <= coalesce(get(reference, self.k - 1), value)
        )
        return when(size(query) == 0, 1.0).otherwise(
            let(hashes_in_range, compute_containment)
        )

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        estimate = (self.k - 1) * HASH_RANGE / (get(sketch, self.k - 1) + 1.0)
        return coalesce(estimate, size(sketch).cast("double"))

    def _sketch(self, text: bytes) -> np.ndarray:
        bottom_k, words = np.empty((2, 0), np.uint64)
        for chunk in self._parts(text):
            # Carry over the previous chunk's last words to include shingles that span the chunk boundary.
            words = np.concatenate(
                [words[-self.shingle_words :], hash_words(chunk.lower())]
            )
            bottom_k = self._least(
                np.concatenate(
                    [bottom_k, hash_shingles(words, self.shingle_words) >> 1]
                )
            )
        if len(words) and not len(bottom_k):
            bottom_k = hash_shingles(words, len(words)) >> 1
        return bottom_k.astype(np.int64)

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        hashes = np.sort(hashes)
        return np.concatenate(
            [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]][: self.k - 1]]
        )

    def _parts(self, text: bytes) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            stop = WHITE_SPACE.search(text, start + self.part_bytes).end()
            yield text[start:stop]
            start = stop


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
