"""Pack documents into training sequences, grouping similar documents together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from featloom.llm.batches import (
    GOLDEN_RATIO_64,
    make_arrow_udf,
    covariance,
    unflatten_bytes,
    flatten_bytes,
)
from featloom.llm.expressions import integer_divide
from featloom.llm.tokenizer import shared_encoder
from featloom.operators.ordering import with_running_totals, with_sort_blocks
from featloom.session import materialize_as_parquet

HASH_BITS = 6
HASHED_DIMENSIONS = 1 << HASH_BITS
KEY_BITS = 62


def pack_documents(
    docs: DataFrame,
    sequence_tokens: int = 2048,
    separator: int = 1,
    dimensions: int = 4,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is encoded as its token ids followed by ``separator``, for a total of ``doc_tokens``. A piece holds
    ``length`` of those ``ids`` beginning at ``start``, and is placed at ``offset`` in sequence ``sequence_id``.
    ``curve_key`` is the document's Hilbert curve index.

    Token counts are hashed into a vector per document and projected onto the corpus's top ``dimensions`` principal
    components. Documents are range-sorted by the Hilbert key of that projection, concatenated, and split every
    ``sequence_tokens`` tokens, so only the last sequence needs padding. Texts are encoded once, and only keys and
    lengths are sorted.

    Null and empty texts produce only a separator. Long texts span multiple sequences. Rows with equal keys are
    ordered by id and may span multiple tasks. Duplicate rows and rows with null ids are packed like any other.
    """
    get_encoder = shared_encoder(docs.sparkSession, vocabulary)
    dtype = get_encoder().dtype

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, ids, offsets in get_encoder().encode(
                batch["text"], separator
            ):
                vectors = unflatten_bytes(
                    hashed_vectors(ids, offsets).ravel(),
                    np.arange(len(offsets)) * HASHED_DIMENSIONS,
                )
                columns = [
                    batch["doc_id"][row_slice],
                    pa.array(np.diff(offsets)),
                    vectors,
                    unflatten_bytes(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "doc_tokens", "vector", "ids"]
                )

    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(
            offsets // dtype.itemsize, data.view(dtype).astype(np.int32)
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(
        encode_batches, "doc_id BIGINT, doc_tokens BIGINT, vector BINARY, ids BINARY"
    )
    id_columns = {"row": monotonically_increasing_id(), "digest": xxhash64("ids")}
    encoded = materialize_as_parquet(
        encoded.withColumns(id_columns), compression="zstd"
    )

    order = ["curve_key", "doc_id", "digest", "row"]
    keyed = encoded.withColumn(
        "curve_key", _projected_hilbert_key(encoded, dimensions)
    ).select(*order, "doc_tokens")
    with_offsets = with_running_totals(
        with_sort_blocks(keyed, order), [], order, {"before": col("doc_tokens")}
    )
    with_offsets = encoded.join(
        with_offsets.select("row", "curve_key", "before").hint("shuffle_hash"), "row"
    )

    doc_start = col("before")
    doc_end = col("before") + col("doc_tokens")
    seq_ids = sequence(
        integer_divide(doc_start, sequence_tokens),
        integer_divide(doc_end - 1, sequence_tokens),
    )

    def build_piece(seq_id: Column) -> Column:
        seq_start = seq_id * sequence_tokens
        start = greatest(doc_start, seq_start)
        end = least(doc_end, seq_start + sequence_tokens)
        fields = {
            "start": start - doc_start,
            "length": end - start,
            "sequence_id": seq_id,
            "offset": start - seq_start,
        }
        byte_span = [
            (fields[name] * dtype.itemsize).cast("int") for name in ("start", "length")
        ]
        fields["ids"] = substring("ids", byte_span[0] + 1, byte_span[1])
        return struct(*[value.alias(name) for name, value in fields.items()])

    pieces = with_offsets.select(
        "doc_id", "doc_tokens", "curve_key", inline(transform(seq_ids, build_piece))
    )
    return pieces.withColumn(
        "ids", make_arrow_udf(unpack_token_ids, "ARRAY<INT>")("ids")
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, padding: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded length ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, sequence_tokens - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    ids = concat(flatten("pieces.ids"), array_repeat(lit(padding), pad_length))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def hashed_vectors(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a unit vector per document: the square roots of its hash bucket frequencies, quantized to uint8."""
    lengths = np.diff(offsets)
    buckets = (
        np.arange(int(ids.max()) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        >> np.uint64(64 - HASH_BITS)
    ).astype(np.uint8)
    flat_indices = np.repeat(np.arange(len(lengths)) * HASHED_DIMENSIONS, lengths)
    flat_indices += buckets[ids]
    counts = np.bincount(
        flat_indices, minlength=len(lengths) * HASHED_DIMENSIONS
    ).reshape(-1, HASHED_DIMENSIONS)
    return np.rint(255 * np.sqrt(counts / lengths[:, None])).astype(np.uint8)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of ``bits``-bit coordinates using Skilling's method (2004)."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it by XORing each bit with the previous decoded bit.
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


def _projected_hilbert_key(encoded: DataFrame, dimensions: int) -> Column:
    """Return the Hilbert key of ``vector`` after a PCA projection fitted on all vectors."""

    def decode(vectors: pa.Array) -> np.ndarray:
        return flatten_bytes(vectors)[0].reshape(-1, HASHED_DIMENSIONS)

    _, mean, cov_matrix = covariance(
        encoded.select("vector"), decode, HASHED_DIMENSIONS
    )
    variances, components = np.linalg.eigh(cov_matrix)
    # Integer weights make the projection exact, so the result does not depend on how rows are batched.
    weights = np.rint(components[:, : -dimensions - 1 : -1] * 4096)
    centre = mean @ weights
    scale = 4096 * np.sqrt(max(variances[-1], 1e-9))
    bits = min(KEY_BITS // dimensions, 31)

    def compute_keys(vectors: pa.Array) -> pa.Array:
        normalized = (1 + np.tanh((decode(vectors) @ weights - centre) / scale)) / 2
        return pa.array(
            hilbert_keys(np.minimum(normalized * (1 << bits), (1 << bits) - 1), bits)
        )

    return make_arrow_udf(compute_keys, "BIGINT")("vector")
