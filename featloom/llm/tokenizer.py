"""Fast tokenization in Spark tasks using a supplied ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from featloom.llm.batches import (
    slice_by_byte_limit,
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 6 << 20
REMEMBERED_CHUNKS = 1_000_000
CHUNKS_PER_CALL = 512


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation or padding.

    Byte-level BPE never merges across word boundaries, so for these vocabularies texts are split into chunks at word
    ends. Each distinct chunk is tokenized once, and the first ``REMEMBERED_CHUNKS`` are cached for later batches.
    Other vocabularies fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.dtype = np.dtype("<u2" if len(self._token_bytes) <= 1 << 16 else "<u4")
        self._by_chunk = _splits_at_word_ends(json.loads(definition))
        self._chunks = self._chunk_ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array, separator: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, token ids with a ``separator`` after each text, and offsets (each text's
        start, then the final end). Nulls are treated as empty texts."""
        for row_slice in slice_by_byte_limit(texts, BATCH_BYTES):
            ids, offsets = (
                self._encode_chunks if self._by_chunk else self._encode_whole
            )(texts[row_slice])
            yield row_slice, np.insert(
                ids, offsets[1:], separator
            ), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _find_word_boundaries(data, text_offsets)
        n_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, unflatten_bytes(data, chunk_offsets)]
        ).dictionary_encode()
        chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_new(dict_array.dictionary[n_cached:])]
        )
        self._chunks, self._chunk_ids = (
            dict_array.dictionary[:REMEMBERED_CHUNKS],
            chunk_ids[:REMEMBERED_CHUNKS],
        )
        ids, id_offsets = flatten_bytes(chunk_ids.take(dict_array.indices[n_cached:]))
        return (
            ids.view(self.dtype),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // self.dtype.itemsize,
        )

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        def encode_batch(start: int) -> list[int]:
            batch = (
                chunks[start : start + CHUNKS_PER_CALL].cast(pa.string()).to_pylist()
            )
            return self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        ids = np.fromiter(
            chain.from_iterable(
                map(encode_batch, range(0, len(chunks), CHUNKS_PER_CALL))
            ),
            self.dtype,
        )
        return unflatten_bytes(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(chunks)[1]
            ),
        )


def shared_encoder(
    spark: SparkSession, vocabulary: str | None = None, special_tokens: bool = True
) -> Callable[[], TextEncoder]:
    """Return a function that lazily creates one encoder per Python worker and reuses it across tasks.

    ``vocabulary`` is a file path on the driver, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. If
    ``special_tokens`` is false, special token strings are encoded as ordinary text and never produce their ids.
    """
    with open(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        definition = json.load(file)
    if not special_tokens:
        definition["added_tokens"] = [
            token for token in definition["added_tokens"] if not token["special"]
        ]
    broadcast = spark.sparkContext.broadcast({"definition": json.dumps(definition)})

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _splits_at_word_ends(definition: dict) -> bool:
    """Check whether the vocabulary is plain byte-level BPE with no added tokens that chunking could break."""

    def is_chunk_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_plain = token["content"].isascii() and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_plain
            and len(_find_word_boundaries(content, np.array([0, len(content)]))) == 2
        )

    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(is_chunk_safe, definition["added_tokens"]))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return ``text_offsets`` plus the byte offsets between a word and whitespace, or a letter and a period or comma.
    Non-ASCII characters below U+00C0 or of three or more bytes may be whitespace, so no split is added after them.
    """
    is_letter = np.zeros(256, bool)
    is_letter[list(ascii_letters.encode())] = True
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[is_letter[data[before_punctuation]]] + 1] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
