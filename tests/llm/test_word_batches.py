"""Test that batched word hashing matches hashing each text individually."""

import random

import numpy as np
import pyarrow as pa

from featloom.llm.batches import hash_words
from featloom.llm.word_batches import CHUNK_BYTES, hash_words_in_chunks


def test_batched_hashes_match_per_text_hashes_for_arbitrary_bytes():
    rng = random.Random(4)
    # Synthetic test data: words made of random bytes.
    texts = [
        b" ".join(rng.randbytes(size) for size in range(i % 40)) for i in range(1500)
    ]
    texts += [None, b"", b" \t\n\v\f\r", b"a\x08b\x0ec\x1cd", b"ab " * CHUNK_BYTES, b""]
    chunks = list(hash_words_in_chunks(pa.array(texts, pa.binary())))
    actual = [
        text_hashes.tolist()
        for _, hashes, offsets in chunks
        for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert len(chunks) > 2 and actual == [
        hash_words(text or b"").tolist() for text in texts
    ]
