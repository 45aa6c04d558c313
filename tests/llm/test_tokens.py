"""Test that the encoder matches the reference tokenizer and that token file scans recover document lengths."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from featloom.llm import token_files, tokenizer
from featloom.llm.token_files import count_tokens, write_token_files
from tests.llm.corpus import row_counts, create_documents_df, make_edge_case_documents


def definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 2000)
    monkeypatch.setattr(tokenizer, "REMEMBERED_CHUNKS", 300)
    rng = random.Random(0)
    fragments = [
        *"   \n\n\t\r.,'!s7é×😀漢 \u0085 　\x1c\x00",
        "the",
        "'ll",
        "...",
        "Wort",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)],
        "word " * 900,
        "",
    ]
    actual = []
    for _, ids, offsets in tokenizer.TextEncoder(definition(name)).encode(
        pa.array(texts), 1
    ):
        actual += [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    reference_tokenizer = Tokenizer.from_str(definition(name))
    assert actual == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("token_bytes, block_tokens", [(2, 7), (4, 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_RUN", 4)
    separator = 0x0101
    rng = np.random.default_rng(0)
    expected = []
    token_dir = tmp_path / "token files"
    token_dir.mkdir()
    files = {
        "a": ([0, 0, 4, 6, 200, *rng.integers(0, 30, 60)], 0),
        "b c": ([3], 90),
        "d": ([], 7),
        "e": ([], 0),
    }
    for name, (lengths, unterminated_length) in files.items():
        ids = []
        for ordinal, length in enumerate(
            [*lengths, unterminated_length] if unterminated_length else lengths
        ):
            expected.append((name, ordinal, len(ids), length, ordinal < len(lengths)))
            # A misaligned read across two of these token IDs could be mistaken for the separator.
            ids += [
                *rng.choice([0x0100, 0x0001], length),
                *[separator] * (ordinal < len(lengths)),
            ]
        np.array(ids, f"<u{token_bytes}").tofile(token_dir / name)
    assert row_counts(
        count_tokens(spark, str(token_dir), separator, token_bytes, block_tokens)
    ) == Counter(expected)


def test_edge_case_documents_round_trip(spark, odd_docs, tmp_path):
    special_token_text = "a <|endoftext|> b"
    index_df = write_token_files(
        odd_docs.unionByName(create_documents_df(spark, [special_token_text]), True),
        str(tmp_path),
    )
    reference_tokenizer = Tokenizer.from_str(definition())
    reference_tokenizer.encode_special_tokens = True
    actual = []
    for row in (
        count_tokens(spark, str(tmp_path), block_tokens=5000)
        .join(index_df, ["file", "ordinal"], "full")
        .collect()
    ):
        ids = np.fromfile(
            tmp_path / row.file, "<u2", row.n_tokens, offset=2 * row.start
        )
        actual.append((row.doc_id, *ids.tolist()))
    rows = [*make_edge_case_documents(), (0, special_token_text)]
    expected = [
        (
            row[0],
            *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_rejects_truncated_files_and_ambiguous_separators(spark, tmp_path):
    (tmp_path / "cut short").write_bytes(b"abc")
    with pytest.raises(Exception, match="whole tokens"):
        count_tokens(spark, str(tmp_path))
    with pytest.raises(PythonException, match="separator"):
        write_token_files(
            create_documents_df(spark, ['a"b']), str(tmp_path / "new"), separator=1
        )


def test_empty_table_round_trips(spark, tmp_path):
    assert (
        write_token_files(create_documents_df(spark, []), str(tmp_path)).collect() == []
    )
    assert count_tokens(spark, str(tmp_path)).collect() == []
