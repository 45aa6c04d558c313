"""Test that packing includes every token exactly once and orders pieces along a valid Hilbert curve."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from featloom.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from featloom.llm.queries import packed_pieces
from featloom.session import materialize
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_tokens import definition
from tests.support import collect_records


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_packing_is_contiguous_and_independent_of_partitioning(
    spark, odd_docs, odd_table, request
):
    pieces = collect_records(pack_documents(odd_docs), "sequence_id", "offset")
    position, rebuilt = 0, []
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 2048)
        assert 0 < len(piece["ids"]) == piece["length"] <= 2048 - piece["offset"]
        position += piece["length"]
        if piece["start"] == 0:
            rebuilt.append([piece["doc_id"], piece["doc_tokens"]])
        assert len(rebuilt[-1]) - 2 == piece["start"]
        rebuilt[-1] += piece["ids"]
    tokenizer = Tokenizer.from_str(definition())
    encoded = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in make_edge_case_documents()
    ]
    assert Counter(map(tuple, rebuilt)) == Counter(
        (doc_id, len(ids) + 1, *ids, 1) for doc_id, ids in encoded
    )
    assert [piece["curve_key"] for piece in pieces] == sorted(
        piece["curve_key"] for piece in pieces
    )

    request.getfixturevalue("as_if_large")
    for piece in pieces:
        piece["ids_crc32"] = zlib.crc32(np.array(piece.pop("ids"), "<u4").tobytes())
    assert (
        collect_records(packed_pieces(spark, odd_table), "sequence_id", "offset")
        == pieces
    )


def test_similar_documents_are_adjacent_and_only_last_sequence_is_padded(spark):
    languages = list(SYLLABLES)
    docs = create_documents_df(
        spark, [generate_text(n, 100, languages[n % 3]) for n in range(300)]
    )
    pieces = materialize(pack_documents(docs, sequence_tokens=1000))
    language_ids = [
        row["doc_id"] % 3
        for row in collect_records(pieces.filter("start = 0"), "sequence_id", "offset")
    ]
    assert np.count_nonzero(np.diff(language_ids)) < 30

    *full_sequences, last = collect_records(
        assemble_sequences(pieces, 1000, padding=-1), "sequence_id"
    )
    assert all(
        row["n_tokens"] == len(row["ids"]) == 1000 and row["offsets"][0] == 0
        for row in full_sequences
    )
    assert last["ids"][last["n_tokens"] - 1 :] == [1] + [-1] * (1000 - last["n_tokens"])


def test_power_of_two_length_sequence_is_not_padded(spark):
    assert assemble_sequences(
        pack_documents(create_documents_df(spark, [None, "", "", ""]))
    ).first().ids == [1, 1, 1, 1]


def test_empty_table(spark, empty_table):
    assert packed_pieces(spark, empty_table).collect() == []
