"""Test forward-backward against brute-force enumeration, and tagger accuracy on held-out texts."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from featloom.llm import crf
from featloom.llm.crf import forward_backward, label_probabilities
from featloom.llm.language import (
    LanguageTagger,
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
)
from featloom.llm.queries import language_report
from tests.llm.corpus import (
    SHARED_WORDS,
    SYLLABLES,
    document,
    documents,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    generate_text,
    check_passthrough_and_count_rows,
)
from tests.support import assert_close, data_dir, read_rows

LANGUAGES = list(SYLLABLES)
LABELLED_DOCUMENTS = [
    document(n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(600)
]
TRAINING = TrainingConfig(texts_per_language=100)


def has_letter(text):
    return any(character.isalpha() for character in text or "")


@pytest.fixture(scope="module")
def tagger(spark):
    return LanguageTagger.fit(documents(spark, LABELLED_DOCUMENTS), TRAINING)


@pytest.mark.parametrize("piece", [1, 2, 3, 256])
def test_forward_backward_matches_brute_force(monkeypatch, piece):
    monkeypatch.setattr(crf, "PIECE_POSITIONS", piece)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2, 0])
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    start = 0
    for length in lengths[lengths > 0]:
        positions, paths = np.arange(start, start := start + length), np.array(
            list(product(range(3), repeat=length))
        )
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = forward_backward(
        scores, lengths, transitions
    )
    assert_close(actual_marginals, marginals)
    assert_close(actual_transition_counts, transition_counts)
    assert_close(label_probabilities(scores, lengths, transitions), marginals)


@pytest.mark.parametrize("certainty", [0.05, 100])
def test_chunked_marginals_match_unchunked_on_long_sequences(monkeypatch, certainty):
    rng = np.random.default_rng(1)
    lengths = np.array([20_000, 0, 256, 257, 512, 1])
    scores = (rng.normal(size=(lengths.sum(), 4)) * certainty).astype(np.float32)
    transitions = 8 * np.eye(4) + rng.normal(size=(4, 4))
    chunked = label_probabilities(scores, lengths, transitions)
    monkeypatch.setattr(crf, "MAX_LABELS_IN_PIECES", 0)
    assert_close(
        chunked,
        label_probabilities(scores.astype(np.float64), lengths, transitions),
        1e-4,
    )


def test_empty_sequences():
    marginals, transition_counts = forward_backward(
        np.empty((0, 3)), np.array([0, 0]), np.zeros((3, 3))
    )
    assert marginals.shape == (0, 3) and not transition_counts.any()


def test_tagger_uses_context_to_label_code_switched_text(spark, tagger):
    segments = [
        (LANGUAGES[n % 3], generate_words(1000 + n, 12, LANGUAGES[n % 3]))
        for n in range(150)
    ]
    expected = [(word, lang) for lang, words in segments for word in words]
    docs = create_documents_df(spark, [" 42 ".join(word for word, _ in expected)])
    tagged, summary = docs.select(
        tagger.tag_words(col("text")), tagger.identify(col("text"))
    ).first()
    is_correct = np.array(
        [
            (tag.word, tag.lang) == pair
            for tag, pair in zip(tagged, expected, strict=True)
        ]
    )
    is_shared = np.array([word in SHARED_WORDS for word, _ in expected])
    assert is_correct[~is_shared].mean() > 0.99 and is_correct[is_shared].mean() > 0.8
    assert summary.switches == pytest.approx(
        149, abs=6
    ) and summary.score == pytest.approx(1 / 3, abs=0.03)
    assert filter_by_language_score(docs, tagger).isEmpty()


def test_model_depends_only_on_texts_and_labels(spark, tagger):
    equivalent_rows = [
        document(None, text, lang, "other")
        for _, text, lang, *_ in [
            *LABELLED_DOCUMENTS[::-1],
            *LABELLED_DOCUMENTS[:9] * 40,
        ]
    ]
    retrained = LanguageTagger.fit(
        documents(spark, [*equivalent_rows, document(1, "unlabelled words", None)], 7),
        TRAINING,
    )
    assert np.array_equal(retrained.weights, tagger.weights) and np.array_equal(
        retrained.transitions, tagger.transitions
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir("sf0.01"), "documents")
    }
    report = language_report(spark, data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in report
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.97
    )


def test_edge_case_documents(spark, odd_docs, odd_table, tagger):
    expected = Counter(
        (row[0], has_letter(row[1]), has_letter(row[1]))
        for row in make_edge_case_documents()
    )
    for predictions in (
        identify_languages(odd_docs, tagger),
        language_report(spark, odd_table),
    ):
        assert (
            Counter(
                (row.doc_id, row.lang_pred != "und", row.score > 0)
                for row in predictions.collect()
            )
            == expected
        )
    rows_with_letters = Counter(
        row for row in make_edge_case_documents() if has_letter(row[1])
    )
    assert (
        check_passthrough_and_count_rows(
            filter_by_language_score(odd_docs, tagger, min_score=0.3)
        )
        == rows_with_letters
    )


def test_no_usable_labels_and_empty_table(spark, empty_table):
    docs = documents(spark, [document(1, "words", None), document(2, "123", "aa")])
    empty_tagger = LanguageTagger.fit(docs)
    assert {row[1:] for row in identify_languages(docs, empty_tagger).collect()} == {
        ("und", 0.0, 0)
    }
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_tagger).collect()
    ] == [1]
    assert language_report(spark, empty_table).collect() == []
