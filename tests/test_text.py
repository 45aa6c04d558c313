"""Test text operators and jobs against plain Python reference implementations."""

import re
import string
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from featloom.functions.text import pieces, remove_stop_words, words
from featloom.operators.joins import measure
from featloom.operators.subwords import SubwordTable
from featloom.plans.text import generation, sequences_sql, vectors
from featloom.session import create_small_dataframe
from featloom.sources.tables import load_table
from tests.support import (
    assert_close,
    assert_same_rows,
    data_dir,
    frame,
    read_rows,
    collect_records,
    run_sql,
    add_intercept_column,
)

SEPARATORS = re.compile(
    "[" + re.escape(" \t\n" + string.punctuation.replace("'", "")) + "]"
)


def split_words(text):
    return [word for word in SEPARATORS.split((text or "").lower()) if word]


def create_corpus_df(spark, *texts):
    return create_small_dataframe(
        spark, enumerate(texts), "id BIGINT, text STRING"
    ).select("id", words(col("text")).alias("words"))


def expected_logistic_probabilities(train_x, train_y, x):
    """Fit a logistic regression with Newton's method and return the predicted probabilities for `x`."""
    design = add_intercept_column(train_x)
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (np.asarray(train_y) - p)
        )
    return 1 / (1 + np.exp(-add_intercept_column(x) @ weights))


def test_stop_words_are_configurable(spark):
    filtered_tokens = remove_stop_words(
        pieces(lit("We walked to the old mill and THE pond")),
        ["We", "to", "the", "and"],
    )
    assert spark.range(1).select(filtered_tokens).first()[0] == [
        "walked",
        "old",
        "mill",
        "pond",
    ]


def test_bytes_and_strings_tokenize_identically(spark):
    text = "L'été, ÉTÉ!"
    assert (
        list(spark.range(1).select(words(lit(text)), words(lit(text.encode()))).first())
        == [["l'été", "été"]] * 2
    )


def test_long_word_is_encoded_without_truncation(spark):
    tokenizer = SubwordTable.of(
        create_small_dataframe(spark, [("ab",), ("abc",)], "piece STRING"), "piece"
    )
    texts_df = create_small_dataframe(
        spark, [(1, "abcab!" * 5000)], "id BIGINT, text STRING"
    )
    row = tokenizer.decode(tokenizer.encode(texts_df, "id"), "id").first()
    assert (row.ids, row.text) == ([2, 1, 3 + ord("!")] * 5000, "abcab!" * 5000)


@pytest.mark.parametrize(
    ("job", "choices"),
    [(generation.continue_texts, 1), (generation.continue_texts_sampled, 3)],
)
def test_continuations_sample_from_top_k_ngram_candidates(spark, tables, job, choices):
    corpus = [split_words(row["text"]) for row in read_rows(tables, "short_posts")]
    vocabulary = {word for line in corpus for word in line}
    ngram_counts = defaultdict(Counter)
    for line in corpus:
        for context_size in (1, 2):
            for end in range(context_size, len(line)):
                ngram_counts[tuple(line[end - context_size : end])][line[end]] += 1
    top_k = {
        context: sorted(counts, key=lambda word: (-counts[word], word))[:choices]
        for context, counts in ngram_counts.items()
    }

    results = {row["article_id"]: row for row in collect_records(job(spark, tables))}
    sampled_ranks = []
    for article in read_rows(tables, "news_articles"):
        tokens = [
            word for word in split_words(article["headline"]) if word in vocabulary
        ]
        result = results.pop(article["article_id"])
        generated_words = (
            result["continuation"].split(" ") if result["continuation"] else []
        )
        assert len(generated_words) == result["n_added"] <= 100
        for word in [*generated_words, None][:100]:
            candidates = (
                top_k.get(tuple(tokens[-2:])) or top_k.get(tuple(tokens[-1:])) or [None]
            )
            assert word in candidates
            sampled_ranks += [candidates.index(word)] * (len(candidates) == choices)
            tokens.append(word)
    assert not results
    assert_close(
        np.bincount(sampled_ranks) / len(sampled_ranks), [1 / choices] * choices, 0.02
    )


@pytest.mark.parametrize("choices, steps", [(3, 30), (1, 4)])
def test_partitioned_model_matches_broadcast_model(
    spark, tables, request, choices, steps
):
    def generate_continuations():
        articles_df = load_table(spark, tables, "news_articles")
        posts_df = load_table(spark, tables, "short_posts")
        return generation.continue_headlines(
            articles_df, posts_df, choices, steps
        ).toArrow()

    broadcast_result = generate_continuations()
    request.getfixturevalue("as_if_large")
    assert_same_rows(generate_continuations(), broadcast_result)


def read_exported_lines(workspace, name):
    files = sorted(Path(workspace.export("embeddings").path(), name).glob("part-*"))
    return b"".join(file.read_bytes() for file in files).decode().split("\n")[:-1]


def test_exported_words_and_vectors_are_aligned_by_line(
    spark, tables, workspace, as_if_large
):
    rows = collect_records(
        vectors.embedding_matrix(spark, tables, workspace.root), "word_id"
    )[1:]
    assert read_exported_lines(workspace, "words") == [row["word"] for row in rows]
    exported_vectors = np.array(
        [line.split("\t") for line in read_exported_lines(workspace, "vectors")],
        dtype="float32",
    )
    assert exported_vectors.tolist() == [row["vector"] for row in rows]


def test_trained_word_vectors_cluster_by_topic(spark, workspace):
    input_dir = data_dir("sf0.01")
    rows = collect_records(
        vectors.train_word_vectors(spark, input_dir, workspace.root), "word_id"
    )
    vocabulary = frame(
        run_sql(input_dir, sequences_sql.ARTICLE_VOCABULARY), "word_id"
    ).query("2 <= word_id < 10000")
    assert (
        [row["word"] for row in rows]
        == list(vocabulary.word)
        == read_exported_lines(workspace, "words")
    )
    unit_vectors = {
        row["word"]: np.divide(row["vector"], np.linalg.norm(row["vector"]))
        for row in rows
    }
    assert (
        np.isfinite(list(unit_vectors.values())).all() and len(rows[0]["vector"]) == 16
    )

    topic_counts = defaultdict(Counter)
    for article in read_rows(input_dir, "news_articles"):
        for word in split_words(article["text"]):
            topic_counts[word][article["category"]] += 1
    dominant_topics = {
        word: counts.most_common(1)[0][0]
        for word, counts in topic_counts.items()
        if max(counts.values()) > max(0.6 * counts.total(), 10)
    }
    embeddings = np.array([unit_vectors[word] for word in dominant_topics])
    labels = np.array(list(dominant_topics.values()))
    similarity = embeddings @ embeddings.T
    same_topic = labels[:, None] == labels
    assert (
        similarity[same_topic & ~np.eye(len(labels), dtype=bool)].mean()
        > similarity[~same_topic].mean()
    )
