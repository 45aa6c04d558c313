"""Test that source mixing meets its targets, repeats no block within an epoch and preserves document words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from featloom.llm.mixing import (
    document_sizes,
    mix_sources,
    permuted_index,
    assign_cyclic_weights,
)
from featloom.llm.queries import source_mix
from featloom.session import create_small_dataframe
from tests.llm.corpus import (
    row_counts,
    document,
    documents,
    make_edge_case_documents,
    check_passthrough_and_count_rows,
    split_on_whitespace,
)
from tests.support import data_dir, final_plan, read_rows


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if scale * uncapped[source] > 3 * sizes[source]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(actual, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_on_whitespace(text))
    targets = expected_targets(sizes)
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    for _, size, source_size, target, word_count, source in actual:
        assert source_size == sizes[source] and target == pytest.approx(targets[source])
        epochs = round(target) / max(source_size, 1)
        assert (
            np.floor(epochs) * size <= word_count <= np.ceil(epochs) * size <= 3 * size
        )
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_permuted_index_is_a_permutation_for_any_size(spark):
    rows = [
        (size, key, index)
        for size in (1, 2, 7, 500)
        for key in (1, 2)
        for index in range(size)
    ]
    permuted = permuted_index(col("index"), col("size"), col("key"))
    permutations = defaultdict(list)
    indices = create_small_dataframe(spark, rows, "size LONG, key LONG, index LONG")
    for size, key, new_index in indices.select("size", "key", permuted).collect():
        permutations[size, key].append(new_index)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(500), permutations[500, 1], permutations[500, 2]])
            - np.eye(3)
        ).max()
        < 0.15
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark):
    mix = source_mix(spark, data_dir("sf0.001"))
    assert not re.search("Python|Arrow|Pandas", final_plan(mix))
    assert_meets_targets(
        mix.collect(),
        [tuple(row.values()) for row in read_rows(data_dir("sf0.001"), "documents")],
    )


def test_edge_case_mix_is_independent_of_partitioning(
    spark, odd_table, odd_docs, request, configure
):
    baseline = source_mix(spark, odd_table).collect()
    assert_meets_targets(baseline, make_edge_case_documents())

    request.getfixturevalue("as_if_large")
    configure({"spark.sql.shuffle.partitions": "9"})
    sizes = document_sizes(odd_docs.repartition(5))
    mixture = mix_sources(sizes, assign_cyclic_weights(sizes, (5, 2, 1)))
    assert row_counts(mixture.taken()) == Counter(map(tuple, baseline))

    expected_word_counts = Counter()
    actual_word_counts = Counter()
    for row in baseline:
        expected_word_counts[row.doc_id] += row.taken
    for doc_id, text, _, _, n_chars in check_passthrough_and_count_rows(
        mixture.documents(odd_docs)
    ).elements():
        assert n_chars == len(text)
        actual_word_counts[doc_id] += len(split_on_whitespace(text))
    assert actual_word_counts == expected_word_counts


def test_shards_have_multinomial_block_counts_per_source(spark):
    def make_text(doc_id):
        return " ".join(
            f"{'abc'[doc_id % 3]}{doc_id}_{i}" for i in range(10 + doc_id % 70)
        )

    docs = documents(
        spark,
        [
            document(doc_id, make_text(doc_id), source="abc"[doc_id % 3])
            for doc_id in range(900)
        ],
    )
    weights = create_small_dataframe(
        spark, [("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE"
    )
    mixture = mix_sources(document_sizes(docs), weights, block_words=8, shard_blocks=40)
    blocks = mixture.blocks(docs).collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    assert {(word[0], count) for word, count in word_counts.items()} == {
        ("a", 2),
        ("a", 3),
        ("b", 1),
    }
    assert sum(word_counts.values()) == pytest.approx(
        sum(len(make_text(doc_id).split()) for doc_id in range(900)), abs=1
    )
    assert sum(len(block.words) != 8 for block in blocks) <= 4
    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    assert all(
        sorted(block.slot for block in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    counts = [
        sum(block.source == "a" for block in shard)
        for shard in shards.values()
        if len(shard) == 40
    ]
    assert (
        len(counts) > 100
        and np.mean(counts) == pytest.approx(30, abs=1)
        and 5 < np.var(counts) < 11
    )


def test_heavily_duplicated_row_does_not_skew_partitions_or_blocks(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "12"})
    unique_rows = [document(doc_id, f"own{doc_id} text") for doc_id in range(5000)]
    docs = documents(spark, [*[document(None, "same text")] * 10_000, *unique_rows])
    sizes = document_sizes(docs)
    mixture = mix_sources(sizes, assign_cyclic_weights(sizes, [1]), block_words=200)
    mixed = mixture.documents(docs).withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:5] for row in mixed) == row_counts(docs)
    assert max(Counter(row.task for row in mixed).values()) < 2500
    assert all(
        40 < block.words.count("same") < 90 for block in mixture.blocks(docs).collect()
    )


def test_empty_table(spark, empty_table):
    assert source_mix(spark, empty_table).collect() == []
