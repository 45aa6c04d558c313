"""Test SimHash fingerprints, thresholds, edges and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from featloom.llm import components, pigeonhole
from featloom.llm.components import connected_components
from featloom.llm.queries import simhash_groups
from featloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from featloom.session import materialize, create_small_dataframe
from tests.llm.corpus import (
    row_counts,
    document,
    documents,
    make_edge_case_documents,
    generate_words,
    generate_text,
    check_passthrough_and_count_rows,
    split_on_whitespace,
)
from tests.support import data_dir, read_rows


def fingerprint(text):
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= distance
    ]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(3, 50, 6)) ** 3, axis=2
    )
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all() and thresholds.min() == -1
    allocations = [units for units in product(range(6), repeat=3) if sum(units) == 5]
    for row in range(50):
        assert tuple(thresholds[:, row] + 1) == min(
            allocations, key=lambda units: costs[range(3), row, units].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (2000, 4))[:, np.arange(64) % 4] ^ (
        rng.random((2000, 64)) < 0.2
    )
    groups = pigeonhole.group_correlated_bits(np.cov(bits.T), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_bit_partition_count_decreases_with_row_count():
    assert [
        pigeonhole.choose_partition_count(num_rows, 4)
        for num_rows in (10**4, 10**7, 10**11)
    ] == [5, 3, 2]


@pytest.mark.parametrize(
    "distance, partitions, is_large",
    [(4, None, False), (4, 3, True), (3, 2, False), (0, 1, False)],
)
def test_hamming_edge_components_match_brute_force(
    spark, request, monkeypatch, distance, partitions, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(pigeonhole, "SHARD_ROWS", 16)
    rng, values = random.Random(2), []
    for i in range(900):
        skewed_value = rng.getrandbits(24) if i % 2 else rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        values.append(rng.choice(values) ^ flip_mask if i > 300 else skewed_value)
    signed = {value - 2**63: value - 2**63 for value in values}
    nodes_df = materialize(
        create_small_dataframe(spark, zip(signed), "fingerprint BIGINT")
    )
    edges = pigeonhole.build_hamming_edges(nodes_df, distance, partitions).collect()
    assert expected_components(signed, edges) == expected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_connected_components_on_path_star_and_random_graphs(spark, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(3)
    path = rng.sample(range(-300, 0), 300)
    edges = [*zip(path, path[1:]), *[(5000, node) for node in range(3000, 6000)]]
    edges += [(rng.randrange(1500), rng.randrange(1500)) for _ in range(900)]
    actual = connected_components(
        create_small_dataframe(spark, edges, "node BIGINT, parent BIGINT")
    ).collect()
    expected = expected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_high_degree_node_edges_are_distributed_across_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "16"})
    original_rewire = components._rewire

    def rewire_with_edge_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) >= 400:
            raise OverflowError("too many edges in one task")
        return original_rewire(iter(batches))

    monkeypatch.setattr(components, "_rewire", rewire_with_edge_limit)
    star_df = spark.range(4000).select(
        col("id").alias("node"), lit(0).cast("long").alias("parent")
    )
    assert connected_components(star_df).filter("component_id = 0").count() == 4000


def test_simhash_groups_match_brute_force_on_sample_corpus(spark):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_rows(data_dir("sf0.01"), "documents")
    }
    groups = expected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    actual = sorted(map(tuple, simhash_groups(spark, data_dir("sf0.01")).collect()))
    assert actual == [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]


def test_simhash_groups_handles_edge_case_documents(spark, odd_table):
    def expected_group(doc_id, text):
        return 10 if not split_on_whitespace(text) else 1 if doc_id == 18 else doc_id

    expected = [
        (doc_id, f"{fingerprint(text):016x}", expected_group(doc_id, text))
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert Counter(map(tuple, simhash_groups(spark, odd_table).collect())) == Counter(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated = check_passthrough_and_count_rows(drop_near_duplicates(odd_docs))
    duplicate_mask = [
        row[0] in (11, 12, 18) or row[:2] == (None, None)
        for row in make_edge_case_documents()
    ]
    assert deduplicated == {
        row: 1
        for row, is_duplicate in zip(make_edge_case_documents(), duplicate_mask)
        if not is_duplicate
    }


def make_near_duplicate_chain():
    """Return three texts where only the middle one's fingerprint is within Hamming distance 4 of both others."""
    texts = dict(
        enumerate(
            " ".join([*generate_words(0, 200), *generate_words(seed, 5)])
            for seed in range(1, 30)
        )
    )
    near_pairs = set(
        find_pairs_within_distance(
            {i: fingerprint(text) for i, text in texts.items()}, 4
        )
    )
    chains = (
        ids
        for ids in combinations(texts, 3)
        if {ids[:2], ids[1:]} <= near_pairs and ids[::2] not in near_pairs
    )
    return [texts[i] for i in next(chains)]


def test_deduplication_handles_null_and_duplicate_ids(spark, as_if_large):
    first, middle, last = make_near_duplicate_chain()
    text_a, text_b, null_id_text = (generate_text(seed, 80) for seed in (101, 102, 103))
    rows = [
        (3, first, 3),
        (None, middle, 3),
        (9, last, 3),
        *[(None, null_id_text, None)] * 2,
    ]
    rows += [(1, text_a, 1), (5, text_a, 1), (5, text_b, 5), (7, text_b, 5)]
    docs_df = documents(spark, [document(doc_id, text) for doc_id, text, _ in rows])
    assert row_counts(
        find_near_duplicate_groups(docs_df).drop("fingerprint")
    ) == Counter(row[::2] for row in rows)
    deduplicated = row_counts(drop_near_duplicates(docs_df).select("doc_id", "text"))
    assert deduplicated == Counter(
        [(3, first), (None, null_id_text), (1, text_a), (5, text_b)]
    )


def test_simhash_groups_handles_empty_table(spark, empty_table):
    assert simhash_groups(spark, empty_table).collect() == []
