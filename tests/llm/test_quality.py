"""Test text statistics against Python and SQL references, and host-level quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from featloom.llm.quality import assess_documents, extract_domain, fit_beta_prior
from featloom.llm.queries import quality_report
from featloom.llm.queries_sql import QUALITY_REPORT
from featloom.session import create_small_dataframe
from tests.llm.corpus import (
    document,
    documents,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, data_dir, read_rows, run_sql


def expected_statistics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_of_edge_case_and_repetitive_documents(spark, odd_docs):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é<", "\n", "\r\n", "\t"], k=size))
        for size in range(200)
    ]
    actual = assess_documents(
        odd_docs.unionByName(create_documents_df(spark, texts), True)
    ).collect()
    expected = [
        expected_statistics(*row[:2])
        for row in [*make_edge_case_documents(), *enumerate(texts)]
    ]
    assert Counter(row[:7] for row in actual) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize("table", ["odd_table", "empty_table", None])
def test_report_matches_reference_sql(spark, request, table):
    input_dir = request.getfixturevalue(table) if table else data_dir("sf0.01")
    assert_same_rows(
        quality_report(spark, input_dir), run_sql(input_dir, QUALITY_REPORT)
    )


def test_excess_symbols_fail_document_and_penalize_host(spark):
    symbol_counts = {"tidy": [0] * 18 + [10, 11], "noisy": [0] + [40] * 19}
    rows = [
        document(n, generate_text(n, 100) + "#" * n, source=host)
        for host, counts in symbol_counts.items()
        for n in counts
    ]
    assessed = assess_documents(documents(spark, rows)).filter("NOT base_failed")
    assert set(
        map(
            tuple,
            assessed.select("host", "n_symbols", "failed_rules", "kept").collect(),
        )
    ) == {
        ("tidy", 0, "", True),
        ("tidy", 10, "", True),
        ("tidy", 11, "cluttered", False),
        ("noisy", 0, "", False),
        ("noisy", 40, "cluttered", False),
    }


def test_predictions_match_labels_for_documents_passing_base_rules(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir("sf0.01"), "labels")
    }
    report = (
        quality_report(spark, data_dir("sf0.01")).filter("NOT base_failed").collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.kept == label for row in report if labels.get(row.doc_id) == label]
            )
            > 0.95
        )


def test_beta_prior_is_recovered_from_noisy_rates(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    rows = zip(rng.binomial(sizes, rng.beta(2, 8, len(sizes))), sizes)
    prior = fit_beta_prior(
        create_small_dataframe(spark, rows, "failures BIGINT, documents BIGINT")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.12)


def test_host_with_high_failure_rate_is_dropped_unless_sample_is_small(
    spark, as_if_large
):
    hosts = {f"site{n}.test": (20, n % 5) for n in range(40)}
    hosts |= {
        "hot.test": (900, 60),
        "spam.test": (60, 54),
        "tiny.test": (3, 2),
        None: (30, 29),
    }
    rows = []
    for host, (size, failures) in hosts.items():
        for i in range(size):
            url = host and f"https://{'WWW.' * (i % 2)}{host}/{i}"
            rows.append(
                document(
                    len(rows), generate_text(i, 10 if i < failures else 60), source=url
                )
            )
    assessed = assess_documents(documents(spark, rows), extract_domain(col("source")))
    expected = {host: size - failures for host, (size, failures) in hosts.items()} | {
        "spam.test": 0
    }
    assert dict(assessed.groupBy("host").agg(count_if("kept")).collect()) == expected
