"""Test that each pipeline stage's output feeds the next stage. The credential in these texts is fake."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featloom.session import materialize_as_parquet
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_tokens import definition


def test_each_stage_consumes_previous_stage_output(spark):
    clean = [document(n, generate_text(n, 300), source="abc"[n % 3]) for n in range(60)]
    doc_with_secret = document(
        60, f"{generate_text(60, 3000)} password=madeup123", source="a"
    )
    duplicates = [
        document(61, clean[0][1].upper()),
        document(62, f"{doc_with_secret[1]} more"),
    ]
    non_alphabetic = [document(63, "1 2 3"), document(64, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean, doc_with_secret, *duplicates, *non_alphabetic])
    )
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_parquet(stage(spark, docs, "unused"))
        outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, pieces = outputs

    assert sorted(row.doc_id for row in language_filtered) == list(range(63))
    assert sorted(row.doc_id for row in deduplicated) == list(range(61))
    assert sorted(row[:5] for row in redacted) == [
        *clean,
        document(60, f"{generate_text(60, 3000)} [REDACTED]", source="a"),
    ]
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(split_on_whitespace(row.text))
    assert [word_counts[source] for source in "abc"] == pytest.approx(
        [21_001 * weight / 8 for weight in (5, 2, 1)], abs=0.5
    )
    tokenizer = Tokenizer.from_str(definition())
    token_counts = Counter(
        token
        for row in mixed
        for token in [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
    )
    assert Counter(token for piece in pieces for token in piece.ids) == token_counts


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_documents(spark, odd_docs, stage):
    doc_ids = {row.doc_id for row in stage(spark, odd_docs, "unused").collect()}
    assert {1, 16, 19} <= doc_ids <= {row[0] for row in make_edge_case_documents()}


def test_empty_table(spark, empty_table):
    assert corpus_pipeline.run(spark, empty_table).collect() == []
