"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.corpus import (
    write_documents_table,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case documents with extra columns that conflict with internal column names."""
    return with_conflicting_columns(documents(spark, make_edge_case_documents()))


@pytest.fixture(scope="session")
def odd_table(spark, tmp_path_factory):
    return write_documents_table(
        spark, tmp_path_factory.mktemp("odd"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_table(spark, tmp_path_factory):
    return write_documents_table(spark, tmp_path_factory.mktemp("empty"), [])
