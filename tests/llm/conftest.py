"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
