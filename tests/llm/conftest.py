"""Fixtures for building small test corpora and reading the sample corpus."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.odd_corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame(
        "doc_id long, text string", enumerate(texts)
    ).repartition(3)


@pytest.fixture(scope="session")
def labels(frame):
    return lambda values, dtype="int": frame(
        f"doc_id long, label {dtype}", enumerate(values)
    )


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return ``EDGE_CASE_ROWS`` with extra columns that collide with operator-generated names."""
    extra_cols = [f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        frame("doc_id long, text string", EDGE_CASE_ROWS)
        .selectExpr("*", *extra_cols)
        .repartition(3)
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a reader that loads a sample table column as a dict keyed by the first column."""

    def read_column(table: str, column: str) -> dict:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet")
        return dict(zip(rows[0].to_pylist(), rows[column].to_pylist()))

    return read_column
