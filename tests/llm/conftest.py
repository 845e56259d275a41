"""Corpus and tokenizer fixtures shared by the LLM operator tests."""

import pytest

from newsflow.llm.queries import read_table
from newsflow.llm.tokens import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory):
    """Return edge-case documents.

    Covers null, empty, very long and duplicate texts, null and duplicate IDs, and conflicting
    column names.
    """
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir):
    return (
        read_table(spark, sample_dir, "documents")
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer("byte_bpe_50k.json")
