"""Small tables of documents, built by the tests themselves."""

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from (doc_id, text) pairs, with a column no operation knows."""
    def build(*rows, lang="en"):
        return spark.createDataFrame(
            [(i, t, lang, "made-up", len(t or ""), "x") for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, count string")
    return build
