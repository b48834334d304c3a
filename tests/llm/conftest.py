from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of the given texts; ids count from 0."""
    def make(*texts, source="a"):
        rows = [(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture(scope="session")
def by_id():
    def collect(df, key="doc_id"):
        return {row[key]: row for row in df.collect()}

    return collect
