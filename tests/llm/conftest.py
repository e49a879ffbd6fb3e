"""Document tables for the tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, lang[, source]]) tuples."""
    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT)
    return build
