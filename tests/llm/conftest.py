"""Small document tables for the corpus operators; all texts in these tests are made up."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from (doc_id, text[, source[, lang]]) rows."""
    def build(rows):
        full = [(i, t, (r[1:2] or ["en"])[0], (r[0:1] or ["a"])[0], None if t is None else len(t))
                for i, t, *r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build
