from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, taken long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (doc_id, text, source) rows, with extra columns whose names clash
    with result columns."""
    def build(*rows):
        return spark.createDataFrame([(i, t, s, "own", -1) for i, t, s in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows(corpus):
    """Null ids and texts, texts without words, a repeated row, a tie and one very long text."""
    long_text = " ".join(f"word{i % 5000}" for i in range(60_000))
    return corpus((1, None, "a"), (2, "", None), (3, " \t\n", "a"), (None, "some words here", "b"),
                  (4, "same row twice", "b"), (4, "same row twice", "b"), (5, "same row twice", "a"),
                  (6, long_text, "c"), (7, "ÄÖ ß 漢字 🙂", "c"))
