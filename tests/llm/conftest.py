import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, epoch string, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from {doc_id: text} or rows; the last columns clash with names that operators add."""
    def build(rows, lang="en", source="s1"):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)
    return build
