import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text) pairs, with columns whose names operators use themselves."""
    def make(rows):
        rows = [(i, text, "en", "src", len(text or ""), "x", 7) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, size int")
    return make
