import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with the given (doc_id, text) and the table's other columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"

    def make(rows):
        return spark.createDataFrame([(i, t, "en", s[0] if s else "a", len(t or "")) for i, t, *s in rows], schema)

    return make
