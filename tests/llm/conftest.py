import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(*rows):
        full = [(row[0], row[1], *(row[2:] or (None, None)), len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, DOCUMENT)

    return build
