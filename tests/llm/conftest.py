import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds made-up documents from (id, text) pairs, with one column whose name could clash."""
    def build(pairs, lang="en", source="s"):
        return spark.createDataFrame([(i, t, lang, source, None, 7) for i, t in pairs], DOCS)
    return build
