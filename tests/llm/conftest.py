import pytest


@pytest.fixture()
def docs(spark):
    """Make documents of the given texts, with ids from 0, or of (id, text) pairs."""
    def make(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make
