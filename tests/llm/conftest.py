import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with a column that operators must not stumble over."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", None, 7) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, copy int")

    return make
