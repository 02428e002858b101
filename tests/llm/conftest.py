import pytest

DOCS = "doc_id long, text string, kept string, score string, row string"


@pytest.fixture()
def docs(spark):
    """Documents from (doc_id, text) rows, with extra columns whose names clash with results."""
    return lambda rows: spark.createDataFrame([(i, t, "k", "s", "r") for i, t in rows], DOCS)
