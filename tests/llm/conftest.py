import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(id, text)`` pairs, with extra columns named like the operators' own."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id BIGINT, text STRING, line STRING, root INT")
    return make
