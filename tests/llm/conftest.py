import pytest

from cinecrate.sources.readers import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture
def documents(spark, small):
    return read_table(spark, small, "documents")


@pytest.fixture
def make_docs(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows.

    It has further columns whose names the operators use themselves.
    """
    def make(rows):
        rows = [(*r, None)[:3] if len(r) < 3 else r for r in rows]
        return spark.createDataFrame(
            [(i, t, "en", s, 7, 1.5, "x", 3) for i, t, s in rows],
            "doc_id long, text string, lang string, source string, size int, weight double, component string, n int")
    return make
