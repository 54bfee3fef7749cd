import pytest

from tillroll.llm.storage import Scratch


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "tests") as tmp:
        yield tmp


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with missing, blank and repeated texts, and columns whose names operators use themselves."""
    texts = [None, "", " \t\n ", "one", "One", "a b c d e", "a b c d e", "café ☕ 東京 " * 30, "x" * 5000, "word " * 40_000, "a b c d e"]
    rows = [(min(i, 9), t, (None, "web", "books", "code")[i % 4], "clash", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, size int, row string").repartition(3)
