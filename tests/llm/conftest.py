import pytest

from tests.llm.corpora import documents


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
