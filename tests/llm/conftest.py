import pytest


@pytest.fixture(scope="session")
def corpus(marketplace: str) -> str:
    """Return the path to a realistic corpus of 1,000 documents, with labels, benchmark items and pages."""
    return marketplace


@pytest.fixture(scope="session", autouse=True)
def workers_without_the_package(spark) -> None:
    """Keep the working directory off the Python workers' path, so that code must be shipped to them as on a cluster."""
    spark.sparkContext.environment["PYTHONSAFEPATH"] = "1"
