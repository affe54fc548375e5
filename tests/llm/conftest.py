"""Ship the library to executors so Spark tasks can import it regardless of pytest's working directory."""

import pytest

from tillwise.llm.tables import ship_library


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_library(spark)
