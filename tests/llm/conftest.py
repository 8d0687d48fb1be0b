import pytest

from tests.support import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce the partition count, since every task that runs Python has startup overhead."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield
