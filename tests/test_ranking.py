"""Check that ranking with large groups split across partitions matches Spark's window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, rank, row_number

from tapledger.operators import ranking
from tests.support import create_df, session_settings, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with one hot key and many ties, with AQE partition coalescing disabled."""
    rng = Random(1)
    keys = rng.choices(["hot", "a", "b"], weights=[8, 1, 1], k=3000)
    records = [(key, rng.choice([1, 1, rng.randrange(50)])) for key in keys]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, "key string, weight long", records).repartition(6)


def test_with_row_number_matches_window_row_number(rows):
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(desc("weight")))
    )
    assert collect_sorted_tuples(
        ranking.with_row_number(rows, ["key"], [desc("weight")], "number")
    ) == collect_sorted_tuples(expected_df)


def test_with_rank_matches_window_rank(rows):
    expected_df = rows.withColumn(
        "place", rank().over(Window.partitionBy("key").orderBy(desc("weight")))
    )
    assert collect_sorted_tuples(
        ranking.with_rank(rows, ["key"], "weight")
    ) == collect_sorted_tuples(expected_df)
