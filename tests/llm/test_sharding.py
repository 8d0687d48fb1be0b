"""Test that shards are range-partitioned, balanced by byte size and have contiguous slots, even with duplicates."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, struct

from tapledger.errors import BadArgument
from tapledger.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def size(row):
    return len((row.text or "").encode()) + 1


def assert_balanced(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    target_bytes = sum(map(size, rows)) / num_shards
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(sum(map(size, rows_by_shard[shard])) - target_bytes) <= max(
            0.01 * target_bytes, *map(size, rows)
        )


@pytest.fixture(scope="module")
def skewed(spark):
    """Create a skewed DataFrame where a third of the rows share one text and another third are exact duplicates."""
    rng = Random(1)
    varied_rows = [(doc_id, f"{doc_id}é" * rng.randrange(12)) for doc_id in range(2000)]
    return documents(
        spark,
        varied_rows
        + [(2000 + index, "copy" * 9) for index in range(2000)]
        + [(7, "same" * 9)] * 2000,
    )


def test_splits_hot_keys_and_is_independent_of_input_partitioning(skewed):
    rows = sharding.assign_shards(skewed, 8).collect()
    assert len(rows) == 6000
    assert_balanced(rows, 8)
    assert all(
        len({row.shard for row in rows if row.text == text * 9}) >= 3
        for text in ("copy", "same")
    )
    assert Counter(
        sharding.assign_shards(skewed.repartition(5), 8).collect()
    ) == Counter(rows)


def test_splits_oversized_ranges_when_sample_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 2)
    key = struct(lit("").alias("major"), col("id").alias("minor"))
    keys_df = spark.range(2000).withColumns(
        {"key": key, "rows": lit(1), "size": col("id") + 1}
    )
    ranges = sharding.find_ranges(keys_df, 30)
    assert sum(key_range.rows for key_range in ranges) == 2000
    assert max(key_range.size for key_range in ranges) <= 2000 * 2001 / 2 / 30


def test_written_shards_are_sorted_by_key_across_files(spark, tmp_path):
    docs = documents(
        spark,
        [(doc_id, "x" * 20, None, f"{doc_id * 7 % 300:03d}") for doc_id in range(300)],
    )
    assert_balanced(
        sharding.write_shards(
            docs, str(tmp_path / "shards"), 4, col("source")
        ).collect(),
        4,
    )
    written_rows = [
        row
        for path in sorted(tmp_path.rglob("part-*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["source"] for row in written_rows] == [
        f"{index:03d}" for index in range(300)
    ]
    assert [row["slot"] for row in written_rows] == list(range(75)) * 4


def test_assigns_shard_to_every_edge_case_row(spark):
    rows = sharding.assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 3, col("lang")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_balanced(rows, 3)
    assert_extra_columns_preserved(rows[0], "shard", "slot")


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            sharding.write_shards(documents(spark, []), str(tmp_path / "shards"), 8)
        )
        == []
    )
    with pytest.raises(BadArgument):
        sharding.assign_shards(documents(spark, []), 0)
