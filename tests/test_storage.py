"""Tests for datasets, delimited files, keyed tables and checkpoint storage."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit

from tapledger.errors import AlreadyFinished, MissingInput
from tapledger.operators.scaling import materialize
from tapledger.sources.datasets import Dataset
from tapledger.sources.files import FileSystem
from tapledger.sources.formats import CSV, TSV
from tapledger.sources.keyed_table import KeyedTable
from tapledger.sources.scratch import get_checkpoint_dir
from tapledger.sources.series import find_last_sequence_number, serial
from tapledger.sources.tables import Tables
from tests.support import (
    create_df,
    session_settings,
    read_delimited_rows,
    collect_sorted_tuples,
)

ROW_SCHEMA = "month string, value int"


@pytest.fixture
def dataset(spark, tmp_path):
    """A dataset partitioned by month, with January and February published."""
    monthly_dataset = Dataset(spark, str(tmp_path / "a dataset"), ["month"])
    monthly_dataset.publish(
        monthly_dataset.draft(
            create_df(spark, ROW_SCHEMA, [("01", 1), ("02", 2)]), [col("month")]
        )
    )
    return monthly_dataset


def test_read_scans_only_requested_partitions(dataset):
    january_df = dataset.read([("01",)])
    assert collect_sorted_tuples(january_df) == [("01", 1)]
    assert all("month=01" in path for path in january_df.inputFiles())
    with pytest.raises(MissingInput):
        dataset.read([("01",), ("03",)])


def test_publish_rejects_entire_draft_if_any_partition_exists(spark, dataset):
    draft = dataset.draft(
        create_df(spark, ROW_SCHEMA, [("02", 9), ("03", 9)]), [col("month")]
    )
    with pytest.raises(AlreadyFinished):
        dataset.publish(draft)
    assert collect_sorted_tuples(dataset.read()) == [("01", 1), ("02", 2)]


def test_partition_overwrite_does_not_affect_other_partitions_or_open_readers(dataset):
    original_df = dataset.read([("02",)])
    dataset.write(original_df.withColumn("value", lit(9)), ("02",), replace=True)
    assert collect_sorted_tuples(dataset.read()) == [("01", 1), ("02", 9)]
    assert collect_sorted_tuples(original_df) == [("02", 2)]


def test_failure_before_commit_marker_preserves_previous_version(
    spark, dataset, monkeypatch
):
    original_rename = FileSystem.rename

    def fail_on_commit_marker(fs, source, target):
        if target.endswith("_FINISHED"):
            raise OSError("stopped")
        original_rename(fs, source, target)

    new_df = create_df(spark, ROW_SCHEMA, [("02", 9)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "rename", fail_on_commit_marker)
        dataset.write(new_df, ("02",), replace=True)
    assert collect_sorted_tuples(dataset.read()) == [("01", 1), ("02", 2)]
    dataset.write(new_df, ("02",), replace=True)
    assert collect_sorted_tuples(dataset.read()) == [("01", 1), ("02", 9)]


def test_expected_partition_without_rows_is_published_empty(spark, tmp_path):
    monthly_dataset = Dataset(spark, str(tmp_path), ["month"])
    df = create_df(spark, ROW_SCHEMA, [("01", 1)])
    monthly_dataset.publish(
        monthly_dataset.draft(
            df, [col("month")], expected=[("01",), ("02",)], partition_by=["value"]
        )
    )
    assert collect_sorted_tuples(monthly_dataset.read()) == [("01", 1)]
    assert (
        monthly_dataset.read([("02",)]).dtypes,
        monthly_dataset.read([("02",)]).count(),
    ) == (df.dtypes, 0)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings that CSV writers and readers tend to alter.
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b\\',
        "\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#a",
        "007",
        "null",
        "솔\t😀",
    ]
    texts += ["\ufeffa", "a\x00b", "\x00", "x" * 50_000]
    df = create_df(
        spark, "first string, second string", [(text, text) for text in texts]
    )
    csv_dataset = Dataset(spark, str(tmp_path), file_format=CSV)
    csv_dataset.write(df)
    assert collect_sorted_tuples(csv_dataset.read()) == collect_sorted_tuples(df)


def test_tsv_writes_empty_strings_unquoted(spark, tmp_path):
    df = create_df(spark, "a string, b string, c string", [("", None, "솔")])
    Dataset(spark, str(tmp_path), file_format=TSV).write(df)
    assert "a\tb\tc\n\t\t솔\n" in [
        path.read_text(encoding="utf-8") for path in tmp_path.rglob("part-*.csv")
    ]


def test_sorted_csv_preserves_order_across_part_files(spark, tmp_path):
    csv_dataset = Dataset(spark, str(tmp_path), ["month"], CSV)
    df = spark.range(2000).withColumn("month", (col("id") % 2).cast("string"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        csv_dataset.publish(
            csv_dataset.draft(
                df,
                [col("month")],
                order_by=[desc("id")],
                columns=[col("id").alias("No")],
            )
        )
    assert len(list((tmp_path / "month=1").rglob("part-*.csv"))) > 1
    assert read_delimited_rows(tmp_path / "month=1") == [
        ["No"],
        *([str(i)] for i in range(1999, 0, -2)),
    ]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["day"], snapshot_every=2)
    updates = [
        [("a", 5, "newest"), ("b", 1, "old")],
        [("b", 2, "first")],
        [("a", 4, "late")],
        [("b", 2, "second")],
    ]
    for update in updates:
        table.upsert(create_df(spark, "key string, day int, value string", update))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5, "newest"),
        ("b", 2, "second"),
    ]
    assert not any("update=0000000001" in path for path in table.read().inputFiles())


def test_upsert_path_listings_do_not_grow_with_table_history(
    spark, tmp_path, listed_paths
):
    def measure_upsert_listings(table):
        listed_paths.clear()
        for _ in range(4):
            table.upsert(create_df(spark, "key string, value int", [("a", 1)]))
            assert table.read().count() == 1
        return len(listed_paths)

    new_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=4)
    measure_upsert_listings(new_table)
    baseline_count = measure_upsert_listings(new_table)
    for update_number in range(9, 601):
        shutil.copytree(
            tmp_path / f"update={serial(update_number - 4)}",
            tmp_path / f"update={serial(update_number)}",
        )
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=4)
    listed_paths.clear()
    assert reopened_table.exists() and len(listed_paths) < 20
    assert measure_upsert_listings(reopened_table) == baseline_count
    assert (tmp_path / f"update={serial(604)}" / "kind=snapshot").is_dir()


@pytest.mark.parametrize(
    ("last", "known"), [(0, 0), (1, 0), (7, 0), (8, 8), (1000, 0), (1000, 999)]
)
def test_finds_last_sequence_number(last, known):
    assert find_last_sequence_number(lambda number: number <= last, known) == last


def test_master_table_column_names_are_normalized(spark, tmp_path):
    master_df = create_df(
        spark, "a string, b string, c string", [("lager", "Y", "x")]
    ).toDF(" ITEM", "use_yn ", "REG_DT")
    master_df.write.parquet(str(tmp_path / "item_master.parquet"))
    assert Tables(spark, tmp_path)["item_master"].first().asDict() == {
        "item": "lager",
        "use_yn": "Y",
    }


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
