"""Query plan tests for scalability properties that results on small datasets cannot verify."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from tapledger.operators import addresses, cells, extraction, transactions
from tapledger.operators.scaling import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    prepare_lookup,
    materialize,
    materialize_with_cleanup,
)
from tapledger.plans import area_service, upstream
from tapledger.plans.run import Run
from tests.rows import make_product
from tests.support import create_df, session_settings

FORCE_SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Lower Spark's thresholds so that a few hundred thousand rows behave like a large table.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "10000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 20_000)
    return spark.range(300_000, numPartitions=16).select(
        xxhash64("id").alias("id"), key.alias("key")
    )


def test_lookup_is_broadcast_when_measured_size_is_small(spark, plan_of):
    df = create_skewed_df(spark)
    with session_settings(spark, LARGE_SCALE_CONF):
        lookup_df = prepare_lookup(
            materialize(df).filter("key < 5").select("key").distinct()
        )
        assert "BroadcastHashJoin" in plan_of(df.join(lookup_df, "key"))


def test_large_lookup_uses_skew_join_instead_of_broadcast(spark, plan_of):
    df = create_skewed_df(spark)
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = (
            df.join(prepare_lookup(df.groupBy("key").count()), "key")
            .groupBy("key", "count")
            .agg(F.max("id"))
        )
        assert len(joined_df.collect()) == 20_000
    plan = plan_of(joined_df)
    assert "skew=true" in plan and "Broadcast" not in plan


def test_large_lookup_does_not_modify_session_config(spark):
    with session_settings(spark, {**LARGE_SCALE_CONF, FORCE_SKEW_JOIN: "false"}):
        conf_before = spark.conf.getAll
        prepare_lookup(create_skewed_df(spark))
        assert spark.conf.getAll == conf_before


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize(
    ("count", "value"),
    [(400_000, "id"), (3000, "repeat('a long and repetitive text ', 100) || id")],
    ids=["many rows that compress well", "one column of many that holds all the bytes"],
)
def test_small_files_are_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, plan_of, count, value
):
    limit_bytes = 4_000_000
    padding_cols = (lit(0).alias(f"other{i}") for i in range(13))
    df = materialize(
        spark.range(count).select(expr(value).alias("value"), *padding_cols)
    ).select("value")
    assert sum(path.stat().st_size for path in get_input_paths(df)) < limit_bytes / 4
    with session_settings(
        spark, {**LARGE_SCALE_CONF, BROADCAST_LIMIT_SETTING: str(limit_bytes)}
    ):
        assert not fits_broadcast(df)
        assert "Broadcast" not in plan_of(df.join(prepare_lookup(df), "value"))


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    intermediate_paths = []

    def build_result():
        intermediate_df = materialize(spark.range(5))
        intermediate_paths.extend(get_input_paths(intermediate_df))
        return intermediate_df.filter("id > 1")

    assert materialize_with_cleanup(spark, build_result).count() == 3
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)


def test_transaction_feed_shuffles_lines_once_regardless_of_buyer_count(spark, plan_of):
    constants = {"wr_dt": "202201", "item": "lager", "iss_dt": "", "item_no": ""}
    constants |= dict.fromkeys(["item_qt", "item_up", "sup_amt", "tax_amt"], 1.0)
    lines_df = (
        create_skewed_df(spark)
        .toDF("iss_id", "byr_rgno")
        .withColumns({name: lit(value) for name, value in constants.items()})
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        items_df = create_df(spark, "item_master", [make_product(dist_nm="Quorrin")])
        feed_df = transactions.transaction_feed(
            materialize(lines_df), items_df, "Quorrin"
        )
        plan = plan_of(feed_df)
        assert feed_df.agg(F.count("*"), F.max("seq")).first() == (300_000, 100_010)
    # Lines for the largest buyers were already shuffled once, when they were sorted and materialized.
    assert (
        len(re.findall(r"\) Exchange\nInput .*iss_id", plan)) == 1
        and "SortMergeJoin" not in plan
    )


def test_skewed_area_partition_is_split(spark, plan_of):
    definitions = cells.ShareDefinitions.of(
        create_df(
            spark,
            "group_cd string, role_cd string, item string",
            [("B", "deno", "lager")],
        )
    )
    facts_df = create_skewed_df(spark).withColumns(
        {"wr_dt": lit("202201"), "group_cd": lit("B"), "item": lit("lager")}
    )
    with session_settings(spark, {**LARGE_SCALE_CONF, FORCE_SKEW_JOIN: "false"}):
        cells_df = cells.build_basket_cells(
            materialize(facts_df), definitions, "id", {}, ["key"]
        )
        assert max(row.com for row in cells_df.collect()) > 100_000
    assert re.search(r"Arguments: .*skewed", plan_of(cells_df))


def test_latest_row_per_key_is_selected_before_shuffle(sample, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(addresses.address_dictionary(sample["address_searches"])),
    )


def test_conforming_suppliers_pushes_down_filters_and_prunes_columns(
    sample, tmp_path, plan_of
):
    plan = plan_of(
        extraction.conforming_suppliers(
            upstream.read_raw_lines(Run(sample, str(tmp_path), "202301"))
        )
    )
    assert "EqualTo(feed,dti)" in plan and "EqualTo(wr_dt,202301)" in plan
    assert "_addr" not in plan and "iss_id" not in plan


def test_parsing_avoids_shuffle_and_cleans_each_name_once(sample, plan_of):
    plan = plan_of(
        extraction.base_lines(extraction.on_premise_lines(sample["invoice_lines"]))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("면세") == 1


def test_area_shares_scan_lines_twice_regardless_of_menu_and_level_count(
    sample, tmp_path, plan_of
):
    plan = plan_of(
        area_service.derive_area_shares(Run(sample, str(tmp_path), "202209"))
    )
    # The first scan, which finds the plants' direct customers, has already been materialized and sized.
    assert plan.count("tagged_lines.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
