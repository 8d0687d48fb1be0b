"""Test corpus queries against reference SQL and check query plans, using sample tables plus edge-case rows."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapledger.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, collect_sorted_tuples

TABLES = ("documents", "benchmark", "pages")


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        id_col, text_col = table.column_names[0], "html" if name == "pages" else "text"
        edge_cases = pa.Table.from_pylist(
            [{id_col: id_, text_col: text} for id_, text in EDGE_CASE_ROWS[:-1]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases, table[:3]]),
            tmp_dir / f"{name}.parquet",
        )
    return str(tmp_dir)


@pytest.mark.parametrize(
    "name",
    ["document_quality", "benchmark_overlap", "near_copy_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_written_shards_contain_every_document(spark, data_dir):
    encoded_texts = [
        (row.doc_id, (row.text or "").encode())
        for row in queries.table(spark, data_dir, "documents").collect()
    ]
    actual = collect_sorted_tuples(
        queries.document_shards(spark, data_dir), "doc_id", "size", "text_crc32"
    )
    assert Counter(actual) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_texts
    )


def test_quality_plan_is_single_pass_over_two_columns(spark, data_dir, capsys):
    queries.document_quality(spark, data_dir).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "struct<doc_id:bigint,text:string>" in plan
        and plan.count("cookie\\ policy") == 1
    )
    assert not re.search("Exchange|Python|Arrow", plan)
