"""Check that every query with a reference DuckDB SQL statement returns the same rows as that statement.

Each query runs twice: on the unmodified sample tables, and on a corrupted copy with broadcast
joins disabled to exercise the code paths for large datasets.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapledger import queries
from tapledger.operators.scaling import BROADCAST_LIMIT_SETTING
from tapledger.queries.sql_text import LIBRARY_SQL_DIR, SqlFiles
from tests.rough_tables import write_corrupted_tables
from tests.support import assert_same_rows, run_sql

STATEMENTS = SqlFiles(LIBRARY_SQL_DIR)
QUERIES = {
    name: query
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    for name, query in vars(importlib.import_module(module_info.name)).items()
    if name in STATEMENTS
}


@pytest.fixture(scope="module")
def settings_and_data(spark, data_root, tmp_path_factory):
    corrupted_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_tables(data_root / "sf0.01", corrupted_dir)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    return {
        "sample": (spark, data_root / "sf0.001"),
        "rough": (no_broadcast_session, corrupted_dir),
    }


def compare(name, session, data_dir):
    assert_same_rows(
        QUERIES[name](session, str(data_dir)).toArrow(),
        run_sql(STATEMENTS.statement(name), data_dir),
    )


@pytest.fixture(scope="module")
def comparisons(request, settings_and_data):
    """Submit the selected comparisons up front, since running small queries serially leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], *settings_and_data[case["data"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "rough"])
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
