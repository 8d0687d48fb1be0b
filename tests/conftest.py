import os
from pathlib import Path

import pytest

import tapledger
from tapledger.session import get_session
from tapledger.sources.files import FileSystem
from tapledger.sources.tables import Tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(tapledger.__file__).parents[1]),
        # The tests run thousands of tiny stages, so fast JIT compilation matters more than optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root):
    """Return the sample tables at the smallest scale factor."""
    return Tables(spark, data_root / "sf0.001")


@pytest.fixture
def listed_paths(monkeypatch):
    """Record every path returned by ``FileSystem.glob`` during a test."""
    recorded_paths = []
    original_glob = FileSystem.glob

    def glob_spy(filesystem, pattern):
        paths = original_glob(filesystem, pattern)
        recorded_paths.extend(paths)
        return paths

    monkeypatch.setattr(FileSystem, "glob", glob_spy)
    return recorded_paths
