"""SparkSession configuration for the monthly jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A pipeline generates far more classes than the default codegen cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Plan descriptions are regenerated on every AQE update and go unused with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # The jobs add no session-scoped classes, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tapledger").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
