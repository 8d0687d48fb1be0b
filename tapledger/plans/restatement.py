"""Restate a delivered month by replacing its lines with corrected ones and rebuilding downstream outputs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapledger.errors import AlreadyFinished, MissingInput
from tapledger.functions.months import fiscal_labels, add_months
from tapledger.operators import checks
from tapledger.operators.scaling import union_by_name
from tapledger.plans import area_service, closing, trend_service
from tapledger.plans.run import Run
from tapledger.sources.client_tables import ClientStore
from tapledger.sources.files import FileSystem
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import create_literal_df

_REPORT_GROUP_COLUMNS = ["dataset", "wr_dt", "addr1"]


def _filter_to_run_month(run: Run, lines: DataFrame | str) -> DataFrame:
    if isinstance(lines, str):
        if not FileSystem(run.spark, lines).exists(lines):
            raise MissingInput(f"there are no corrected lines at {lines}")
        lines = run.spark.read.parquet(lines)
    schema = StructType.fromDDL(SCHEMAS["tagged_lines"])
    if missing_columns := [name for name in schema.names if name not in lines.columns]:
        raise MissingInput(
            f"the corrected lines lack the columns {', '.join(missing_columns)}"
        )
    if "feed" in lines.columns:
        lines = lines.filter(col("feed") == run.feed)
    return lines.to(schema).filter(col("wr_dt") == run.month)


def _get_completed_steps(run: Run) -> list[closing.ServiceStep]:
    """Return the service steps already completed for the month, so a restatement creates no new deliverables."""

    def is_completed(step: closing.ServiceStep) -> bool:
        if step.dataset == "area_export":
            return area_service.export_area_shares.is_finished(run)
        return run.month in run.finished_months(step.dataset)

    return list(filter(is_completed, closing.SERVICE_STEPS))


def _iter_delivered_results(
    run: Run, store: ClientStore
) -> Iterator[tuple[str, str, DataFrame]]:
    """Yield ``(name, month, df)`` for each main client output compared before and after a restatement."""
    affected_months = {run.month, add_months(run.month, 1)}
    published_months = trend_service.list_published_months(run, store)
    for name in ("share_area", "retailer_sheet"):
        for month in affected_months.intersection(run.finished_months(name)):
            yield name, month, run.read(name, [month])
    export_table, web_table = (
        store.table(name, trend_service.CLIENT_TABLES[name])
        for name in ("export", "web")
    )
    for month in affected_months.intersection(published_months):
        yield "trend_export", month, export_table.read(fiscal_labels(month).period)
    for month in trend_service.get_last_month_per_fiscal_year(published_months):
        yield "trend_web_view", month, web_table.read(fiscal_labels(month).year)


def _union_delivered_rows(run: Run, store: ClientStore) -> DataFrame:
    empty_df = create_literal_df(
        run.spark, [], "dataset string, wr_dt string, addr1 string, digest binary"
    )
    hashed_dfs = (
        df.select(lit(name), lit(month), "addr1", checks.hash_row(df)).toDF(
            *empty_df.columns
        )
        for name, month, df in _iter_delivered_results(run, store)
    )
    return union_by_name(empty_df, *hashed_dfs)


def restate_month(
    run: Run, lines: DataFrame | str, store: ClientStore | None = None
) -> DataFrame:
    """Restate a month with corrected tagged lines and report the changes to client outputs.

    ``lines`` is a DataFrame or Parquet path containing all of the month's lines; other months are
    ignored. A month with existing results is rejected unless ``run.replace`` is set. Its existing marts,
    results and files are rebuilt, along with later trend metrics. Other outputs are left unchanged.

    The report counts current, removed and added rows by dataset, month and province. The original rows
    are snapshotted first, so rerunning after an interruption produces the same report.
    """
    store, corrected_df = store or trend_service.get_default_store(
        run
    ), _filter_to_run_month(run, lines)
    steps = _get_completed_steps(run)
    fingerprint = checks.compute_fingerprint(corrected_df)
    run.require_months("corrected lines", run.months if fingerprint.rows else [])
    is_finished = steps or any(
        run.month in run.finished_months(name)
        for name in ("tagged_lines", "trend_export")
    )
    if is_finished and not run.replace:
        raise AlreadyFinished(
            f"{run.feed} {run.month} is finished; replace it to restate it"
        )

    # From here on, lineage stamps determine what is rebuilt. A new Run also drops data cached from the old lines.
    run = replace(run, replace=False)
    before_df = run.publish(
        "rows_before_restatement",
        lambda: _union_delivered_rows(run, store),
        outside_input=str(fingerprint),
    )
    run.publish("tagged_lines", lambda: corrected_df, outside_input=str(fingerprint))
    # Trend deliveries span multiple months, so the trend service refreshes them itself.
    closing.run_steps_or_raise(
        run,
        [
            step
            for step in steps
            if step not in closing.select_steps(["trend"], ["deliver"])
        ],
    )
    trend_service.restate_trend(run, store)
    changes_df = checks.count_changes_by_group(
        before_df, _union_delivered_rows(run, store), _REPORT_GROUP_COLUMNS
    )
    return run.publish("restatement_changes", lambda: changes_df)
