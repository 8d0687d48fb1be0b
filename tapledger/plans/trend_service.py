"""Trend service jobs: compute monthly shares and their history, build the client's views and load its tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapledger.errors import AlreadyFinished, ValidationError
from tapledger.functions.months import (
    EARLIEST_MONTH,
    fiscal_labels,
    fiscal_year_start,
    add_months,
    expand_months,
)
from tapledger.operators import checks, trend
from tapledger.operators.scaling import union_by_name
from tapledger.plans import marts, upstream
from tapledger.plans.run import Derivation, Job, Months, Run
from tapledger.sources.client_tables import ClientStore, ClientTable, ParquetClientStore
from tapledger.sources.tables import create_literal_df

# Maps each client table to the partition column used to load it.
CLIENT_TABLES = {"web": "fiscal_year", "export": "period", "marker": "period"}


def _derive_shares(run: Run, months: list[str]) -> DataFrame:
    """Compute shares from the mart. Deltas use the previous month's stored result, falling back to its mart."""
    prior_months = set(expand_months(months, -1)).difference(months)
    stored_months = run.current_months("share_trend", prior_months)
    mart, definitions = run.together(
        lambda: marts.trend_lines(run, {*months, *(prior_months - stored_months)}),
        lambda: upstream.build_share_book(run, upstream.menus(run, "trend")),
    )
    totals = trend.aggregate_trend_totals(mart, definitions)
    if stored_months:
        totals = totals.unionByName(
            run.read("share_trend", stored_months).select(*totals.columns)
        )
    return trend.trend_shares(totals).filter(col("wr_dt").isin(months))


def _get_shares(run: Run, months: Months = None) -> DataFrame:
    return run.read_or("share_trend", partial(_derive_shares, run), months)


def _derive_export(run: Run, months: Months = None) -> DataFrame:
    return trend.trend_export(_get_shares(run, months), run.settings)


def _get_export(run: Run, months: Months = None) -> DataFrame:
    return run.read_or("trend_export", partial(_derive_export, run), months)


def _list_months_with_shares(run: Run, first: str, last: str) -> list[str]:
    stored_months = (
        month for month in run.finished_months("share_trend") if first <= month <= last
    )
    return sorted(
        {
            *stored_months,
            *upstream.list_available_months(run, "tagged_lines", first, last),
        }
    )


def _list_prior_fiscal_months(run: Run) -> list[str]:
    return _list_months_with_shares(
        run, fiscal_year_start(run.month), add_months(run.month, -1)
    )


def _get_prior_year_areas(
    run: Run, name: str, derive: Derivation, keys: list[str]
) -> list[DataFrame]:
    """Return the menus and areas seen before the run's fiscal year, or an empty list if there are no earlier months.

    A snapshot is stored under each fiscal year's last month, built incrementally from the previous snapshot.
    """
    year_end = add_months(fiscal_year_start(run.month), -1)
    snapshots = run.current_months(
        name, (month for month in run.finished_months(name) if month <= year_end)
    )
    known = [run.read(name, [max(snapshots)])] if snapshots else []
    months = _list_months_with_shares(
        run, add_months(max(snapshots), 1) if snapshots else EARLIEST_MONTH, year_end
    )
    if not months:
        return known
    year_end_run = run.keeping().for_months(year_end)
    return [
        year_end_run.publish(
            name,
            lambda: trend.get_first_seen_areas(
                union_by_name(*known, derive(months)), keys
            ),
        )
    ]


def _derive_web_view(run: Run) -> DataFrame:
    exported, prior_areas = run.together(
        lambda: _get_export(run, [*_list_prior_fiscal_months(run), run.month]),
        lambda: _get_prior_year_areas(
            run, "trend_web_areas", partial(_get_export, run), trend.DISPLAY_AREA_KEY
        ),
    )
    return trend.web_view(union_by_name(exported, *prior_areas), run.month)


@Job
def compute_trend_shares(run: Run) -> DataFrame:
    """Store each month's trend shares with their month-on-month deltas."""
    return run.publish("share_trend", partial(_derive_shares, run, run.months))


@Job
def compute_combined_menus(run: Run) -> DataFrame:
    """Store the trend menus that aggregate other menus."""

    def aggregate_members(months: list[str]) -> DataFrame:
        members = upstream.menus(run, "trend").join(
            trend.get_combined_menu_members(run.tables["menus"]), "mn_id", "semi"
        )
        return trend.aggregate_trend_totals(
            marts.trend_lines(run, months), upstream.build_share_book(run, members)
        )

    return run.publish(
        "trend_combined",
        lambda: trend.combined_menus(
            run.read_or("share_trend", aggregate_members), run.tables["menus"]
        ),
    )


def _store_history(run: Run, months: list[str]) -> None:
    run.for_months(months).publish(
        "trend_history",
        lambda: _get_shares(run, months).withColumn("product_group", col("mn_type_cd")),
        partition_by=["product_group"],
    )


def assemble_fiscal_year(run: Run) -> DataFrame:
    """Update the stored trend history through the previous month, and return the fiscal year to date.

    The history is partitioned by month and product group. A month is rewritten only if it was corrected.
    """
    last = add_months(run.month, -1)
    stored_months = [
        month for month in run.finished_months("trend_history") if month <= last
    ]
    ytd_months = _list_prior_fiscal_months(run)
    new_months = _list_months_with_shares(
        run, add_months(stored_months[-1], 1) if stored_months else EARLIEST_MONTH, last
    )
    pending = sorted(
        {*stored_months, *ytd_months, *new_months}
        - run.current_months("trend_history", stored_months)
    )
    if pending:
        _store_history(run, pending)
    read_history = partial(run.read_or, "trend_history", partial(_get_shares, run))
    history_dfs = _get_prior_year_areas(
        run, "trend_history_areas", read_history, [*trend.MENU_AREA_KEY, "mn_type_cd"]
    )
    if ytd_months:
        history_dfs.append(read_history(ytd_months).drop("product_group"))
    return trend.fiscal_year_to_date(
        union_by_name(_get_shares(run), *history_dfs), run.month
    )


@Job
def export_trend(run: Run) -> DataFrame:
    """Store the trend client's flat view, partitioned by fiscal period."""
    return run.publish(
        "trend_export", partial(_derive_export, run), partition_by=["period"]
    ).drop("wr_dt")


@Job
def build_web_view(run: Run) -> DataFrame:
    """Store the month's web view of the trend shares."""
    return run.publish("trend_web_view", partial(_derive_web_view, run))


def get_default_store(run: Run) -> ParquetClientStore:
    """Return the Parquet store in the warehouse that holds the client's tables when no database is configured."""
    return ParquetClientStore(run.spark, f"{run.warehouse}/clients/trend/{run.feed}")


class _LoadResult(NamedTuple):
    target: str
    period: str
    source_cnt: int
    target_cnt: int


def _get_latest_published_month(marker: ClientTable, month: str) -> str:
    """Return the latest published month in the fiscal year of ``month``, or ``month`` itself if none is later."""
    months_desc = (
        add_months(fiscal_year_start(month), offset) for offset in reversed(range(12))
    )
    return next(
        m for m in months_desc if m == month or marker.has(fiscal_labels(m).period)
    )


def _partition_matches(table: ClientTable, partition: str, rows: DataFrame) -> bool:
    return table.has(partition) and checks.compute_fingerprint(
        rows
    ) == checks.compute_fingerprint(table.read(partition).to(rows.schema))


def publish_trend(run: Run, store: ClientStore | None = None) -> DataFrame:
    """Load the month into the trend client's tables, and return the source and target row counts.

    Overwrites the fiscal year in 'web' and appends the period to 'export' if it is not already loaded.
    The client's site shows a period once it is in 'marker', so that table is written last, and only
    if the row counts match. Republishing the latest month with unchanged data loads nothing.

    If the month's data has changed, or a later month of its fiscal year is already published, the run
    must be in replace mode. In that case 'web' still extends through the year's latest published month.
    """
    store = store or get_default_store(run)
    web, export, marker = (
        store.table(name, column) for name, column in CLIENT_TABLES.items()
    )
    year, period = fiscal_labels(run.month)
    latest_month = _get_latest_published_month(marker, run.month)
    exported = export_trend.ensure(run.keeping())
    is_loaded = not run.replace and export.has(period)
    if latest_month > run.month and not run.replace:
        raise AlreadyFinished(
            f"the client's site already shows {latest_month}; replace {run.month} to correct it"
        )
    if is_loaded and not _partition_matches(export, period, exported):
        raise AlreadyFinished(
            f"the client has other figures for {period}; replace the month to correct them"
        )

    def load(
        target: str,
        table: ClientTable,
        partition: str,
        rows: DataFrame,
        should_load: bool = True,
    ) -> _LoadResult:
        def load_and_count() -> int:
            if should_load:
                table.load(rows, partition)
            return table.read(partition).count()

        return _LoadResult(target, partition, *run.together(rows.count, load_and_count))

    def build_report(results: list[_LoadResult]) -> DataFrame:
        return create_literal_df(
            run.spark,
            results,
            "target string, period string, source_cnt bigint, target_cnt bigint",
        )

    def load_web_view() -> _LoadResult:
        view = build_web_view.ensure(run.keeping().for_months(latest_month))
        return load(
            "web",
            web,
            year,
            view,
            not (is_loaded and _partition_matches(web, year, view)),
        )

    results = run.together(
        load_web_view, lambda: load("export", export, period, exported, not is_loaded)
    )
    if any(result.source_cnt != result.target_cnt for result in results):
        raise ValidationError(
            f"the client's tables do not hold the rows of {period}",
            build_report(results),
        )
    marker_df = create_literal_df(run.spark, [(period,)], "period string")
    return build_report(
        [*results, load("marker", marker, period, marker_df, not marker.has(period))]
    )


def list_published_months(run: Run, store: ClientStore) -> list[str]:
    """List the months published to the client's site, in order, from the run's month onward."""
    marker = store.table("marker", CLIENT_TABLES["marker"])
    exported_months = (
        month for month in run.finished_months("trend_export") if month >= run.month
    )
    return [
        month for month in exported_months if marker.has(fiscal_labels(month).period)
    ]


def get_last_month_per_fiscal_year(months: Iterable[str]) -> list[str]:
    """Return the latest of ``months`` in each fiscal year. The client's 'web' table holds the views for such months."""
    return list({fiscal_labels(month).year: month for month in sorted(months)}.values())


def restate_trend(run: Run, store: ClientStore) -> None:
    """Propagate a correction of the run's month to the trend service's downstream outputs and client tables.

    This affects the month's shares, the next month's deltas, the history and every later web view.
    Only months already published to the client's site are reloaded.
    """
    run, affected_months = run.keeping(), {run.month, add_months(run.month, 1)}
    jobs = {
        "share_trend": compute_trend_shares,
        "trend_combined": compute_combined_menus,
        "trend_export": export_trend,
    }
    for name, job in jobs.items():
        for month in sorted(affected_months.intersection(run.finished_months(name))):
            job.ensure(run.for_months(month))
    if history_months := sorted(
        affected_months.intersection(run.finished_months("trend_history"))
    ):
        _store_history(run, history_months)
    for month in run.finished_months("trend_web_view"):
        if month >= run.month:
            build_web_view.ensure(run.for_months(month))
    published_months = list_published_months(run, store)
    for month in sorted(
        {
            *affected_months.intersection(published_months),
            *get_last_month_per_fiscal_year(published_months),
        }
    ):
        publish_trend(run.for_months(month).replacing(), store)
