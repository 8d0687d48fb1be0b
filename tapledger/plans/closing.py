"""Orchestration jobs: close a month from the raw feed, and run the client services on a closed month."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tapledger.errors import ValidationError, MissingInput, check_choice
from tapledger.operators.scaling import union_by_name
from tapledger.plans import (
    area_service,
    companies,
    extraction,
    feed_service,
    marts,
    matrix_service,
    retailer_service,
    tagging,
    trend_service,
    upstream,
)
from tapledger.plans.run import Job, Run
from tapledger.sources.formats import CSV, TSV
from tapledger.sources.tables import create_literal_df

log = logging.getLogger(__name__)


class ServiceStep(NamedTuple):
    dataset: str
    stage: str
    clients: tuple[str, ...]
    perform: Callable[[Run], DataFrame]


class StepResult(NamedTuple):
    step: ServiceStep
    status: str
    row_cnt: int


STAGES = ("mart", "agg", "deliver")
ALL_STAGES = "whole"
CLIENTS = ("area", "retailer", "brand", "trend", "matrix", "transaction")
PAPER_CLIENTS = ("area", "retailer")
SERVICE_STEPS = (
    ServiceStep(
        "mart_area", "mart", ("area", "retailer", "brand"), marts.build_area_mart.ensure
    ),
    ServiceStep("mart_trend", "mart", ("trend",), marts.build_trend_mart.ensure),
    ServiceStep("mart_matrix", "mart", ("matrix",), marts.build_matrix_mart.ensure),
    ServiceStep(
        "share_trend", "agg", ("trend",), trend_service.compute_trend_shares.ensure
    ),
    ServiceStep(
        "share_area", "agg", ("area",), area_service.compute_area_shares.ensure
    ),
    ServiceStep(
        "share_supplier_region",
        "agg",
        ("area",),
        area_service.compute_region_shares.ensure,
    ),
    ServiceStep(
        "retailer_ratios",
        "agg",
        ("retailer",),
        retailer_service.compute_retailer_ratios.ensure,
    ),
    ServiceStep(
        "share_brand", "agg", ("brand",), area_service.compute_brand_shares.ensure
    ),
    ServiceStep(
        "share_matrix", "agg", ("matrix",), matrix_service.compute_matrix_shares.ensure
    ),
    ServiceStep(
        "transaction_feed", "agg", ("transaction",), feed_service.deliver_transactions
    ),
    ServiceStep(
        "area_export", "deliver", ("area",), area_service.export_area_shares.ensure
    ),
    ServiceStep(
        "retailer_sheet",
        "deliver",
        ("retailer",),
        retailer_service.build_retailer_sheet.ensure,
    ),
    ServiceStep(
        "trend_combined",
        "deliver",
        ("trend",),
        trend_service.compute_combined_menus.ensure,
    ),
    ServiceStep(
        "trend_history", "deliver", ("trend",), trend_service.assemble_fiscal_year
    ),
    ServiceStep("trend_tables", "deliver", ("trend",), trend_service.publish_trend),
)

# The files that each client receives, with their formats.
CLIENT_SHEETS = {
    "area": {f"area_export/{name}": TSV for name in area_service.EXPORTED_FILES},
    "retailer": {"retailer_export/ratios": TSV, "retailer_export/companies": TSV},
    "brand": {"brand_report": CSV},
    "matrix": {"matrix_report": CSV},
}


def resolve_clients(client: str) -> Sequence[str]:
    """Validate ``client`` and return the selected client names, expanding 'all' to every client."""
    check_choice("client", client, ("all", *CLIENTS))
    return CLIENTS if client == "all" else [client]


def select_steps(
    clients: Collection[str], stages: Collection[str] = STAGES
) -> list[ServiceStep]:
    """Return the steps in ``stages`` required by any of ``clients``."""
    return [
        step
        for step in SERVICE_STEPS
        if step.stage in stages and set(clients).intersection(step.clients)
    ]


def run_steps(run: Run, steps: Sequence[ServiceStep]) -> list[StepResult]:
    """Run the stages in order, executing the steps within each stage concurrently.

    A step's status is 'done', 'failed', or 'skipped' if an earlier stage failed for one of its clients.
    """
    blocked_clients: set[str] = set()

    def run_step(step: ServiceStep) -> StepResult:
        if blocked_clients.intersection(step.clients):
            return StepResult(step, "skipped", 0)
        try:
            return StepResult(step, "done", step.perform(run).count())
        except Exception:
            log.exception("%s failed", step.dataset)
            return StepResult(step, "failed", 0)

    results: list[StepResult] = []
    for stage in STAGES:
        results += run.together(
            *(partial(run_step, step) for step in steps if step.stage == stage)
        )
        blocked_clients.update(
            *(result.step.clients for result in results if result.status == "failed")
        )
    return results


def _build_status_report(run: Run, results: Sequence[StepResult]) -> DataFrame:
    rows = [
        (step.dataset, step.stage, status, row_cnt) for step, status, row_cnt in results
    ]
    return create_literal_df(
        run.spark, rows, "dataset string, stage string, status string, row_cnt bigint"
    )


def run_steps_or_raise(run: Run, steps: Sequence[ServiceStep]) -> None:
    """Call :func:`run_steps`, then raise ``ValidationError`` if any step failed."""
    results = run_steps(run, steps)
    if failed := [
        result.step.dataset for result in results if result.status == "failed"
    ]:
        raise ValidationError(
            f"these steps failed: {', '.join(failed)}",
            _build_status_report(run, results),
        )


def run_services(run: Run, stage: str, client: str = "all") -> DataFrame:
    """Build the marts (``stage`` 'mart'), aggregate ('agg'), deliver the results ('deliver'), or do all ('whole').

    Runs for one or all clients and returns each dataset's ``status`` and stored row count. One
    client's failure does not block the others, and a rerun repeats only unfinished work.
    """
    check_choice("stage", stage, (*STAGES, ALL_STAGES))
    steps = select_steps(
        resolve_clients(client), STAGES if stage == ALL_STAGES else [stage]
    )
    return _build_status_report(run, run_steps(run, steps))


def _tag_raw_lines(run: Run) -> None:
    extraction.extract_liquor.ensure(run)
    extraction.build_base.ensure(run)
    has_unapplied_searches = upstream.get_search_watermark(run, run.feed) < run.month
    if (
        run.replace
        or has_unapplied_searches
        or not companies.build_company_master.is_finished(run)
    ):
        companies.update_address_dictionary(run, with_later=True)
    companies.build_company_master.ensure(run)
    tagging.tag_lines.ensure(run)


@Job
def close_month(run: Run) -> DataFrame:
    """Take a month from raw invoices to national and provincial shares, with the dictionary as it stands.

    Each stage reads what the one before it stored. Spellings that are not yet tagged count nowhere.
    """
    run = run.for_months(run.month)
    _tag_raw_lines(run)
    marts.build_area_mart.ensure(run)
    return run.publish(
        "headline_shares",
        lambda: area_service.derive_area_shares(run, levels=("L0", "L1")),
    )


@Job
def close_paper_month(run: Run) -> DataFrame:
    """Process a month of the paper feed from raw invoices to the area and retailer clients' files.

    The feed has its own vendors, company master and cohort, but its dictionary is carried over without
    review. Returns the cohort's ratios, with the month label (``area_ym``) used in the area files.
    """
    run = run.for_months(run.month)
    tagging.carry_dictionary_over.ensure(run)
    _tag_raw_lines(run)
    run_steps_or_raise(run, select_steps(PAPER_CLIENTS))
    set_codes = run.read("area_export/CD_ANVR", file_format=TSV)
    ratios = run.read("retailer_ratios")
    month_label = set_codes.first()[area_service.HEADINGS["ym"]]
    return ratios.select(
        "wr_dt", lit(month_label).alias("area_ym"), *ratios.drop("wr_dt").columns
    )


def delivered_files(run: Run) -> DataFrame:
    """Read back the month's completed client files and return the header and row count of each."""
    run, summaries = run.for_months(run.month), []
    for client, sheets in CLIENT_SHEETS.items():
        for sheet, file_format in sheets.items():
            if run.month in run.finished_months(sheet, file_format):
                df = run.read(sheet, file_format=file_format)
                header = [
                    name for name in df.columns if name not in ("report", "sheet")
                ]
                metadata = {
                    "client": client,
                    "sheet": sheet,
                    "header": ", ".join(header),
                }
                metadata_columns = [
                    lit(value).alias(name) for name, value in metadata.items()
                ]
                summaries.append(
                    df.select(*metadata_columns, count("*").alias("row_cnt"))
                )
    if not summaries:
        raise MissingInput(f"nothing was delivered for {run.feed} {run.month}")
    return union_by_name(*summaries)
