"""Command-line interface: ``tapledger <command> --input DIR --warehouse DIR --month yyyyMM``.

The exit code is 0 if the job published its output, 1 if it aborted or a step failed, and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

import tapledger
from tapledger.codes import ELECTRONIC, FEEDS
from tapledger.errors import BadArgument, ValidationError, JobError
from tapledger.functions.months import check_month, add_months
from tapledger.operators import checks
from tapledger.plans import (
    area_service,
    catalogues,
    closing,
    companies,
    delivery,
    extraction,
    feed_service,
    marts,
    matrix_service,
    monitoring,
    restatement,
    retailer_service,
    tag_review,
    tagging,
    trend_service,
    verification,
)
from tapledger.plans.run import Run
from tapledger.session import get_session
from tapledger.settings import DEFAULT_SETTINGS, Settings
from tapledger.sources.jdbc import Database
from tapledger.sources.tables import Tables
from tapledger.streaming import jobs as streams
from tapledger.streaming.inbox import FileStreamSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOption:
    """A job-specific CLI option. ``details`` holds ``argparse`` kwargs; the job receives the value as ``keyword``."""

    flag: str
    keyword: str
    details: Mapping[str, Any]


@dataclass(frozen=True)
class Command:
    """A monthly batch job. If ``reports_steps`` is set, the job returns a ``status`` per step instead of raising."""

    job: Callable[..., DataFrame]
    options: Sequence[JobOption] = ()
    reports_steps: bool = False


_INTAKE = JobOption(
    "--intake", "intake", {"help": "take the lines from this output of stream-invoices"}
)
_SUPPLIER = JobOption(
    "--supplier", "supplier", {"required": True, "help": "the supplier's business id"}
)
_SHEET = JobOption(
    "--sheet",
    "sheet_path",
    {"help": "the returned tag sheet, a CSV file with a header"},
)
_REQUIRED_SHEET = JobOption(
    "--sheet", "sheet_path", {**_SHEET.details, "required": True}
)
_DELIMITER = JobOption(
    "--delimiter",
    "delimiter",
    {"default": "\t", "help": "the field separator; a tab by default"},
)
_STAGE = JobOption(
    "--stage",
    "stage",
    {"required": True, "choices": (*closing.STAGES, closing.ALL_STAGES)},
)
_SERVICE_CLIENT = JobOption(
    "--client", "client", {"default": "all", "choices": ("all", *closing.CLIENTS)}
)
_CATALOGUE_CLIENT = JobOption(
    "--client", "client", {"default": "all", "choices": ("all", *catalogues.CLIENTS)}
)
_DATABASE = JobOption(
    "--database",
    "store",
    {"help": "a JSON file with the client database's url and properties"},
)
_LINES = JobOption(
    "--lines",
    "lines",
    {"required": True, "help": "the month's corrected tagged lines, in Parquet"},
)
_OLD_INPUT = JobOption(
    "--old-input",
    "old_input",
    {"required": True, "help": "a folder with the masters as they were"},
)
_COMPARISON_OPTIONS = [
    JobOption(
        "--name",
        "name",
        {"required": True, "help": "the name under which the differences are stored"},
    ),
    JobOption(
        "--old", "old_path", {"required": True, "help": "the old version, in Parquet"}
    ),
    JobOption(
        "--new", "new_path", {"required": True, "help": "the new version, in Parquet"}
    ),
    JobOption(
        "--key", "keys", {"required": True, "nargs": "+", "help": "the key columns"}
    ),
]

# Listed in the order of the monthly workflow.
COMMANDS = {
    "land": Command(extraction.land_months, [_INTAKE]),
    "review-exclusions": Command(extraction.review_exclusions),
    "update-exclusions": Command(extraction.update_exclusions),
    "extract": Command(extraction.extract_liquor),
    "collection-trend": Command(monitoring.report_collection_trend),
    "new-suppliers": Command(monitoring.report_new_suppliers),
    "missing-suppliers": Command(monitoring.report_lost_trade),
    "follow-buyers": Command(monitoring.follow_buyers, [_SUPPLIER]),
    "follow-items": Command(monitoring.follow_items, [_SUPPLIER]),
    "supply-chain": Command(monitoring.trace_supply_chain),
    "base": Command(extraction.build_base),
    "queue-addresses": Command(companies.queue_addresses),
    "search-addresses": Command(companies.search_addresses),
    "update-addresses": Command(companies.update_address_dictionary),
    "match-addresses": Command(companies.match_open_addresses),
    "company-master": Command(companies.build_company_master),
    "tag-candidates": Command(tag_review.prepare_candidates),
    "propose-tags": Command(tag_review.propose_tags),
    "review-sheet": Command(tag_review.prepare_review_sheet),
    "review-priorities": Command(tag_review.prioritise_review),
    "review-aids": Command(tag_review.prepare_review_aids),
    "accept-sheet": Command(tagging.accept_tag_sheet, [_REQUIRED_SHEET]),
    "merge-dictionary": Command(tagging.merge_dictionary),
    "correct-dictionary": Command(tagging.correct_dictionary, [_REQUIRED_SHEET]),
    "carry-dictionary": Command(tagging.carry_dictionary_over),
    "tag-lines": Command(tagging.tag_lines),
    "save-tags": Command(tagging.save_tags, [_SHEET], reports_steps=True),
    "correct-tags": Command(tagging.correct_tags, [_REQUIRED_SHEET]),
    "verify-menus": Command(verification.verify_menus),
    "changed-menus": Command(verification.report_changed_menus, [_OLD_INPUT]),
    "area-mart": Command(marts.build_area_mart),
    "trend-mart": Command(marts.build_trend_mart),
    "matrix-mart": Command(marts.build_matrix_mart),
    "area-shares": Command(area_service.compute_area_shares),
    "region-shares": Command(area_service.compute_region_shares),
    "brand-shares": Command(area_service.compute_brand_shares),
    "export-area": Command(area_service.export_area_shares, [_DELIMITER]),
    "cohort": Command(retailer_service.select_cohort),
    "retailer-ratios": Command(retailer_service.compute_retailer_ratios),
    "retailer-sheet": Command(retailer_service.build_retailer_sheet),
    "trend-shares": Command(trend_service.compute_trend_shares),
    "combined-menus": Command(trend_service.compute_combined_menus),
    "trend-history": Command(trend_service.assemble_fiscal_year),
    "export-trend": Command(trend_service.export_trend),
    "web-view": Command(trend_service.build_web_view),
    "publish-trend": Command(trend_service.publish_trend, [_DATABASE]),
    "matrix-shares": Command(matrix_service.compute_matrix_shares),
    "audit-matrix": Command(matrix_service.audit_matrix),
    "transactions": Command(feed_service.deliver_transactions, [_DATABASE]),
    "services": Command(
        closing.run_services, [_STAGE, _SERVICE_CLIENT], reports_steps=True
    ),
    "deliver": Command(delivery.deliver_month, [_SERVICE_CLIENT], reports_steps=True),
    "receipt": Command(delivery.delivery_receipt, [_SERVICE_CLIENT]),
    "deliveries": Command(closing.delivered_files),
    "restate": Command(restatement.restate_month, [_LINES, _DATABASE]),
    "close-month": Command(closing.close_month),
    "close-paper-month": Command(closing.close_paper_month),
    "month-on-month": Command(verification.verify_month_on_month),
    "year-on-year": Command(verification.verify_year_on_year),
    "retention": Command(verification.verify_retention),
    "maker-shares": Command(verification.verify_maker_shares),
    "price-bands": Command(verification.report_price_bands),
    "reach": Command(verification.estimate_reach),
    "compare": Command(verification.compare_files, _COMPARISON_OPTIONS),
    "company-summary": Command(companies.summarise_company_master),
    "dictionary-summary": Command(tagging.summarise_dictionary),
    "workload-summary": Command(tagging.summarise_workload),
    "menu-catalogue": Command(catalogues.write_menu_catalogue, [_CATALOGUE_CLIENT]),
    "item-catalogue": Command(catalogues.write_item_catalogue, [_CATALOGUE_CLIENT]),
    "market-catalogue": Command(catalogues.write_market_catalogue),
    "client-catalogue": Command(
        catalogues.write_client_catalogues, [_CATALOGUE_CLIENT]
    ),
}

STREAMS = {
    "stream-invoices": streams.take_in_invoices,
    "stream-collection": streams.watch_daily_collection,
    "stream-verdicts": streams.watch_supplier_verdicts,
    "stream-addresses": streams.upsert_addresses,
}
STREAMS_WITH_TABLES = {
    "stream-spellings": streams.queue_new_spellings,
    "stream-shares": streams.watch_national_shares,
}


def _run_job(command: Command, spark: SparkSession, given: argparse.Namespace) -> None:
    run = Run(
        Tables(spark, given.input),
        given.warehouse,
        given.month,
        given.feed,
        given.settings,
        given.replace,
    )
    last_month = add_months(date.today().strftime("%Y%m"), -1)
    if last_month not in run.months:
        log.info(
            "running %s; the month that has just ended is %s",
            ", ".join(run.months),
            last_month,
        )
    options = {
        option.keyword: getattr(given, option.keyword) for option in command.options
    }
    if options.get(_DATABASE.keyword):
        options[_DATABASE.keyword] = Database.from_file(
            spark, options[_DATABASE.keyword]
        )

    result_df = command.job(run, **options)
    if command.reports_steps:
        checks.require_no_violations(
            result_df,
            result_df.filter(col("status").startswith("fail")),
            "a step failed",
        )
    result_df.show(given.show, truncate=False)


def _run_stream(
    job: Callable[..., streams.StreamingJob],
    spark: SparkSession,
    given: argparse.Namespace,
) -> None:
    source = FileStreamSource(spark, given.inbox, given.files_per_batch, given.interval)
    table_args = (
        (Tables(spark, given.input), given.settings) if "input" in given else ()
    )
    job(source, given.output, *table_args).query.awaitTermination()


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--settings",
        type=_load_settings,
        default=DEFAULT_SETTINGS,
        help="a JSON file of settings",
    )


def _add_job_arguments(parser: argparse.ArgumentParser, command: Command) -> None:
    _add_table_arguments(parser)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that results are published in"
    )
    parser.add_argument(
        "--month",
        required=True,
        nargs="+",
        type=check_month,
        help="yyyyMM; several for a backfill",
    )
    parser.add_argument(
        "--feed",
        choices=FEEDS,
        default=ELECTRONIC,
        help="the electronic or the paper feed",
    )
    parser.add_argument(
        "--replace",
        action="store_true",
        help="publish new versions of finished outputs",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    for option in command.options:
        parser.add_argument(option.flag, dest=option.keyword, **option.details)
    parser.set_defaults(perform=partial(_run_job, command))


def _add_stream_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., streams.StreamingJob]
) -> None:
    if job in STREAMS_WITH_TABLES.values():
        _add_table_arguments(parser)
    parser.add_argument(
        "--inbox", required=True, help="the folder that Parquet files arrive in"
    )
    parser.add_argument(
        "--output", required=True, help="the folder of the stored table"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
    )
    parser.add_argument(
        "--interval", help="keep watching at this interval, like '5 minutes'"
    )
    parser.set_defaults(perform=partial(_run_stream, job))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as the help text for its subcommand."""
    parser = argparse.ArgumentParser(prog="tapledger", description=tapledger.__doc__)
    parser.add_argument("--version", action="version", version=tapledger.__version__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_subparser(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        return subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )

    for name, command in COMMANDS.items():
        _add_job_arguments(add_subparser(name, command.job), command)
    for name, job in {**STREAMS, **STREAMS_WITH_TABLES}.items():
        _add_stream_arguments(add_subparser(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapledger").setLevel(logging.INFO)
    try:
        args.perform(get_session(), args)
    except BadArgument as error:
        parser.error(str(error))
    except JobError as error:
        log.error("%s", error)
        if isinstance(error, ValidationError):
            error.rows.show(truncate=False)
        return 1
    return 0
