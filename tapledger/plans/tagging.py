"""Jobs that run after the monthly tag review: validate its sheet, merge the dictionary and tag the lines."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapledger.codes import ELECTRONIC, ITEM_KEY, PAPER
from tapledger.errors import BadArgument, ValidationError, JobError, MissingInput
from tapledger.functions.months import add_months
from tapledger.operators import checks, dictionary, review
from tapledger.operators.scaling import materialize
from tapledger.plans import upstream
from tapledger.plans.run import Job, Run
from tapledger.sources.files import FileSystem
from tapledger.sources.formats import CSV
from tapledger.sources.schemas import SCHEMAS
from tapledger.sources.tables import create_literal_df, normalize_master_table

log = logging.getLogger(__name__)

# The paper feed reuses the electronic feed's dictionary from this many months earlier.
_PAPER_LAG_MONTHS = 2


def read_tag_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a reviewed tag sheet (CSV with header) as strings. Requires the item key and tag columns, in any order."""
    if not FileSystem(spark, path).exists(path):
        raise MissingInput(f"there is no tag sheet {path}")
    sheet = normalize_master_table(CSV.reader(spark).load(path))
    missing = [name for name in (*ITEM_KEY, "item") if name not in sheet.columns]
    if missing:
        raise MissingInput(
            f"the tag sheet {path} lacks the columns {', '.join(missing)}"
        )
    columns = StructType.fromDDL(SCHEMAS["tag_reviews"]).names
    null_columns = {
        name: lit(None).cast("string") for name in columns if name not in sheet.columns
    }
    return sheet.withColumns(null_columns).select(*columns)


@Job
def accept_tag_sheet(run: Run, sheet_path: str) -> DataFrame:
    """Validate a reviewed tag sheet and publish it only if there are no findings.

    Every attempt is stored with its findings, which are also attached to the validation error.
    A sheet that differs from the accepted one is validated again and replaces it.
    """
    submitted_sheet = read_tag_sheet(run.spark, sheet_path)

    def validate_sheet() -> DataFrame:
        overwrite_run = run.replacing()
        base = upstream.base_lines(run)
        items = run.tables["item_master"]
        sheet = overwrite_run.publish("returned_sheets", lambda: submitted_sheet)
        findings = overwrite_run.publish(
            "sheet_findings", lambda: dictionary.sheet_findings(sheet, base, items)
        )
        checks.require_no_violations(findings, findings, "the tag sheet has findings")
        return sheet

    return run.publish(
        "tag_reviews",
        validate_sheet,
        outside_input=str(checks.compute_fingerprint(submitted_sheet)),
    )


def _require_unique_spellings(rows: DataFrame) -> None:
    checks.require_unique(rows, ITEM_KEY)


@Job
def merge_dictionary(run: Run) -> DataFrame:
    """Merge the accepted sheet into the previous dictionary and publish the result. Fails on duplicate item keys."""
    return run.publish(
        "item_dictionary",
        lambda: dictionary.merge_dictionary(
            upstream.get_previous_dictionary(run), run.read("tag_reviews")
        ),
        check=_require_unique_spellings,
    )


def correct_dictionary(run: Run, sheet_path: str) -> DataFrame:
    """Merge a sheet of corrected rows into the month's dictionary and publish it as the corrected version."""

    def build() -> DataFrame:
        return dictionary.merge_dictionary(
            upstream.dictionary(run, run.month), read_tag_sheet(run.spark, sheet_path)
        )

    return run.replacing().publish(
        "corrected_dictionary", build, check=_require_unique_spellings
    )


@Job
def tag_lines(run: Run) -> DataFrame:
    """Tag the base lines, publishing only if the row count is unchanged and no ambiguous tags remain."""
    base = upstream.base_lines(run)

    def build() -> DataFrame:
        item_dictionary = upstream.dictionary(run, run.months[-1])
        return dictionary.tag_lines(
            base,
            item_dictionary,
            run.tables["item_master"],
            upstream.company_master(run),
        )

    def validate(tagged: DataFrame) -> None:
        checks.require_same_count(tagged, base)
        checks.require_no_violations(
            tagged, tagged.filter(col("status") == "ambiguous"), "ambiguous tags remain"
        )

    return run.publish("tagged_lines", build, check=validate)


def save_tags(run: Run, sheet_path: str | None = None) -> DataFrame:
    """Validate the sheet, merge it and tag the lines, stopping at the first failure. Return each step's status.

    The paper feed has no review of its own, so it only runs the tagging step.
    """
    steps: dict[str, Callable[[], DataFrame]] = {}
    if run.feed == ELECTRONIC:
        if sheet_path is None:
            raise BadArgument("the electronic feed needs a tag sheet")
        steps["checks"] = lambda: accept_tag_sheet.ensure(run, sheet_path)
        steps["merge"] = lambda: merge_dictionary.ensure(run)
    steps["tag"] = lambda: tag_lines.ensure(run)

    results = dict.fromkeys(steps, ("skipped", 0))
    for name, step in steps.items():
        try:
            results[name] = ("success", step().count())
        except ValidationError as error:
            log.error("step %s failed: %s", name, error)
            results[name] = ("fail", 0)
            break
    rows = [(name, *result) for name, result in results.items()]
    return create_literal_df(
        run.spark, rows, "step_nm string, status string, row_cnt bigint"
    )


def correct_tags(run: Run, sheet_path: str) -> DataFrame:
    """Retag a completed month from a correction sheet, and report how much trade moves between products.

    The sheet must pass the monthly review's validation, or nothing is written. Earlier versions of
    the dictionary and the lines are retained, and outputs derived from the old tags become stale. The
    old tags are snapshotted first, so rerunning the same sheet gives the same report, even after an interruption.
    """
    run, submitted_sheet = run.keeping().for_months(run.month), read_tag_sheet(
        run.spark, sheet_path
    )
    tagged = run.read("tagged_lines")
    fingerprint = str(checks.compute_fingerprint(submitted_sheet))
    if run.outside_input("tagged_lines"):
        raise JobError(
            f"{run.month} was restated, and tagging its base again would undo that; restate it instead"
        )

    def validate_sheet() -> DataFrame:
        findings = dictionary.sheet_findings(
            submitted_sheet, upstream.base_lines(run), run.tables["item_master"]
        )
        findings = materialize(findings, lasting=True)
        checks.require_no_violations(findings, findings, "the tag sheet has findings")
        return submitted_sheet

    sheet = run.publish("correction_sheets", validate_sheet, outside_input=fingerprint)
    old_tags = run.publish(
        "tags_before_correction", lambda: dictionary.get_assigned_tags(tagged)
    )
    run.publish(
        "corrected_dictionary",
        lambda: dictionary.merge_dictionary(upstream.dictionary(run, run.month), sheet),
        check=_require_unique_spellings,
        outside_input=fingerprint,
    )
    retagged = tag_lines.ensure(run)
    return run.publish("tag_moves", lambda: dictionary.tag_moves(old_tags, retagged))


def get_dictionary_source_run(run: Run) -> Run:
    """Return the electronic feed run whose dictionary a paper feed month reuses."""
    return replace(
        run, feed=ELECTRONIC, months=add_months(run.month, -_PAPER_LAG_MONTHS)
    )


@Job
def carry_dictionary_over(run: Run) -> DataFrame:
    """Copy the electronic dictionary from two months earlier to the paper feed, preferring the corrected version."""
    if run.feed != PAPER:
        raise BadArgument("only the paper feed borrows its dictionary")
    source_run = get_dictionary_source_run(run)

    def copy_dictionary() -> DataFrame:
        is_corrected = source_run.month in source_run.finished_months(
            "corrected_dictionary"
        )
        source_dictionary = source_run.read(
            "corrected_dictionary" if is_corrected else "item_dictionary"
        )
        lineage = {
            "paper_ym": run.month,
            "source_ym": source_run.month,
            "corrected": is_corrected,
        }
        lineage_columns = [lit(value).alias(name) for name, value in lineage.items()]
        return source_dictionary.select(
            *lineage_columns, *dictionary.DICTIONARY_COLUMNS
        )

    return run.publish("item_dictionary", copy_dictionary)


@Job
def summarise_dictionary(run: Run) -> DataFrame:
    """Write the monthly summary's dictionary sheet: review statuses before and after the merge."""
    before = upstream.get_previous_dictionary(run)
    after = run.read_or(
        "item_dictionary",
        lambda _: dictionary.merge_dictionary(before, run.read("tag_reviews")),
    )
    run.deliver(
        "monthly_summary/dictionary",
        dictionary.summarize_review_progress(before, after),
        ["saw"],
    )
    return run.read("monthly_summary/dictionary", file_format=CSV)


@Job
def summarise_workload(run: Run) -> DataFrame:
    """Write the monthly summary's workload sheet: how much of the review was done manually."""
    run.deliver(
        "monthly_summary/workload",
        review.summarize_review_workload(run.read("tag_reviews", [run.month])),
    )
    return run.read("monthly_summary/workload", file_format=CSV)
