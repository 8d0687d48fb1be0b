"""Shared infrastructure for monthly jobs: run parameters, warehouse layout and restart handling."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import update_wrapper
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tapledger.codes import ELECTRONIC, FEEDS
from tapledger.errors import (
    AlreadyFinished,
    BadArgument,
    MissingInput,
    OutdatedInput,
    check_choice,
)
from tapledger.functions.months import check_month
from tapledger.operators.scaling import materialize, union_by_name
from tapledger.plans import lineage
from tapledger.settings import DEFAULT_SETTINGS, Settings
from tapledger.sources.datasets import Dataset, list_published_versions
from tapledger.sources.files import FileSystem, build_glob_alternation, run_in_parallel
from tapledger.sources.formats import CSV, PARQUET, Delimited, FileFormat
from tapledger.sources.scratch import scratch_scope
from tapledger.sources.tables import Tables

log = logging.getLogger(__name__)

# A selection of months; None defaults to the run's months.
Months = Iterable[str] | None

# A function that computes a dataset's rows for the given months.
Derivation = Callable[[list[str]], DataFrame]

_VERSION_PATH_PATTERN = re.compile(
    r"(?P<name>[^/]+)/feed=[^/]+/month=(?P<month>[0-9]{6})/version=(?P<version>[^/]+)"
)


def _is_current(stored_stamp: str | None, expected_stamp: str) -> bool:
    """Match stamps by prefix, so a step with no external input does not overwrite a correction published with one."""
    return stored_stamp is None or stored_stamp.startswith(expected_stamp)


@dataclass
class Run:
    """Context for processing one month of one feed from ``tables`` into the ``warehouse`` directory.

    Passing multiple ``months`` runs a backfill, which reads and writes them all in one pass. ``replace``
    publishes new versions of outputs that are already finished. A month with no lines is an error
    unless ``allow_empty`` is set. ``given`` maps dataset names to DataFrames that override the
    warehouse data on read.
    """

    tables: Tables
    warehouse: str
    months: str | Sequence[str]
    feed: str = ELECTRONIC
    settings: Settings = DEFAULT_SETTINGS
    replace: bool = False
    allow_empty: bool = False
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    _derived: dict[tuple[str, str], DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        months = (
            self.months
            if isinstance(self.months, (list, tuple, set))
            else [self.months]
        )
        self.months = sorted({check_month(month) for month in months})
        if not self.months:
            raise BadArgument("a run needs at least one month")
        check_choice("feed", self.feed, FEEDS)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def month(self) -> str:
        """The run's only month, for jobs that cannot be backfilled because each month depends on the previous one."""
        if len(self.months) > 1:
            raise BadArgument("this job takes one month at a time")
        return self.months[0]

    def for_months(self, months: str | Sequence[str]) -> Run:
        """Return a copy of this run for the given months."""
        return self._changed(months=months)

    def keeping(self) -> Run:
        """Return a copy with ``replace=False``, for dependencies that should be built only if missing or stale."""
        return self._changed(replace=False)

    def replacing(self) -> Run:
        """Return a copy with ``replace=True``, for outputs that track master data and are republished every time."""
        return replace(self, months=self.month, replace=True)

    def require_months(self, name: str, available_months: Iterable[str]) -> None:
        """Raise if any of the run's months has no lines, unless ``allow_empty`` is set."""
        missing_months = sorted(set(self.months).difference(available_months))
        if missing_months and not self.allow_empty:
            raise MissingInput(
                f"there are no {name} for {self.feed} {', '.join(missing_months)}"
            )

    def require_current(self, name: str) -> None:
        """Raise if the dataset is stale for any of the run's months."""
        stale_months = sorted(
            month
            for month, is_current in self._currency(name, self.months).items()
            if not is_current
        )
        if stale_months and name not in self.given:
            months = ", ".join(stale_months)
            raise OutdatedInput(
                f"the inputs of {name} for {self.feed} {months} have changed; publish it again first"
            )

    def dataset(self, name: str, file_format: FileFormat = PARQUET) -> Dataset:
        """Return the named warehouse dataset, partitioned by feed and month."""
        relative_path = name if file_format == PARQUET else f"sheets/{name}"
        return Dataset(
            self.spark,
            f"{self.warehouse}/{relative_path}",
            ("feed", "month"),
            file_format,
        )

    def finished_months(
        self, name: str, file_format: FileFormat = PARQUET
    ) -> list[str]:
        """Return the dataset's published months for this feed, in ascending order."""
        return sorted(
            month
            for feed, month in self.dataset(name, file_format).finished()
            if feed == self.feed
        )

    def current_months(self, name: str, months: Months = None) -> set[str]:
        """Return the subset of ``months`` (default: the run's) for which the dataset is published and up to date."""
        return {
            month
            for month, is_current in self._currency(name, self._chosen(months)).items()
            if is_current
        }

    def latest_month(self, name: str, max_month: str) -> str | None:
        """Return the dataset's latest published month up to and including ``max_month``, or None."""
        return max(
            (month for month in self.finished_months(name) if month <= max_month),
            default=None,
        )

    def read(
        self, name: str, months: Months = None, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Read the published rows for ``months`` (default: the run's)."""
        if name in self.given:
            return self.given[name]
        return self.dataset(name, file_format).read(
            (self.feed, month) for month in self._chosen(months)
        )

    def read_sheet(self, name: str, file_format: Delimited = CSV) -> DataFrame:
        """Read the month's sheet as exported, with the file's own headers and all values as strings."""
        return self.dataset(name, file_format).read_as_written((self.feed, self.month))

    def outside_input(self, name: str) -> str:
        """Return the ``outside_input`` the dataset was published with for this month, or an empty string."""
        stamp = (
            self.dataset(name)
            .stamps([(self.feed, self.month)])
            .get((self.feed, self.month))
        )
        return (stamp or "").partition(" ")[2]

    def read_or(
        self, name: str, derive: Derivation, months: Months = None
    ) -> DataFrame:
        """Like :meth:`read`, but call ``derive`` for unpublished months and, except in record datasets, stale ones."""
        requested_months = self._chosen(months)
        usable_months = (
            self.finished_months(name)
            if name in lineage.RECORD_DATASETS
            else self.current_months(name, requested_months)
        )
        missing_months = requested_months.difference(usable_months)
        if name in self.given or not missing_months:
            return self.read(name, requested_months)
        derived_df = derive(sorted(missing_months))
        return (
            derived_df
            if missing_months == requested_months
            else union_by_name(
                self.read(name, requested_months - missing_months), derived_df
            )
        )

    def derive_once(
        self, name: str, derive: Derivation, months: Months = None
    ) -> DataFrame:
        """Compute a shared intermediate result once per month and cache it, unpublished, for the rest of the run."""
        requested_months = sorted(self._chosen(months))
        missing_months = [
            month for month in requested_months if (name, month) not in self._derived
        ]
        if missing_months:
            derived_df = materialize(
                derive(missing_months).filter(col("wr_dt").isin(missing_months)),
                lasting=True,
            )
            self._derived.update(
                {(name, month): derived_df for month in missing_months}
            )
        cached_dfs = dict.fromkeys(
            self._derived[name, month] for month in requested_months
        )
        return union_by_name(*cached_dfs).filter(col("wr_dt").isin(requested_months))

    def publish(
        self,
        name: str,
        build: Callable[[], DataFrame],
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        outside_input: str = "",
    ) -> DataFrame:
        """Publish a table for the run's months as one job step, and return the stored rows.

        Published months are skipped unless stale or ``replace`` is set; if all are skipped, nothing is built.
        ``outside_input`` identifies an external input, such as a user-supplied file. ``check`` validates
        the staged rows before they become visible to readers, and aborts publication by raising.
        """
        stamps = {
            month: f"{stamp} {outside_input}"
            for month, stamp in self._stamps(name, self.months).items()
        }
        self._publish(name, PARQUET, build, stamps, check, partition_by=partition_by)
        return self.dataset(name).read((self.feed, month) for month in self.months)

    def deliver(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        *,
        headings: Mapping[str, str] | None = None,
        file_format: Delimited = CSV,
        split_by: Sequence[str] = (),
        sheets: Sequence[str] = (),
    ) -> None:
        """Export a sheet for each month, or for each value of ``split_by``, as one job step.

        ``headings`` maps the columns to write, in output order, to their headers.
        ``sheets`` lists the ``split_by`` values that get a sheet even when empty. An existing sheet is
        rewritten if ``df`` now reads from different versions of the month's tables.
        """
        input_matches = [
            match
            for match in map(_VERSION_PATH_PATTERN.search, df.inputFiles())
            if match
        ]
        stamps = {
            month: lineage.digest(
                match[0] for match in input_matches if match["month"] == month
            )
            for month in self.months
        }
        write_options = {
            "order_by": order_by,
            "partition_by": split_by,
            "expected_parts": sheets,
        }
        if headings:
            write_options["columns"] = [
                *(col(column).alias(heading) for column, heading in headings.items()),
                *split_by,
            ]
        self._publish(name, file_format, lambda: df, stamps, None, **write_options)

    def together(self, *steps: Callable[[], Any]) -> list:
        """Run independent steps concurrently, so that small steps do not leave the cluster idle."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
            return [future.result() for future in futures]

    def _changed(self, **changes: Any) -> Run:
        new_run = replace(self, **changes)
        new_run._derived = self._derived
        return new_run

    def _stamps(self, name: str, months: Iterable[str]) -> dict[str, str]:
        """Compute each month's expected lineage stamp from the current upstream versions."""
        upstream_paths = [
            f"{source}/feed={self.feed}" for source in lineage.upstream_of(name)
        ]
        pattern = f"{self.warehouse}/{build_glob_alternation(upstream_paths)}/month=*/version=*"
        version_paths = (
            list_published_versions(FileSystem(self.spark, self.warehouse), pattern)
            if upstream_paths
            else []
        )
        versions = {
            (match["name"], match["month"]): match["version"]
            for match in map(_VERSION_PATH_PATTERN.search, version_paths)
        }
        return {
            month: lineage.stamp(name, self.feed, month, versions) for month in months
        }

    def _currency(self, name: str, months: Iterable[str]) -> dict[str, bool]:
        """Map each published month in ``months`` to whether it is up to date."""
        stored_stamps = self.dataset(name).stamps(
            (self.feed, month) for month in months
        )
        expected_stamps = (
            self._stamps(name, [month for _, month in stored_stamps])
            if stored_stamps
            else {}
        )
        return {
            month: _is_current(stamp, expected_stamps[month])
            for (_, month), stamp in stored_stamps.items()
        }

    def _chosen(self, months: Months) -> set[str]:
        return set(self.months if months is None else months)

    def _publish(
        self,
        name: str,
        file_format: FileFormat,
        build: Callable[[], DataFrame],
        stamps: Mapping[str, str],
        check: Callable[[DataFrame], None] | None,
        **write_options: Sequence,
    ) -> None:
        dataset, expected_stamps = self.dataset(name, file_format), {
            (self.feed, month): stamps[month] for month in self.months
        }
        stored_stamps = {} if self.replace else dataset.stamps(expected_stamps)
        expected_stamps = {
            partition: stamp
            for partition, stamp in expected_stamps.items()
            if not _is_current(stored_stamps.get(partition, ""), stamp)
        }
        pending_months = [month for _, month in expected_stamps]
        if not pending_months:
            log.info("%s is already finished", name)
            return
        with scratch_scope(self.spark):
            df, month = build(), pending_months[0]
            if len(self.months) > 1:
                df, month = df.filter(col("wr_dt").isin(pending_months)), col("wr_dt")
            draft = dataset.draft(
                df,
                (self.feed, month),
                expected=expected_stamps,
                stamps=expected_stamps,
                **write_options,
            )
        if check:
            check(draft.read())
        dataset.publish(
            draft,
            replace=self.replace
            or not stored_stamps.keys().isdisjoint(expected_stamps),
        )
        log.info("published %s for %s %s", name, self.feed, ", ".join(pending_months))


class Job:
    """Decorator for a function that takes a :class:`Run` and publishes one result in restartable steps.

    Calling the job raises if it has already completed for all of the run's months, unless ``replace`` is set.
    An interrupted job can be called again: completed steps are skipped unless their inputs have changed.
    """

    def __init__(self, func: Callable[..., DataFrame]):
        update_wrapper(self, func)
        self.name = func.__name__
        self._body = func

    def __call__(self, run: Run, *args: Any, **kwargs: Any) -> DataFrame:
        if not run.replace and self.is_finished(run):
            months = ", ".join(run.months)
            raise AlreadyFinished(
                f"{self.name} is already finished for {run.feed} {months}; replace it to redo it"
            )
        return self.ensure(run, *args, **kwargs)

    def ensure(self, run: Run, *args: Any, **kwargs: Any) -> DataFrame:
        """Run the job's remaining steps, if any, and return its result."""
        result_df = self._body(run, *args, **kwargs)
        run_in_parallel(
            FileSystem(run.spark, run.warehouse).write_text, self._missing_markers(run)
        )
        return result_df

    def is_finished(self, run: Run) -> bool:
        """Return whether the job has completed for all of the run's months."""
        return not self._missing_markers(run)

    def _missing_markers(self, run: Run) -> list[str]:
        fs = FileSystem(run.spark, run.warehouse)
        markers = (
            f"{run.warehouse}/_jobs/{self.name}/{run.feed}-{month}"
            for month in run.months
        )
        return [marker for marker in markers if not fs.exists(marker)]
