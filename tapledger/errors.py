"""Exceptions raised when a job cannot start or publish its output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class BadArgument(ValueError):
    """A job was called with an invalid month, feed or option. Nothing was written."""


class JobError(RuntimeError):
    """Base class for job failures that need manual investigation."""


class AlreadyFinished(JobError):
    """The output already exists and the caller did not ask to replace it."""


class MissingInput(JobError):
    """A required input has not been published by an upstream job."""


class OutdatedInput(JobError):
    """A required input is stale: one of its upstream dependencies changed after it was published."""


class ValidationError(JobError):
    """A result failed validation. ``rows`` holds the DataFrame that was checked, for debugging."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def check_choice(name: str, value: str, choices: Sequence[str]) -> None:
    """Raise :class:`BadArgument` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise BadArgument(f"{name} must be one of {', '.join(choices)}, got {value!r}")
