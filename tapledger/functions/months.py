"""Helpers for ``yyyyMM`` months and the fiscal calendar. The fiscal year runs from July to June."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    substring,
    unix_micros,
    when,
)

from tapledger.errors import BadArgument

EARLIEST_MONTH, LATEST_MONTH = "000001", "999912"
FISCAL_LEAD_MONTHS = 6
_MICROS_PER_DAY = 86_400_000_000


def check_month(month: str) -> str:
    """Return the month, or raise :class:`BadArgument` if it is not a valid ``yyyyMM`` string."""
    if not isinstance(month, str) or not re.fullmatch(
        r"[0-9]{4}(0[1-9]|1[0-2])", month
    ):
        raise BadArgument(f"month must be written as yyyyMM, got {month!r}")
    return month


def add_months(month: str, count: int) -> str:
    """Add ``count`` months to a month. ``count`` may be negative."""
    year, index = divmod(int(month[:4]) * 12 + int(month[4:]) - 1 + count, 12)
    return f"{year:04d}{index + 1:02d}"


def expand_months(months: Iterable[str], *offsets: int) -> list[str]:
    """Return the given months plus the months at each offset from them, deduplicated and sorted."""
    return sorted(
        {add_months(month, offset) for month in months for offset in (0, *offsets)}
    )


class FiscalLabels(NamedTuple):
    year: str
    period: str


def fiscal_labels(month: str) -> FiscalLabels:
    """Return the fiscal year and period labels of a month, e.g. ``("F23", "F23P01")`` for 202207."""
    fiscal_month = add_months(month, FISCAL_LEAD_MONTHS)
    return FiscalLabels(
        f"F{fiscal_month[2:4]}", f"F{fiscal_month[2:4]}P{fiscal_month[4:]}"
    )


def fiscal_year_start(month: str) -> str:
    """Return the first month of the fiscal year that contains ``month``."""
    return add_months(
        add_months(month, FISCAL_LEAD_MONTHS)[:4] + "01", -FISCAL_LEAD_MONTHS
    )


def month_index(month: Column | str) -> Column:
    """Convert a month to a sequential integer index, so that consecutive months differ by one."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 5, 2).cast("int")


def shift_month(month: Column | str, count: int) -> Column:
    """Column equivalent of :func:`add_months`."""
    index = month_index(month) + (count - 1)
    return lpad((floor(index / 12) * 100 + index % 12 + 1).cast("string"), 6, "0")


def fiscal_year(month: Column | str) -> Column:
    """Return the fiscal year label of a month, e.g. ``F23``. Fiscal years are named for the year they end in."""
    return concat(lit("F"), shift_month(month, FISCAL_LEAD_MONTHS).substr(3, 2))


def fiscal_period(month: Column | str) -> Column:
    """Return the fiscal period label of a month, e.g. ``F23P01``."""
    return concat(
        fiscal_year(month),
        lit("P"),
        shift_month(month, FISCAL_LEAD_MONTHS).substr(5, 2),
    )


def first_day(month: Column | str) -> Column:
    """Return the first day of a month as a date."""
    return make_date(
        substring(month, 1, 4).cast("int"), substring(month, 5, 2).cast("int"), lit(1)
    )


def parse_day(day: Column) -> Column:
    """Parse a ``yyyyMMdd`` string into a date, or null if it is invalid."""
    iso_date = concat_ws("-", day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    return when(day.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def to_utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(moment)
    return date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )


def utc_month(moment: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyyMM``."""
    utc_date = to_utc_date(moment)
    return lpad((F.year(utc_date) * 100 + F.month(utc_date)).cast("string"), 6, "0")
