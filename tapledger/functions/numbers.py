"""Column expressions for ratios and for rounding published figures to two decimal places."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    signum,
    try_divide,
    when,
)

PUBLISHED_DECIMAL_TYPE = "decimal(18,2)"

# Six decimal places preserve every real quantity while discarding floating-point error from summing doubles.
_EXACT_DECIMAL_TYPE = "decimal(30,6)"
_FLOAT_TOLERANCE = 5e-7
_TIE_MARGIN = 1e-4


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a double column, optionally only over rows matching ``where``. Return 0 if there are no values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole * 100``, or null if ``whole`` is 0."""
    return try_divide(part, whole) * 100


def _hundredths_to_decimal(hundredths: Column) -> Column:
    return hundredths.cast("decimal(19,0)") * Decimal("0.01")


def _round_to_hundredths(
    dividend: Column, divisor: Column, scale: int, tie_rule: Callable[[Column], Column]
) -> Column:
    """Round ``scale * dividend / divisor`` to integer hundredths. Ties round up where ``tie_rule(floor)`` is true.

    Quotients that are clearly not ties are rounded using doubles. The few near-ties are resolved by
    cross-multiplying decimals, so the result is exact without decimal arithmetic on every row.
    """
    quotient = when(
        F.abs(divisor) > _FLOAT_TOLERANCE,
        dividend.cast("double") * (100 * scale) / divisor,
    )
    floor = F.floor(quotient)
    tie_offset = quotient - floor - 0.5
    excess = dividend.cast(_EXACT_DECIMAL_TYPE) * (200 * scale) - divisor.cast(
        _EXACT_DECIMAL_TYPE
    ) * (floor * 2 + 1)
    direction = signum(excess) * signum(divisor) + when(tie_rule(floor), 0.5).otherwise(
        -0.5
    )
    return floor + (
        when(F.abs(tie_offset) > _TIE_MARGIN, tie_offset).otherwise(direction) > 0
    ).cast("long")


def half_even(dividend: Column, divisor: Column, scale: int = 1) -> Column:
    """Round the exact ``scale * dividend / divisor`` to two decimals, ties to even; null for a zero divisor."""
    return _hundredths_to_decimal(
        _round_to_hundredths(dividend, divisor, scale, lambda floor: floor % 2 != 0)
    )


def half_even_units(value: Column, unit: int) -> Column:
    """Round the exact ``value / unit`` to two decimals, ties to even. ``unit`` must be a power of ten."""
    return bround(value.cast("decimal(26,6)") * (Decimal(1) / unit), 2)


def half_away_from_zero(dividend: Column, divisor: Column) -> Column:
    """Round the exact ``dividend / divisor`` to two decimals, ties away from zero; null for a zero divisor."""
    return _hundredths_to_decimal(
        _round_to_hundredths(dividend, divisor, 1, lambda floor: floor >= 0)
    )


def half_up(value: Column, scale: int = 1) -> Column:
    """Round ``scale * value`` to two decimals using double arithmetic, ties towards positive infinity."""
    return _hundredths_to_decimal(F.floor(value * (100.0 * scale) + 0.5))


def count_percent(count: Column, whole: Column) -> Column:
    """Return ``count`` as an exact percentage of ``whole``, rounded half up to one decimal; null if ``whole`` is 0."""
    tenths = call_function("div", count * 2000 + whole, nullif(whole * 2, lit(0)))
    return (tenths.cast("decimal(19,0)") * Decimal("0.1")).cast("decimal(5,1)")


def format_count_percent(count: Column, whole: Column) -> Column:
    """Format :func:`count_percent` as a string, e.g. ``37.5%``."""
    return concat(count_percent(count, whole).cast("string"), lit("%"))
