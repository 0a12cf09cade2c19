"""Expressions for monetary amounts and ratios.

Amounts are always summed as decimals, so totals do not depend on task completion order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    try_divide,
    try_multiply,
    when,
)

from balcao.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def as_total(amount: ColumnOrName) -> Column:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount over the rows matching ``where``, returning 0 if there are none."""
    return as_total(F.sum(_null_unless(amount, where)))


def tally(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a count over the rows matching ``where``, returning 0 if there are none."""
    return coalesce(F.sum(_null_unless(count, where)), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1) -> Column:
    """Return the exact quotient of two amounts or counts, rounded half away from zero to two decimals.

    Returns null if the denominator is zero. Double and decimal division both lose precision before the
    final rounding, which can round near-ties incorrectly. Truncating division gives exact thousandths,
    so the third decimal alone determines the rounding. Dividing integer cents is much faster than
    dividing decimals, so decimals are only the fallback on overflow.
    """
    dividend = as_column(numerator).cast(TOTAL_TYPE)
    divisor = nullif(as_column(denominator).cast(TOTAL_TYPE), lit(0))
    integer_quotient = call_function(
        "div", try_multiply(_to_cents(dividend), lit(1000 * scale)), _to_cents(divisor)
    )
    scaled_dividend = dividend * (1000 * scale)
    decimal_quotient = (scaled_dividend - scaled_dividend % divisor) / divisor
    return (
        coalesce(
            *(
                F.round(thousandths, -1).cast("double")
                for thousandths in (integer_quotient, decimal_quotient)
            )
        )
        / 1000
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals."""
    return ratio(part, whole, scale=100)


def unrounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``; exactly 100 when the two are equal."""
    return safe_divide(part, whole) * 100


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``, rounded to two decimals."""
    return percent(as_column(current) - as_column(previous), previous)


def _to_cents(amount: Column) -> Column:
    return (amount * 100).try_cast("bigint")


def _null_unless(value: ColumnOrName, where: Column | None) -> ColumnOrName:
    return value if where is None else when(where, as_column(value))
