"""Reporting periods relative to a run date.

Each period is a precomputed date range, so a flag is a simple range predicate and the same range can
be used for partition pruning.
"""

import calendar
from datetime import date, timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column

from balcao.functions.columns import ColumnOrName, as_column, flag

DAY_FLAGS = ("flg_ontem", "flg_hoje", "flg_ly_hoje", "flg_ly_ontem")
MONTH_FLAGS = ("flg_mes_atual", "flg_ultimo_mes", "flg_ly_mes")
YEAR_FLAGS = ("flg_ano_atual", "flg_ly_ano")
PERIOD_FLAGS = DAY_FLAGS + MONTH_FLAGS + YEAR_FLAGS


class Period(NamedTuple):
    """A date range, inclusive at both ends."""

    first: date
    last: date

    @classmethod
    def day(cls, day: date) -> Self:
        return cls(day, day)

    @classmethod
    def month(cls, day: date) -> Self:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def year(cls, day: date) -> Self:
        return cls(date(day.year, 1, 1), date(day.year, 12, 31))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def holds(self, date_col: ColumnOrName) -> Column:
        return as_column(date_col).between(self.first, self.last)


def add_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def get_flag_periods(run_date: date) -> dict[str, Period]:
    """Map each period flag to its date range for the run date. ``ly`` stands for last year."""
    yesterday = run_date - timedelta(days=1)
    year_ago = add_months(run_date, -12)
    return {
        "flg_ontem": Period.day(yesterday),
        "flg_hoje": Period.day(run_date),
        "flg_ly_hoje": Period.day(year_ago),
        "flg_ly_ontem": Period.day(add_months(yesterday, -12)),
        "flg_mes_atual": Period.month(run_date),
        "flg_ultimo_mes": Period.month(add_months(run_date, -1)),
        "flg_ly_mes": Period.month(year_ago),
        "flg_ano_atual": Period.year(run_date),
        "flg_ly_ano": Period.year(year_ago),
    }


def period_flags(date_col: ColumnOrName, run_date: date) -> dict[str, Column]:
    """Build the nine 0/1 period flags for a date column, for use with ``withColumns``."""
    return {
        name: flag(period.holds(date_col))
        for name, period in get_flag_periods(run_date).items()
    }


def window_start(run_date: date, lookback_days: int) -> date:
    """Return the earliest sale date in the refresh lookback window, which has no upper bound."""
    if lookback_days < 0:
        raise ValueError(f"The look-back cannot be negative, got {lookback_days}.")
    return run_date - timedelta(days=lookback_days)
