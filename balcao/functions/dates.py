"""Date and timestamp expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    elt,
    expr,
    extract,
    floor,
    format_string,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    year,
)

from balcao.functions.columns import ColumnOrName, as_column

# Portuguese month names starting with January, and weekday names starting with Sunday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a formatted string."""
    return trunc(date_col, "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def year_month(date_col: ColumnOrName) -> Column:
    """Format the year and month, e.g. ``2023-07``."""
    return date_format(date_col, "yyyy-MM")


def iso_week(date_col: ColumnOrName) -> Column:
    """Format the ISO year and week, e.g. ``2025-W01`` for 30 December 2024."""
    return format_string(
        "%04d-W%02d", extract(lit("YEAROFWEEK"), date_col), weekofyear(date_col)
    )


def month_name(date_col: ColumnOrName) -> Column:
    """Return the Portuguese month name."""
    return elt(month(date_col), *map(lit, MONTH_NAMES))


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the Portuguese weekday name."""
    return elt(dayofweek(date_col), *map(lit, WEEKDAY_NAMES))


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP. A cast would apply the session time zone."""
    since_epoch = as_column(timestamp_ntz) - expr(_EPOCH)
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)
