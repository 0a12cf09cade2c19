"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Build struct sort keys that order each column ascending with nulls last."""
    return [
        key for column in map(as_column, columns) for key in (column.isNull(), column)
    ]


def select_by_key(selector: ColumnOrName, options: dict[str, ColumnOrName]) -> Column:
    """Return the option whose key matches ``selector`` on each row, or null if none matches."""
    selector = as_column(selector)
    return coalesce(
        *(when(selector == name, as_column(value)) for name, value in options.items())
    )
