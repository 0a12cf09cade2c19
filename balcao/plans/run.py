"""Run parameters and the warehouse state keys shared by load jobs."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from balcao.defaults import CALENDAR_START, LOOKBACK_DAYS
from balcao.functions.periods import window_start
from balcao.sources.tables import STREAMED_TRUSTED, TRUSTED, Table
from balcao.sources.warehouse import Warehouse

REFRESH_STATE = "refresh"
CATCH_UP_STATE = "catch_up"
STREAM_STATE = "trusted_stream"


@dataclass(frozen=True)
class RunContext:
    """Parameters of a load run. The load timestamp is set once, so a retried task writes the same rows."""

    run_date: date
    lookback_days: int = LOOKBACK_DAYS
    calendar_start: date = CALENDAR_START
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def window_start(self) -> date:
        return window_start(self.run_date, self.lookback_days)

    def in_window(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a sale date on or after the start of the lookback window."""
        return df.where(col("dt_venda") >= self.window_start)

    def stamp(self, table: Table, df: DataFrame) -> DataFrame:
        """Set the table's load timestamp column to this run's load time."""
        return df.withColumn(table.stamp, lit(self.loaded_at))


def resolve_trusted_table(warehouse: Warehouse) -> Table:
    """Return the trusted table definition for writes, including event columns if streaming state exists."""
    return STREAMED_TRUSTED if warehouse.state(STREAM_STATE) else TRUSTED
