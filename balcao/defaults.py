"""Default dates and periods. Run dates never come from the system clock, so results are reproducible."""

from datetime import date

# First day of the calendar dimension, and how many days it extends past the run date.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_DAYS_AHEAD = 365

# Days after a sale during which the daily refresh still picks up changes to it.
LOOKBACK_DAYS = 14

# Default run dates for the built-in queries.
LOAD_DATE = date(2023, 12, 31)
REFRESH_DATE = date(2024, 1, 1)
