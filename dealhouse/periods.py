"""Default reporting period for the built-in queries."""

from datetime import date, datetime

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 6, 30)

# Ages are calculated as of this date instead of the current date, so rebuilds are deterministic.
AS_OF = date(2025, 7, 1)

# Quarter boundaries (at midnight) of the reporting period, used as snapshot times for the history tables.
QUARTER_CLOSES = (datetime(2025, 1, 1), datetime(2025, 4, 1), datetime(2025, 7, 1))
