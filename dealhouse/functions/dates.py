"""Calendar arithmetic on dates and TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column

FISCAL_START_MONTH = 2

# The length of each supported period, in the unit in which that length is constant.
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_PERIOD = {"day": 1, "week": 7}
_MICROSECONDS_PER_PERIOD = {
    "microsecond": 1,
    "millisecond": 10**3,
    "second": 10**6,
    "minute": 60 * 10**6,
    "hour": 3600 * 10**6,
}
PERIODS = (*_MICROSECONDS_PER_PERIOD, *_DAYS_PER_PERIOD, *_MONTHS_PER_PERIOD)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal, converting timezone-aware datetimes to UTC first."""
    if isinstance(timestamp, datetime) and timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def end_of_day(date_col: ColumnLike) -> Column:
    """Return the timestamp of the last microsecond of a date."""
    return as_column(date_col).cast("timestamp_ntz") + F.expr(
        "INTERVAL '23:59:59.999999' HOUR TO SECOND"
    )


def days_between(start: ColumnLike, end: ColumnLike | date) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(
        F.lit(end) if isinstance(end, date) else as_column(end), as_column(start)
    )


def date_key(date_col: ColumnLike) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    date_col = as_column(date_col)
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def year_quarter(date_col: ColumnLike) -> Column:
    """Format a date as its calendar year and quarter, such as ``2024-1``."""
    date_col = as_column(date_col)
    return F.concat(F.year(date_col), F.lit("-"), F.quarter(date_col))


def fiscal_year(date_col: ColumnLike, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year, labelled by the calendar year in which it starts."""
    return F.year(F.add_months(as_column(date_col), 1 - start_month))


def fiscal_quarter(
    date_col: ColumnLike, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal quarter, from 1 to 4."""
    return F.quarter(F.add_months(as_column(date_col), 1 - start_month))


def fiscal_year_start(
    date_col: ColumnLike, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the first day of the fiscal year."""
    return F.make_date(fiscal_year(date_col, start_month), F.lit(start_month), F.lit(1))


def add_periods(timestamp: ColumnLike, count: ColumnLike | int, period: str) -> Column:
    """Add ``count`` periods to a timestamp, clamping to month end if the day does not exist in the target month."""
    _validate_period(period)
    count_col = F.lit(count) if isinstance(count, int) else as_column(count)
    return F.timestamp_add(
        period, count_col, as_column(timestamp).cast("timestamp_ntz")
    )


def period_start(timestamp: ColumnLike, period: str) -> Column:
    """Truncate to the start of the period: a date for days and longer, else a timestamp. Weeks start on Monday."""
    _validate_period(period)
    if period in _MICROSECONDS_PER_PERIOD:
        return F.timestamp_add(period, _period_index(timestamp, period), F.expr(_EPOCH))
    date_col = as_column(timestamp).cast("date")
    return date_col if period == "day" else F.trunc(date_col, period)


def period_end(timestamp: ColumnLike, period: str) -> Column:
    """Return the last day of the week, month, quarter or year."""
    _validate_period(period, (*_DAYS_PER_PERIOD, *_MONTHS_PER_PERIOD))
    return F.date_sub(add_periods(period_start(timestamp, period), 1, period), 1)


def count_period_boundaries(start: ColumnLike, end: ColumnLike, period: str) -> Column:
    """Count the period boundaries crossed from ``start`` to ``end``, negative when going backward.

    For example, 31 January to 1 February counts as one month. Unlike in :func:`period_start`, weeks start on Sunday.
    """
    _validate_period(period)
    return (_period_index(end, period) - _period_index(start, period)).cast("bigint")


def _period_index(timestamp: ColumnLike, period: str) -> Column:
    """Map a timestamp to a sequential period index, so that subtracting indexes gives the distance in periods."""
    timestamp = as_column(timestamp)
    if period in _MONTHS_PER_PERIOD:
        return F.floor(
            (F.year(timestamp) * 12 + F.month(timestamp) - 1)
            / _MONTHS_PER_PERIOD[period]
        )
    epoch_days = F.unix_date(timestamp.cast("date")).cast("bigint")
    if period in _DAYS_PER_PERIOD:
        # The Unix epoch was a Thursday, so offset by four days to start weeks on Sunday.
        return F.floor((epoch_days + 4) / _DAYS_PER_PERIOD[period])
    timestamp_ntz = timestamp.cast("timestamp_ntz")
    seconds = (
        F.hour(timestamp_ntz) * 3600
        + F.minute(timestamp_ntz) * 60
        + F.date_part(F.lit("second"), timestamp_ntz)
    )
    period_micros = _MICROSECONDS_PER_PERIOD[period]
    return epoch_days * (
        24 * _MICROSECONDS_PER_PERIOD["hour"] // period_micros
    ) + F.floor(seconds * 10**6 / period_micros).cast("bigint")


def _validate_period(period: str, allowed: tuple[str, ...] = PERIODS) -> None:
    if period not in allowed:
        raise ValueError(f"period must be one of {', '.join(allowed)}, not {period!r}")
