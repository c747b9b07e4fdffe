"""The date dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import (
    FISCAL_START_MONTH,
    date_key,
    fiscal_quarter,
    fiscal_year,
    year_quarter,
)
from dealhouse.operators.series import generate_date_range

CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# Relational warehouses pad month and day names to the length of "September" and "Wednesday".
_NAME_WIDTH = 9

# US federal holidays. Fixed holidays are (month, day). Floating holidays are (weekday, month, day): the first
# Monday (0) or Thursday (3) on or after that date. Weekend holidays are not shifted to an observed date.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Juneteenth": (6, 19),
    "Independence Day": (7, 4),
    "Veterans Day": (11, 11),
    "Christmas Day": (12, 25),
}
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (0, 1, 15),
    "Washington's Birthday": (0, 2, 15),
    "Memorial Day": (0, 5, 25),
    "Labor Day": (0, 9, 1),
    "Columbus Day": (0, 10, 8),
    "Thanksgiving Day": (3, 11, 22),
}


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
    fiscal_start_month: int = FISCAL_START_MONTH,
    pad_names: bool = True,
) -> DataFrame:
    """Build one row per day in the inclusive date range. Weeks are ISO weeks, and ``day_of_week`` is 0 on Sunday."""

    def format_name(pattern: str) -> Column:
        formatted = F.date_format("date_day", pattern)
        return F.rpad(formatted, _NAME_WIDTH, " ") if pad_names else formatted

    return generate_date_range(spark, start_date, end_date).select(
        "date_day",
        *alias_expressions(
            year="year(date_day)",
            quarter="quarter(date_day)",
            month="month(date_day)",
            week_of_year="weekofyear(date_day)",
            day_of_month="dayofmonth(date_day)",
            day_of_week="dayofweek(date_day) - 1",
            day_of_year="dayofyear(date_day)",
            year_month="date_format(date_day, 'yyyy-MM')",
            year_quarter=year_quarter("date_day"),
            month_name=format_name("MMMM"),
            day_name=format_name("EEEE"),
            is_weekday="weekday(date_day) < 5",
            is_weekend="weekday(date_day) >= 5",
            fiscal_year=fiscal_year("date_day", fiscal_start_month),
            is_quarter_end="quarter(date_day) != quarter(date_day + 1)",
            is_month_end="date_day = last_day(date_day)",
        ),
    )


def with_planning_columns(
    calendar: DataFrame, fiscal_start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Add ``date_key`` (the integer join key for the keyed fact tables), ``fiscal_quarter`` and ``is_holiday``."""
    day_range_sql = "month(date_day) = {} AND day(date_day) BETWEEN {} AND {}".format
    holiday_predicates = [
        day_range_sql(month, day, day) for month, day in FIXED_HOLIDAYS.values()
    ]
    holiday_predicates += [
        f"weekday(date_day) = {weekday} AND {day_range_sql(month, day, day + 6)}"
        for weekday, month, day in FLOATING_HOLIDAYS.values()
    ]
    return calendar.select(
        "*",
        *alias_expressions(
            date_key=date_key("date_day"),
            fiscal_quarter=fiscal_quarter("date_day", fiscal_start_month),
            is_holiday=" OR ".join(holiday_predicates),
        ),
    )
