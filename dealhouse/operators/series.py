"""Gap-free sequences of numbers, days and periods, generated in parallel from ``spark.range``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.dates import (
    add_periods,
    count_period_boundaries,
    timestamp_ntz_literal,
)

_ROWS_PER_PARTITION = 1_000_000


def generate_number_series(spark: SparkSession, count: int) -> DataFrame:
    """Generate a ``generated_number`` column with values from 1 to ``count``."""
    if count <= 0:
        raise ValueError(f"a series needs a positive length, not {count}")
    return spark.range(
        1, count + 1, numPartitions=count // _ROWS_PER_PARTITION + 1
    ).toDF("generated_number")


def generate_date_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start_date`` to ``end_date``, inclusive."""
    _validate_date_range(start_date, end_date)
    series_df = generate_number_series(spark, (end_date - start_date).days + 1)
    return series_df.selectExpr(
        f"date_add(DATE '{start_date}', int(generated_number - 1)) AS date_day"
    )


def generate_date_spine(
    spark: SparkSession, period: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate one ``date_<period>`` timestamp per period from ``start`` up to, but excluding, the ``end`` period."""
    num_periods = (
        spark.range(1)
        .select(
            count_period_boundaries(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end), period
            )
        )
        .first()[0]
    )
    period_timestamp = add_periods(
        timestamp_ntz_literal(start), F.col("generated_number") - 1, period
    )
    return generate_number_series(spark, num_periods).select(
        period_timestamp.alias(f"date_{period}")
    )


def parse_day_range(text: str) -> tuple[date, date]:
    """Parse ``YYYYMMDD`` or ``YYYYMMDD,YYYYMMDD`` into inclusive start and end dates."""
    dates = [
        datetime.strptime(part.strip(), "%Y%m%d").date() for part in text.split(",", 1)
    ]
    _validate_date_range(dates[0], dates[-1])
    return dates[0], dates[-1]


def _validate_date_range(start_date: date, end_date: date) -> None:
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
