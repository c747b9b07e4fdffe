import hashlib
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from dealhouse.functions import arrays, dates, hashing, numbers, text
from dealhouse.functions.columns import sql_literal_list
from dealhouse.operators import series
from dealhouse.operators.frames import create_small_dataframe
from tests.support import rows_of


@pytest.fixture
def value(spark, pacific_time):
    return lambda column: spark.sql("SELECT 1").select(column).first()[0]


def test_ratios_match_exact_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (2300, 16000),
        (201, 200),
        (-201, 200),
        (201, -200),
        (10**15 - 1, 1),
        (5 * 10**12 - 1, 10**15 - 1),
    ]
    pairs += [
        (rng.randint(-(10**6), 10**6), rng.choice([8, 16, 40, 125, 200, 999]))
        for _ in range(500)
    ]
    decimal_pairs = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    amounts_df = create_small_dataframe(
        spark, decimal_pairs, "a decimal(15,2), b decimal(15,2)"
    )

    with localcontext() as context:
        context.prec = 60
        for a, b, ratio, percent in amounts_df.select(
            "*", numbers.ratio("a", "b"), numbers.percent("a", "b")
        ).collect():
            assert ratio == (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert percent == (100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_ratio_handles_zero_and_null(value):
    assert value(numbers.ratio("1", "0")) is None
    assert value(numbers.ratio("int(NULL)", "0", on_zero=0)) == 0
    assert value(numbers.ratio("1", "int(NULL)", on_zero=0)) is None


def test_weighted_revenue_is_not_rounded(value):
    assert value(numbers.weighted_revenue("10.01BD", "25")) == Decimal("2.5025")


@pytest.mark.parametrize(
    ("start", "end", "period", "expected"),
    [
        ("2023-12-31", "2024-01-01", "year", 1),
        ("2024-04-01", "2024-03-31", "quarter", -1),
        ("2024-01-31", "2024-02-01", "month", 1),
        ("2024-01-06", "2024-01-07", "week", 1),
        ("2024-01-07", "2024-01-13", "week", 0),
        ("2024-01-10", "2024-01-03", "week", -1),
        ("1969-12-27", "1969-12-28", "week", 1),
        ("2024-01-01 23:59:59", "2024-01-02", "day", 1),
        ("2024-03-10 01:59:00", "2024-03-10 03:00:00", "hour", 2),
        ("2024-01-01 00:00:59", "2024-01-01 00:01:00", "minute", 1),
        ("2024-01-01 00:00:00.9", "2024-01-01 00:00:01", "second", 1),
        ("2024-01-01 00:00:00.0009", "2024-01-01 00:00:00.001", "millisecond", 1),
        ("2024-01-01", "2024-01-02 00:00:00.000001", "microsecond", 86_400_000_001),
    ],
)
def test_count_period_boundaries(value, start, end, period, expected):
    assert (
        value(
            dates.count_period_boundaries(
                f"TIMESTAMP_NTZ '{start}'", f"TIMESTAMP_NTZ '{end}'", period
            )
        )
        == expected
    )


def test_period_boundaries_ignore_daylight_saving(value):
    timestamp = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30))
    assert value(dates.period_start(timestamp, "hour")) == datetime(2024, 3, 10, 2)
    assert value(dates.period_start(timestamp, "week")) == date(2024, 3, 4)
    assert value(dates.period_end(timestamp, "week")) == date(2024, 3, 10)
    assert value(dates.period_end(timestamp, "year")) == date(2024, 12, 31)
    assert value(dates.add_periods(timestamp, 1, "day")) == datetime(2024, 3, 11, 2, 30)


def test_adding_months_clamps_to_month_end(value):
    assert value(dates.add_periods("DATE '2024-01-31'", 1, "month")) == datetime(
        2024, 2, 29
    )
    assert value(dates.add_periods("DATE '2024-02-29'", -1, "year")) == datetime(
        2023, 2, 28
    )


def test_unknown_period_is_rejected(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start("day", "fortnight")


def test_timezone_aware_datetimes_are_converted_to_naive_utc(value):
    noon = datetime(2024, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert value(dates.timestamp_ntz_literal(noon)) == datetime(2024, 6, 1, 10)


def test_january_belongs_to_the_previous_fiscal_year(value):
    date_expr = "DATE '2024-01-31'"
    assert value(
        F.array(dates.fiscal_year(date_expr), dates.fiscal_quarter(date_expr))
    ) == [2023, 4]
    assert value(dates.fiscal_year(date_expr, start_month=1)) == 2024
    assert value(dates.fiscal_year_start(date_expr, start_month=10)) == date(
        2023, 10, 1
    )


def test_text_helpers(value):
    assert value(text.full_name("string(NULL)", "'Lee'")) is None
    assert value(text.last_characters("'abcde'", 2)) == "de"
    assert value(text.last_characters("'abcde'", -2)) == "cde"
    assert value(text.ascii_lower("'AÉ'")) == "aÉ"
    assert value(text.digits_to_int("'007'")) == 7
    assert value(text.digits_to_int(F.lit("7\n"))) is None


def test_sql_literals_escape_quotes_backslashes_and_placeholders(value):
    strings = ["it's", "back\\slash", "\\'", "two\nlines", "${spark.app.name}"]
    assert value(F.expr(f"array({sql_literal_list(strings)})")) == strings


def test_null_arrays_are_treated_as_empty(value):
    null_array = "CAST(NULL AS array<int>)"
    assert value(arrays.append_to_array(null_array, "1")) == [1]
    assert value(arrays.concat_arrays("array(1)", null_array)) == [1]
    assert value(arrays.concat_arrays(null_array, null_array)) is None
    assert value(F.typeof(arrays.typed_array([], "bigint"))) == "array<bigint>"


def test_checksum_treats_null_as_empty_string(value):
    assert (
        value(hashing.row_checksum("'a'", "NULL", "12"))
        == hashlib.md5(b"a||12").hexdigest()
    )


def test_date_range_is_end_inclusive_and_date_spine_is_end_exclusive(spark):
    start_date, end_date = series.parse_day_range("20240101, 20240104")
    assert series.generate_date_range(spark, start_date, end_date).count() == 4
    assert series.generate_date_spine(spark, "day", start_date, end_date).count() == 3
    months_df = series.generate_date_spine(
        spark, "month", date(2024, 1, 31), date(2024, 4, 1)
    )
    assert rows_of(months_df, "day(date_month)", "month(date_month)") == [
        (29, 2),
        (31, 1),
        (31, 3),
    ]
    assert rows_of(series.generate_number_series(spark, 3)) == [(1,), (2,), (3,)]


def test_reversed_and_empty_series_are_rejected(spark):
    with pytest.raises(ValueError, match="after its end"):
        series.parse_day_range("20240105,20240104")
    with pytest.raises(ValueError, match="positive"):
        series.generate_number_series(spark, 0)
