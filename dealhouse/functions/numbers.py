"""Exact decimal arithmetic for money and rates, with no floating-point conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"
WEIGHTED_MONEY = "decimal(19,4)"
WEIGHTED_TOTAL = "decimal(29,4)"
RATE = "decimal(20,2)"

_OPERAND_TYPE = "decimal(27,4)"


def ratio(
    numerator: ColumnLike, denominator: ColumnLike, on_zero: int | None = None
) -> Column:
    """Divide and round to two decimals, half away from zero. Return ``on_zero`` if the denominator is zero."""
    return _rounded_quotient(
        as_column(numerator).cast(_OPERAND_TYPE), denominator, on_zero, RATE
    )


def percent(
    numerator: ColumnLike,
    denominator: ColumnLike,
    on_zero: int | None = None,
    data_type: str = RATE,
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded like :func:`ratio`."""
    return _rounded_quotient(
        as_column(numerator).cast(_OPERAND_TYPE) * 100, denominator, on_zero, data_type
    )


def _rounded_quotient(
    dividend: Column, denominator: ColumnLike, on_zero: int | None, data_type: str
) -> Column:
    divisor = as_column(denominator).cast(_OPERAND_TYPE)
    # Decimal division rounds its last digit, and double rounding would turn 0.0049999996 into 0.01.
    # Subtracting the remainder first truncates the quotient to exactly three decimals.
    truncated_quotient = (dividend - dividend % (divisor * F.expr("0.001BD"))) / divisor
    return F.when(divisor == 0, on_zero).otherwise(truncated_quotient).cast(data_type)


def weighted_revenue(
    amount: ColumnLike = "amount", probability: ColumnLike = "probability"
) -> Column:
    """Weight an amount by a probability given in percent, without rounding."""
    return (as_column(amount) * as_column(probability) * F.expr("0.01BD")).cast(
        WEIGHTED_MONEY
    )


def total(value: ColumnLike, data_type: str = MONEY_TOTAL) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(as_column(value))).cast(data_type)
