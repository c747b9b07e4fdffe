"""String helpers for cases where Spark's built-in functions alone do not have the required semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column


def full_name(
    first_name: ColumnLike = "first_name", last_name: ColumnLike = "last_name"
) -> Column:
    """Join first and last name with a space. Return null if either is null, since a partial name is misleading."""
    return F.concat(as_column(first_name), F.lit(" "), as_column(last_name))


def last_characters(text: ColumnLike, count: int) -> Column:
    """Return the last ``count`` characters. A negative count drops that many leading characters instead."""
    if count < 0:
        return F.substr(as_column(text), F.lit(1 - count))
    return F.right(as_column(text), F.lit(count))


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase A to Z only, so that the result is the same in every locale and Unicode version."""
    return F.translate(
        as_column(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def extract_digits(text: ColumnLike) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(as_column(text), "[^0-9]+", "")


def digits_to_int(text: ColumnLike) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for any other input, including signs or spaces."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text).cast("int")
