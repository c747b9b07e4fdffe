"""Checksums and deterministic pseudo-random numbers derived from row values rather than position in a partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column


def row_checksum(*values: ColumnLike) -> Column:
    """Return the MD5 hex digest of the values cast to strings and joined with ``|``, treating null as empty."""
    string_values = F.array(*(as_column(value).cast("string") for value in values))
    return F.md5(F.array_join(string_values, "|", null_replacement=""))


def draw(
    num_choices: ColumnLike | int, seed: int, salt: str, *key_columns: ColumnLike
) -> Column:
    """Return a uniform pseudo-random integer from 0 to ``num_choices - 1``, or null if ``num_choices`` is zero.

    The value is hash-based, so it is stable across task retries and row orderings. Use different ``salt`` values
    to get independent draws for the same row.
    """
    num_choices = (
        F.lit(num_choices) if isinstance(num_choices, int) else as_column(num_choices)
    )
    return F.pmod(
        F.xxhash64(F.lit(f"{seed}/{salt}"), *map(as_column, key_columns)),
        F.nullifzero(num_choices),
    )
