"""Array helpers that treat a null array as empty, where Spark's built-in functions return null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column


def typed_array(elements: Sequence[ColumnLike], element_type: str) -> Column:
    """Build an array with the given element type, even when ``elements`` is empty."""
    return F.array(*map(as_column, elements)).cast(f"array<{element_type}>")


def concat_arrays(left: ColumnLike, right: ColumnLike) -> Column:
    """Concatenate two arrays, returning null only if both are null."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(F.concat(left, right), left, right)


def append_to_array(array: ColumnLike, element: ColumnLike) -> Column:
    """Append an element to an array, treating a null array as empty."""
    return concat_arrays(array, F.array(as_column(element)))
