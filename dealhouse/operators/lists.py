"""Ordered list aggregation per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnNames, as_column_names
from dealhouse.operators.ordering import get_top_n_per_key


def aggregate_ordered_list(
    df: DataFrame,
    keys: ColumnNames,
    value_col: str,
    order: Sequence[Column],
    limit: int,
    output_col: str,
    delimiter: str = ",",
) -> DataFrame:
    """Concatenate the values of the first ``limit`` rows per key into the delimited string ``output_col``.

    Nulls count towards the limit but are omitted from the output. The limit is applied before aggregating to avoid
    collecting entire groups.
    """
    sorted_values = F.array_sort(
        F.collect_list(
            F.struct("position", F.col(value_col).cast("string").alias("text"))
        )
    )
    top_rows = get_top_n_per_key(df, keys, order, limit)
    return top_rows.groupBy(*as_column_names(keys)).agg(
        F.array_join(sorted_values["text"], delimiter).alias(output_col)
    )
