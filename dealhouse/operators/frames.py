"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name.

    Spark re-analyses both sides of every union, so the inputs are combined as a balanced tree rather than a chain.
    """
    frames = list(frames)
    mid = len(frames) // 2
    return (
        union_all(frames[:mid]).unionByName(union_all(frames[mid:]))
        if mid
        else frames[0]
    )


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in ``columns``, e.g. after a left join to an aggregate. Non-numeric columns are skipped."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    return df.withColumns(
        {name: F.expr(f"coalesce(`{name}`, 0)") for name in numeric_cols}
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives it a known size and avoids a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
