"""Read and write CSV files with a header and RFC 4180 quoting, such as manually maintained lookup tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dealhouse.sources.tables import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.csv(output_dir, quoteAll=True, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory. Types not declared in ``column_types`` are inferred; empty values are null.

    Declared columns are parsed from the text, not cast from the inferred type, to preserve leading zeros and decimal
    precision. A value that cannot be parsed as its declared type fails the read.
    """
    declared_types = dict(column_types or {})
    inferred_types = dict(
        spark.read.csv(path, multiLine=True, inferSchema=True, **_CSV_OPTIONS).dtypes
    )
    if missing_cols := declared_types.keys() - inferred_types.keys():
        raise ValueError(f"{path} has no columns {sorted(missing_cols)}")
    ntz_types = {
        name: "timestamp_ntz"
        for name, data_type in inferred_types.items()
        if data_type == "timestamp"
    }
    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in (inferred_types | ntz_types | declared_types).items()
    )
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )


def load_csv(
    table: Table, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite ``table`` with the contents of a CSV file or directory and return the stored rows."""
    return table.replace(read_csv(table.spark, path, column_types))
