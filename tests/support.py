"""Test helpers for comparing Spark results with DuckDB and building small input datasets."""

import io
import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealhouse.operators.frames import create_small_dataframe
from dealhouse.sources.objects import RAW_TABLES, CrmObject
from dealhouse.sources.readers import EXTRACT_TABLE, EXTRACT_TABLE_SCHEMA, table_path

LOADED_AT = datetime(2025, 1, 1, 2)

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def sample_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in (*RAW_TABLES, EXTRACT_TABLE):
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type).lower(), str(data_type).lower())
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring floating-point rounding and JSON formatting."""
    columns, expected = run_sql(data_dir, sql)
    assert actual_df.dtypes == columns, f"found {actual_df.dtypes}, expected {columns}"
    found = list(zip(*(column.to_pylist() for column in actual_df.toArrow().columns)))
    if not ordered and not any(
        data_type.startswith("array") for _, data_type in columns
    ):
        # Drop exact matches first so that only a few rows need sorting and approximate comparison.
        found, expected = Counter(found), Counter(expected)
        found, expected = (found - expected).elements(), (expected - found).elements()
    found, expected = (
        _normalize_rows(rows, actual_df.columns, ordered) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(expected), f"{len(found) - len(expected):+} rows"


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted in ascending order with nulls first."""
    rows = (frame.selectExpr(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


class Scan(NamedTuple):
    location: str
    columns: list[str]
    pushed_filters: str


def get_query_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        frame.explain("formatted")
    return plan.getvalue()


def get_operator_input_columns(operator: str, frame: DataFrame) -> list[set[str]]:
    """Return the input columns of each matching plan operator, such as ``Exchange`` or ``BroadcastExchange``."""
    inputs = re.findall(rf"\(\d+\) {operator}\nInput.*?: (.*)", get_query_plan(frame))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_parquet_scans(frame: DataFrame) -> list[Scan]:
    """Return the Parquet scans in the DataFrame's physical plan."""
    scans = []
    for block in re.findall(
        r"\(\d+\) Scan parquet.*?\n\n", get_query_plan(frame), re.DOTALL
    ):
        properties = dict(re.findall(r"^(\w+).*?: (.*)", block, re.MULTILINE))
        columns = re.findall(r"(\w+)#", properties["Output"])
        scans.append(
            Scan(properties["Location"], columns, properties.get("PushedFilters", ""))
        )
    return scans


def create_raw_df(
    spark: SparkSession, crm_object: CrmObject, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a raw-table DataFrame from ``rows``. Omitted columns other than ``loaded_at`` default to null."""
    table = _raw_table(crm_object, rows)
    return spark.createDataFrame(table, _raw_schema(crm_object))


def build_extract_body(*records: Mapping) -> str:
    """Serialize records as the JSON body of an extract file."""
    return json.dumps(
        {"totalSize": len(records), "done": True, "records": records}, indent=1
    )


def create_files_df(
    spark: SparkSession, files: Iterable[tuple[int, str, datetime, str | None]]
) -> DataFrame:
    """Create a DataFrame of delivered files from ``(file_id, object_name, delivered_at, body)`` tuples."""
    return create_small_dataframe(
        spark,
        [(file_id, None, *rest) for file_id, *rest in files],
        EXTRACT_TABLE_SCHEMA,
    )


def write_raw_file(path: Path, crm_object: CrmObject, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(_raw_table(crm_object, rows), path)


def write_delivery_file(
    path: Path, files: Iterable[tuple[int, str, datetime, str | None]]
) -> None:
    columns = (
        "file_id bigint, object_name string, delivered_at timestamp_ntz, body string"
    )
    schema = to_arrow_schema(StructType.fromDDL(columns))
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        pyarrow.Table.from_pylist(
            [dict(zip(schema.names, file)) for file in files], schema
        ),
        path,
    )


def write_data_dir(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: Iterable[tuple] = ()
) -> str:
    """Write all raw tables and the extract table to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, crm_object in RAW_TABLES.items():
        write_raw_file(
            Path(table_path(str(data_dir), name)),
            crm_object,
            tables.get(crm_object.name, ()),
        )
    write_delivery_file(Path(table_path(str(data_dir), EXTRACT_TABLE)), files)
    return str(data_dir)


def _raw_schema(crm_object: CrmObject) -> StructType:
    schema = StructType.fromDDL(crm_object.schema)
    return StructType([schema[name] for name in crm_object.table_columns])


def _raw_table(crm_object: CrmObject, rows: Iterable[Mapping]) -> pyarrow.Table:
    records = [{"loaded_at": LOADED_AT, **row} for row in rows]
    assert all(record.keys() <= set(crm_object.table_columns) for record in records)
    return pyarrow.Table.from_pylist(records, to_arrow_schema(_raw_schema(crm_object)))


def _normalize_rows(
    rows: Iterable[Sequence], columns: Sequence[str], ordered: bool
) -> list[list]:
    def parse_value(column: str, value: object) -> object:
        return (
            json.loads(value, parse_float=Decimal)
            if column.endswith("_json")
            else value
        )

    parsed = [list(map(parse_value, columns, row)) for row in rows]
    if ordered:
        return parsed
    return sorted(
        parsed,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, float | dict)]
        ),
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
