"""Audit delivered extracts: record parsing, file validation, schema drift detection and quarantine."""

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions, sql_literal_list
from dealhouse.sources.extracts import (
    FILE_COLUMNS,
    IS_REJECTED,
    filter_files_by_object,
    inspect_files,
    parse_records_sql,
    extract_source_field,
    source_json_sql,
)
from dealhouse.sources.objects import OBJECTS
from dealhouse.sources.scratch import materialize
from dealhouse.sources.tables import Table
from dealhouse.sources.warehouse import AUDIT, Warehouse

# Columns retained after validation. Only rejected files keep their body, so that they can be repaired.
VALIDATION_COLUMNS = (
    *FILE_COLUMNS,
    "status",
    "record_count",
    "bad_records",
    f"IF({IS_REJECTED}, body, NULL) AS body",
)

_FIELD_NAMES = f"transform({parse_records_sql('map<string,string>')}, record -> array_distinct(map_keys(record)))"


def validate_files(files: DataFrame) -> DataFrame:
    """Return one validation result per file, eagerly materialized so that the files are parsed only once."""
    return materialize(inspect_files(files).selectExpr(*VALIDATION_COLUMNS), "verdicts")


def quarantine_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT, "quarantine")


def quarantine(warehouse: Warehouse, validation_results: DataFrame) -> None:
    """Upsert rejected files and their rejection reasons into the quarantine table, one row per delivery."""
    table = quarantine_table(warehouse)
    table.create(validation_results.schema)
    table.upsert(validation_results.filter(IS_REJECTED), ["file_id", "delivered_at"])


def parse_source_records(files: DataFrame) -> DataFrame:
    """Return every record of every readable file as delivered, including invalid records."""
    return (
        files.selectExpr(
            *FILE_COLUMNS,
            f"{source_json_sql()} AS raw_data",
            f"{_FIELD_NAMES} AS field_names",
        )
        .selectExpr(
            *FILE_COLUMNS,
            "posexplode(arrays_zip(field_names, raw_data)) AS (record_position, record)",
        )
        .selectExpr("*", "record.*")
        .select(
            "file_id",
            "record_position",
            "object_name",
            "delivered_at",
            *alias_expressions(
                record_id=extract_source_field("Id"),
                field_count="size(field_names)",
                record_json="raw_data",
            ),
        )
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report unknown and missing fields per object, with counts and first and last seen timestamps."""
    expected_fields_sql = ", ".join(
        f"'{crm_object.name}', array({sql_literal_list(crm_object.fields)})"
        for crm_object in OBJECTS
    )
    drift_sql = "map('unknown', array_except(present, expected), 'missing', array_except(expected, present))"
    aggregations = alias_expressions(
        record_count="count(*)",
        file_count="count(DISTINCT file_id)",
        first_seen="min(delivered_at)",
        last_seen="max(delivered_at)",
    )
    return (
        filter_files_by_object(files, OBJECTS)
        .selectExpr(
            *FILE_COLUMNS,
            f"map({expected_fields_sql})[object_name] AS expected",
            f"explode({_FIELD_NAMES}) AS present",
        )
        .selectExpr(*FILE_COLUMNS, f"explode({drift_sql}) AS (drift, names)")
        .selectExpr(*FILE_COLUMNS, "drift", "explode(names) AS field_name")
        .groupBy("object_name", "field_name", "drift")
        .agg(*aggregations)
    )
