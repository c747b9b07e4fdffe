"""Entry points for loads, audits and exports over the raw tables and delivered extracts in ``data_dir``.

Loads start from the raw tables in ``data_dir`` without modifying them, and write to the warehouse at
``warehouse_dir``, or to a temporary warehouse if none is given.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealhouse.loading import audit, ledger, loader
from dealhouse.sources.exports import write_extracts
from dealhouse.sources.extracts import (
    IS_REJECTED,
    inspect_files,
    cast_to_raw_schema,
    explode_records,
)
from dealhouse.sources.jdbc import Database
from dealhouse.sources.objects import LEADS, OPPORTUNITIES
from dealhouse.sources.readers import read_deliveries, read_extracts, read_raw
from dealhouse.sources.scratch import scratch_folder
from dealhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Predicates for the files visible to each run in the reporting period. February's files arrived after the first run.
CATCH_UP_RUNS = (
    "delivered_at < TIMESTAMP_NTZ '2025-04-01' AND trunc(delivered_at, 'month') != DATE '2025-02-01'",
    "delivered_at < TIMESTAMP_NTZ '2025-06-30'",
    "true",
)


def load_extracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the extracts of all objects, and report whether each stored row was inserted, updated or kept."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(data_dir)
    lineage_before = loader.get_raw_row_lineage(warehouse)
    loader.load_files(warehouse, read_deliveries(spark, data_dir))
    return loader.classify_load_outcomes(
        lineage_before, loader.get_raw_row_lineage(warehouse)
    )


def load_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[str] = CATCH_UP_RUNS,
    rules: loader.LoadRules = loader.LoadRules(),
) -> DataFrame:
    """Run one incremental load per file predicate in ``runs``, loading each delivery once, and return the ledger."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(data_dir)
    for predicate in runs:
        ledger.load_new_files(
            warehouse, read_deliveries(spark, data_dir).filter(predicate), rules
        )
    return (
        ledger.ledger_table(warehouse)
        .read()
        .drop("file_name", "delivered_at", "rejected_content")
    )


def load_until_failure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    set_aside: Collection[int] = (),
) -> DataFrame:
    """Load extracts up to the first rejected file not in ``set_aside``, and return a summary per object."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(data_dir)
    result = loader.load_files_strict(
        warehouse, read_deliveries(spark, data_dir), set_aside
    )
    if result.failure:
        log.warning("the load stopped at %s", result.failure)
    return result.summary


def upsert_opportunities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert only the opportunity extracts, and return the updated raw opportunities table."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(
        data_dir, [OPPORTUNITIES]
    )
    loader.load_files(warehouse, read_deliveries(spark, data_dir), only=[OPPORTUNITIES])
    return warehouse.raw(OPPORTUNITIES).read().selectExpr(*OPPORTUNITIES.table_columns)


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered record with its JSON, for tracing stored values back to their source."""
    return audit.parse_source_records(read_deliveries(spark, data_dir))


def extract_file_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate every delivered file without loading it, and quarantine those that fail."""
    validation_results = audit.validate_files(read_deliveries(spark, data_dir))
    audit.quarantine(Warehouse.open(spark, warehouse_dir), validation_results)
    return validation_results.select(
        "file_id", "object_name", "status", "record_count", "bad_records"
    )


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that the source has added or stopped sending, which loads silently ignore."""
    return audit.detect_schema_drift(read_deliveries(spark, data_dir))


def export_extract_files(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all leads as JSON extracts and read them back. Evaluating the result fails if a file is rejected."""
    output_dir = export_dir or scratch_folder(spark, "export")
    write_extracts(read_raw(spark, data_dir, LEADS), LEADS, output_dir, fractions=True)
    files = inspect_files(
        read_extracts(spark, f"{output_dir}/{LEADS.name}"), [LEADS], fractions=True
    )
    assert_valid_sql = f"IF({IS_REJECTED}, raise_error(concat('the export ', file_name, ' is rejected: ', status)), true)"
    return cast_to_raw_schema(
        explode_records(files, of_files=assert_valid_sql), LEADS
    ).selectExpr(*LEADS.columns)


def warehouse_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write all opportunities to a relational database over JDBC and read the table back."""
    database = database or Database.from_session(spark)
    opportunities = read_raw(spark, data_dir, OPPORTUNITIES).selectExpr(
        "id",
        "account_id",
        "name",
        "stage_name",
        "amount",
        "probability",
        "close_date",
        "is_won",
        "created_date",
    )
    database.write(opportunities, "dealhouse_opportunities", key="id")
    return database.read(spark, "dealhouse_opportunities", key="id")
