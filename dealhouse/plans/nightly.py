"""The nightly pipeline and its individual steps: load extracts, rebuild models and run data quality checks."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from dealhouse.functions.numbers import WEIGHTED_TOTAL
from dealhouse.history.rules import CONTACT_CHECK_COLUMNS
from dealhouse.history.snapshots import Snapshot
from dealhouse.loading.ledger import load_new_files
from dealhouse.models.catalog import LAYERS, Catalog
from dealhouse.operators.frames import union_all
from dealhouse.quality.checks import run_checks
from dealhouse.quality.suite import CHECKS
from dealhouse.session import run_concurrently
from dealhouse.sources.readers import read_extracts
from dealhouse.sources.warehouse import AUDIT, HISTORY, Warehouse

log = logging.getLogger(__name__)

# The column summed as each mart's control total, for quick reconciliation between builds.
CONTROL_COLUMNS = {
    "dim_contacts": "total_tasks",
    "dim_campaigns": "response_rate",
    "fct_opportunities": "expected_revenue",
    "fct_campaign_members": "responded_count",
}

# Maps each history table name to its source model and snapshot configuration.
SNAPSHOT_CONFIGS = {
    "accounts": (
        "stg_accounts",
        Snapshot("account_id", updated_at="last_modified_date"),
    ),
    "contacts": ("stg_contacts", Snapshot("contact_id", check=CONTACT_CHECK_COLUMNS)),
}


def refresh(
    warehouse: Warehouse,
    extract_source: str,
    as_of: date,
    since: datetime | None = None,
) -> DataFrame:
    """Run the full nightly pipeline on unprocessed extracts and return the check report.

    If ``since`` is set, files delivered before that time are skipped without being read.

    An exception aborts the remaining steps. Every step is idempotent, so the job can be rerun after a failure.
    Failed checks are reported but do not roll back the published marts.
    """
    log.info("loading extracts from %s", extract_source)
    load_new_files(warehouse, read_extracts(warehouse.spark, extract_source, since))

    log.info("building the models as of %s", as_of)
    catalog = Catalog.of_warehouse(warehouse, as_of)
    catalog.publish_layers(warehouse)

    log.info("running %d checks", len(CHECKS))
    return check(catalog, warehouse)


def check(catalog: Catalog, warehouse: Warehouse) -> DataFrame:
    """Run all declared checks, write the report to the ``check_report`` audit table and return it."""
    return warehouse.table(AUDIT, "check_report").replace(
        run_checks(CHECKS, catalog, catalog.stand_ins())
    )


def build(
    catalog: Catalog, warehouse: Warehouse, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Publish the selected layers and return a row count and control total read from each published model."""

    def build_control_total_sql(model_name: str) -> str:
        return (
            f"coalesce(sum({CONTROL_COLUMNS[model_name]}), 0)"
            if model_name in CONTROL_COLUMNS
            else "NULL"
        )

    return union_all(
        catalog[model.name].selectExpr(
            f"'{model.name}' AS model_name",
            f"'{model.layer}' AS layer",
            "count(*) AS row_count",
            f"CAST({build_control_total_sql(model.name)} AS {WEIGHTED_TOTAL}) AS control_total",
        )
        for model in catalog.publish_layers(warehouse, layers)
    )


def take_snapshots(
    catalog: Catalog, warehouse: Warehouse, snapshot_time: datetime
) -> None:
    """Record changes since the last snapshot for each history table in :data:`SNAPSHOT_CONFIGS`."""

    def take_snapshot(table_name: str) -> None:
        model_name, snapshot = SNAPSHOT_CONFIGS[table_name]
        snapshot.take(
            warehouse.table(HISTORY, table_name), catalog[model_name], snapshot_time
        )

    run_concurrently(warehouse.spark, take_snapshot, SNAPSHOT_CONFIGS)
