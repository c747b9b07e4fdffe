"""Predefined data quality reports over the tables in ``data_dir``. The checked tables are never modified."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealhouse.functions.dates import period_start
from dealhouse.loading.states import PendingLoad
from dealhouse.models.catalog import Catalog
from dealhouse.operators.frames import create_small_dataframe, union_all
from dealhouse.quality import monitoring, suite
from dealhouse.quality.checks import (
    Check,
    find_duplicate_values,
    require_checks_passed,
    run_checks,
)
from dealhouse.quality.model_contracts import ContractViolationError, ModelContract
from dealhouse.session import run_concurrently
from dealhouse.sources.objects import OPPORTUNITIES, RAW_TABLES
from dealhouse.sources.readers import read_raw
from dealhouse.sources.scratch import checkpoint, materialize
from dealhouse.sources.warehouse import MARTS, Warehouse

log = logging.getLogger(__name__)

# Noon on the first day of the reporting period, ten hours after the nightly load was due.
FRESHNESS_CHECK_TIME = datetime(2025, 1, 1, 12)

DEAL_SIZE_BANDS = (5_000, 25_000, 100_000)

_DEAL_COLUMNS = "probability int, amount decimal(15,2), account_id string, id string"
DEAL_CONTRACTS = {
    "basic": ModelContract(_DEAL_COLUMNS, {"has_id": "id IS NOT NULL"}),
    "strict": ModelContract(
        _DEAL_COLUMNS,
        {
            "has_id": "id IS NOT NULL",
            "has_account": "account_id IS NOT NULL",
            "amount_not_negative": "amount >= 0",
        },
    ),
    "outdated": ModelContract(
        "id string, account_id string, amount double, currency string"
    ),
}


def run_quality_checks(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Run all declared checks over the raw, intermediate and mart layers and return a single report."""
    tables = Catalog.open(spark, data_dir)
    report = run_checks(suite.CHECKS, tables, tables.stand_ins())
    if raise_on_failure:
        report = checkpoint(report)
        require_checks_passed(report)
    return report


def duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in columns that should uniquely identify a person or a company."""
    tables = Catalog.open(spark, data_dir)
    return union_all(
        find_duplicate_values(tables[name], columns).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, columns in suite.IDENTIFYING_COLUMNS.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose foreign key has no matching parent row."""
    tables = Catalog.open(spark, data_dir)
    return union_all(
        check.violations(tables).selectExpr(
            *_check_label_exprs(check),
            "id AS record_id",
            f"{check.column} AS from_field",
        )
        for check in suite.RELATIONSHIPS
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picklist values outside the accepted set, with their occurrence counts."""
    tables = Catalog.open(spark, data_dir)
    return union_all(
        check.violations(tables).selectExpr(*_check_label_exprs(check), "*")
        for check in suite.PICKLIST_CHECKS
    )


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals and campaigns that violate a business rule, with the observed amount or rate."""
    tables = Catalog.open(spark, data_dir)
    deals = tables["fct_opportunities"].select(
        "opportunity_id", "account_id", "amount", "is_won"
    )
    tables["fct_opportunities"] = materialize(deals, "deals")
    rule_groups = [
        (suite.DEAL_RULES, "opportunity_id", "amount"),
        (suite.CAMPAIGN_RULES, "campaign_id", "response_rate"),
    ]
    return union_all(
        rule.violations(tables).selectExpr(
            f"'{rule.name}' AS rule_name",
            f"{key_column} AS record_id",
            f"CAST({value_column} AS decimal(20,2)) AS observed_value",
        )
        for rules, key_column, value_column in rule_groups
        for rule in rules
    )


def check_thresholds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the threshold checks and write each check's violations to an audit table."""
    tables = Catalog.open(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return union_all(
        run_concurrently(
            spark, lambda check: check.evaluate(tables, warehouse), suite.THRESHOLDS
        )
    )


def enforce_model_contract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Try to publish the deal amounts under each contract and report the validation and publish results."""
    deals = Catalog.open(spark, data_dir)["raw_opportunities"].select(
        "id", "account_id", "amount", "probability"
    )
    warehouse = Warehouse.open(spark, warehouse_dir)

    def try_publish(name: str) -> tuple:
        table = warehouse.table(MARTS, f"deal_amounts_{name}")
        try:
            result, published_rows = (
                DEAL_CONTRACTS[name].publish(deals, table),
                table.read().count(),
            )
        except ContractViolationError as error:
            log.warning("not published under the %s contract: %s", name, error)
            result, published_rows = error.verdict, 0
        return (
            name,
            len(result.mismatches.columns),
            result.violating_rows,
            result.holds,
            published_rows,
        )

    return create_small_dataframe(
        spark,
        run_concurrently(spark, try_publish, DEAL_CONTRACTS),
        "contract_name string, schema_mismatches int, violating_rows bigint, published boolean, published_rows bigint",
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = FRESHNESS_CHECK_TIME,
    loaded_at: str = "loaded_at",
    row_filter: str = "true",
) -> DataFrame:
    """Report when each raw table was last loaded and whether it missed its daily load."""
    tables = Catalog.open(spark, data_dir)
    return monitoring.check_freshness(
        {name: tables[name] for name in RAW_TABLES}, now, loaded_at, row_filter
    )


def null_rate_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates per fact source column and load month to detect fields that are no longer populated."""
    tables = Catalog.open(spark, data_dir)
    load_month = period_start("loaded_at", "month")
    return union_all(
        monitoring.compute_null_rates(
            tables[name].withColumn("load_month", load_month),
            [column for column in RAW_TABLES[name].columns if column != "id"],
            by=["load_month"],
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name in suite.FACT_SOURCES
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts for the fact sources, flagging missing and anomalous loads."""
    tables = Catalog.open(spark, data_dir)
    return monitoring.detect_volume_anomalies(
        {name: tables[name] for name in suite.FACT_SOURCES}
    )


def deal_size_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quarter-over-quarter drift in the deal size distribution, by creation date."""
    deals = Catalog.open(spark, data_dir)["raw_opportunities"]
    drift = monitoring.compute_distribution_drift(
        deals, "amount", period_start("created_date", "quarter"), DEAL_SIZE_BANDS
    )
    return drift.withColumnsRenamed(
        {
            "period": "quarter_start",
            "row_count": "deal_count",
            "baseline_period": "baseline_quarter",
        }
    )


def compare_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the pending extracts would change deal stage, amount, close date and outcome."""
    columns = ["stage_name", "amount", "close_date", "is_won"]
    updated_deals = PendingLoad.of(spark, data_dir, OPPORTUNITIES, *columns).outcome()
    current_deals = read_raw(spark, data_dir, OPPORTUNITIES)
    return monitoring.compare_tables(
        updated_deals, current_deals, ["id", *columns]
    ).drop("extra_copies")


def _check_label_exprs(check: Check) -> list[str]:
    return [f"'{check.table}' AS table_name", f"'{check.column}' AS column_name"]
