"""Incremental jobs. Each applies the extracts in ``data_dir`` to a target table and returns its rows.

The table is stored in the warehouse at ``warehouse_dir``, or in a temporary warehouse if it is omitted. If the table
does not exist yet, it is seeded from the raw table in ``data_dir``, which is never modified.
"""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.incremental import deal_facts
from dealhouse.incremental.strategies import (
    DeleteInsert,
    Merge,
    OverwritePartitions,
    apply_batch,
    merge_microbatches,
)
from dealhouse.loading.states import (
    PendingLoad,
    read_accepted_records,
    get_latest_records,
)
from dealhouse.operators.merging import classify_changes
from dealhouse.periods import QUARTER_CLOSES
from dealhouse.sources.objects import (
    CAMPAIGN_MEMBERS,
    CONTACTS,
    LEADS,
    LOAD_MONTH,
    OPPORTUNITY_LINE_ITEMS,
    TASKS,
    CrmObject,
)
from dealhouse.sources.readers import read_deliveries, read_raw, table_path
from dealhouse.sources.scratch import checkpoint
from dealhouse.sources.tables import Table
from dealhouse.sources.warehouse import MARTS, Warehouse

# The earliest month whose activity can still be restated.
RESTATED_FROM = date(2024, 12, 1)


def delete_insert_deal_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace recent line items with the delivered ones, keyed by deal and product. Older line items are final."""
    delivered = read_accepted_records(spark, data_dir, OPPORTUNITY_LINE_ITEMS)
    batch = checkpoint(delivered.select(*OPPORTUNITY_LINE_ITEMS.table_columns))
    table = _seed_table_from_raw(
        batch, data_dir, warehouse_dir, "deal_lines", OPPORTUNITY_LINE_ITEMS
    )
    strategy = DeleteInsert(
        ["opportunity_id", "product2_id"],
        condition="loaded_at >= TIMESTAMP_NTZ '2024-10-01'",
    )
    return apply_batch(table, batch, strategy)


def merge_leads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge delivered leads, preserving the original lead source and creation date that attribution depends on."""
    progress_columns = [
        "status",
        "rating",
        "owner_id",
        "is_converted",
        "converted_date",
    ]
    attribution_columns = ["lead_source", "created_date"]
    delivered = read_accepted_records(spark, data_dir, LEADS)
    batch = checkpoint(
        get_latest_records(
            delivered.select(
                "id",
                *progress_columns,
                *attribution_columns,
                "last_modified_date",
                "loaded_at",
                "load_order",
            )
        )
    )
    table = _seed_table_from_raw(batch, data_dir, warehouse_dir, "lead_progress", LEADS)
    return apply_batch(table, batch, Merge("id", exclude=attribution_columns))


def overwrite_activity_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    restated_from: date = RESTATED_FROM,
) -> DataFrame:
    """Overwrite the monthly activity partitions from ``restated_from`` onward, leaving older partitions untouched."""
    month_expr = "trunc(activity_date, 'month') AS activity_month"
    columns = ["who_id", "status", "type", "activity_date", month_expr, "loaded_at"]
    table = Warehouse.open(spark, warehouse_dir).table(MARTS, "activity_by_month")
    if not table.exists():
        table.replace(
            read_raw(spark, data_dir, TASKS).selectExpr("id", *columns),
            partition_by="activity_month",
        )
    month_start = f"DATE '{restated_from.replace(day=1)}'"
    batch = (
        PendingLoad.of(spark, data_dir, TASKS, *columns)
        .outcome()
        .filter(f"activity_date >= {month_start}")
    )
    return apply_batch(
        table, batch, OverwritePartitions(f"activity_month >= {month_start}")
    )


def microbatch_memberships(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = date.min,
) -> DataFrame:
    """Merge membership changes in microbatches by modification month. Use ``first_month`` to resume a failed run."""
    columns = [
        "id",
        "campaign_id",
        "lead_id",
        "contact_id",
        "status",
        "has_responded",
        "last_modified_date",
    ]
    month_expr = "trunc(last_modified_date, 'month')"
    delivered = read_accepted_records(spark, data_dir, CAMPAIGN_MEMBERS)
    changes = delivered.selectExpr(
        *columns, f"{month_expr} AS slice_month", "load_order"
    )
    schema_template = changes.drop("load_order")
    table = _seed_table_from_raw(
        schema_template,
        data_dir,
        warehouse_dir,
        "memberships",
        CAMPAIGN_MEMBERS,
        month_expr,
    )
    return merge_microbatches(
        table,
        changes,
        "id",
        "slice_month",
        ["last_modified_date", "load_order"],
        first_month,
    )


def incremental_deal_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = QUARTER_CLOSES[1:-1],
) -> DataFrame:
    """Build the deal facts, then load deliveries in batches split at ``cutoffs``, recomputing only affected deals."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(
        data_dir, deal_facts.SOURCES
    )
    facts = deal_facts.update_deal_facts(warehouse)
    files = read_deliveries(spark, data_dir)
    delivered_at = F.col("delivered_at")
    for start, end in pairwise([datetime.min, *cutoffs, datetime.max]):
        batch_files = files.filter(
            (delivered_at >= timestamp_ntz_literal(start))
            & (delivered_at < timestamp_ntz_literal(end))
        )
        facts = deal_facts.load_and_update(warehouse, batch_files)
    return facts


def changed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify delivered contacts as new, changed or unchanged, so downstream steps can skip unchanged ones."""
    columns = [
        "account_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "title",
        "department",
        "owner_id",
    ]
    delivered = get_latest_records(
        read_accepted_records(spark, data_dir, CONTACTS).select(
            "id", "load_order", *columns
        )
    )
    changes = classify_changes(
        read_raw(spark, data_dir, CONTACTS), delivered, "id", columns
    )
    return changes.withColumnRenamed("id", "contact_id")


def _seed_table_from_raw(
    batch: DataFrame,
    data_dir: str,
    warehouse_dir: str | None,
    table_name: str,
    source: CrmObject,
    partition_by: str = LOAD_MONTH,
) -> Table:
    table = Warehouse.open(batch.sparkSession, warehouse_dir).table(MARTS, table_name)
    table.create(
        batch.schema,
        existing_files=table_path(data_dir, source.table_name),
        partition_by=partition_by,
    )
    return table
