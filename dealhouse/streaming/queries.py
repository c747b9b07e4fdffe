"""Predefined streaming queries over ``data_dir``. Each processes all available data, stops, and returns its table.

The table and checkpoint are stored in the warehouse at ``warehouse_dir``, so the next call resumes where this one
stopped. If ``warehouse_dir`` is omitted, a temporary warehouse is used.
"""

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models import staging
from dealhouse.sources.extracts import parse_accepted_records
from dealhouse.sources.objects import CAMPAIGN_MEMBERS, OPPORTUNITIES, TASKS, CrmObject
from dealhouse.sources.readers import (
    EXTRACT_TABLE,
    read_raw,
    stream_extracts,
    stream_table,
    table_path,
)
from dealhouse.sources.warehouse import INTERMEDIATE, MARTS, Warehouse
from dealhouse.streaming import totals
from dealhouse.streaming.ingest import ingest
from dealhouse.streaming.open_deals import OpenDealTotals
from dealhouse.streaming.sinks import upsert_aggregates


def stream_extract_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert incoming campaign member extracts into the raw table."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(
        data_dir, [CAMPAIGN_MEMBERS]
    )
    ingest(
        warehouse, table_path(data_dir, EXTRACT_TABLE), CAMPAIGN_MEMBERS
    ).awaitTermination()
    return (
        warehouse.raw(CAMPAIGN_MEMBERS)
        .read()
        .selectExpr(*CAMPAIGN_MEMBERS.table_columns)
    )


def stream_campaign_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain member and response totals per campaign from a stream of campaign members."""
    members = staging.campaign_members(
        _stream_raw_table(spark, data_dir, CAMPAIGN_MEMBERS)
    )
    table = Warehouse.open(spark, warehouse_dir).table(MARTS, "live_campaign_responses")
    upsert_aggregates(
        totals.aggregate_campaign_responses(members), table, "campaign_id"
    ).awaitTermination()
    return table.read()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain task counts per day and type from a stream of tasks, updating past days for late-arriving data."""
    tasks = staging.tasks(_stream_raw_table(spark, data_dir, TASKS))
    table = Warehouse.open(spark, warehouse_dir).table(MARTS, "live_daily_activity")
    upsert_aggregates(
        totals.aggregate_daily_activity(tasks), table, ["created_day", "task_type"]
    ).awaitTermination()
    return table.read()


def stream_open_deal_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain open deal totals per sales rep and stage from a stream of deal extracts."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    deal_totals = OpenDealTotals(
        warehouse.table(MARTS, "live_open_deals"),
        warehouse.table(INTERMEDIATE, "live_deal_states"),
    )
    deal_totals.create(read_raw(spark, data_dir, OPPORTUNITIES))
    deal_totals.follow(
        parse_accepted_records(_stream_deliveries(spark, data_dir), OPPORTUNITIES)
    ).awaitTermination()
    return deal_totals.read()


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_extracts(spark, table_path(data_dir, EXTRACT_TABLE))


def _stream_raw_table(
    spark: SparkSession, data_dir: str, crm_object: CrmObject
) -> DataFrame:
    return stream_table(
        spark, table_path(data_dir, crm_object.table_name), crm_object.schema
    )
