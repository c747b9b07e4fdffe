"""Sales operations jobs. ``data_dir`` is a warehouse root or a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models.catalog import read_tables
from dealhouse.salesops.allocation import allocate_amounts
from dealhouse.salesops.assignment import (
    DEFAULT_SEED,
    assign_random_activity_links,
    assign_random_owners,
)
from dealhouse.salesops.audiences import sample_audiences
from dealhouse.salesops.duplicates import cluster_duplicate_people
from dealhouse.salesops.masters import merge_people
from dealhouse.sources.warehouse import Warehouse


def assign_owners(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign accounts to active reps. Contacts inherit their account's owner."""
    return assign_random_owners(
        *read_tables(spark, data_dir, "stg_users", "stg_accounts", "stg_contacts"), seed
    )


def link_activities(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Link each activity that references only an account to a contact and a deal from that account."""
    tables = read_tables(
        spark,
        data_dir,
        "stg_tasks",
        "stg_accounts",
        "stg_contacts",
        "stg_opportunities",
    )
    return assign_random_activity_links(*tables, seed)


def select_campaign_audience(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each campaign's audience from contacts and unconverted leads, based on its size, status and type."""
    return sample_audiences(
        *read_tables(spark, data_dir, "stg_campaigns", "stg_contacts", "stg_leads"),
        seed
    )


def allocate_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each deal's amount across its products and derive quantities from list prices."""
    tables = read_tables(
        spark,
        data_dir,
        "stg_opportunities",
        "raw_opportunity_line_items",
        "raw_pricebook_entries",
    )
    return allocate_amounts(*tables)


def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts and leads by matching email or phone."""
    return cluster_duplicate_people(
        *read_tables(spark, data_dir, "stg_contacts", "stg_leads")
    )


def merge_duplicate_people(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one master record per person, preferring contacts and recent values, with their tasks and campaigns."""
    tables = read_tables(
        spark,
        data_dir,
        "stg_contacts",
        "stg_leads",
        "stg_tasks",
        "stg_campaign_members",
    )
    return merge_people(Warehouse.open(spark, warehouse_dir), *tables)
