"""Merge duplicate contacts and leads into master records and remap their tasks and campaign memberships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.skew import join_skew_aware
from dealhouse.salesops.duplicates import (
    MAX_RECORDS_PER_MATCH_KEY,
    union_contacts_and_leads,
    find_person_components,
    extract_match_keys,
)
from dealhouse.session import run_concurrently
from dealhouse.sources.scratch import materialize
from dealhouse.sources.warehouse import MARTS, Warehouse

_MASTER_KEY = ["master_type", "master_id"]
_ATTRIBUTE_COLUMNS = ("first_name", "last_name", "title", "email", "phone")
# Prefer contacts over leads, then the most recently loaded record, then the lowest ID.
_SURVIVORSHIP_ORDER = "struct(node.type = 'lead', timestampdiff(MICROSECOND, loaded_at, TIMESTAMP_NTZ '1970-01-01'), node.id)"


def merge_people(
    warehouse: Warehouse,
    contacts: DataFrame,
    leads: DataFrame,
    tasks: DataFrame,
    members: DataFrame,
    max_records_per_key: int = MAX_RECORDS_PER_MATCH_KEY,
) -> DataFrame:
    """Write the master records, the record-to-master mapping, and all tasks and memberships with their master keys.

    Inputs are staging models. Returns the master records with their task, campaign and response counts.
    """
    records = materialize(
        _cluster_records(
            union_contacts_and_leads(contacts, leads, *_ATTRIBUTE_COLUMNS, "loaded_at"),
            max_records_per_key,
        ),
        "people",
    )
    cluster_masters = materialize(_build_master_records(records), "masters")
    masters = warehouse.table(MARTS, "master_people").replace(
        cluster_masters.drop("component")
    )
    mapped_records = join_skew_aware(
        records, cluster_masters.select("component", *_MASTER_KEY), "component", "node"
    )
    master_mapping = warehouse.table(MARTS, "master_people_map").replace(
        mapped_records.selectExpr(
            "node.type AS record_type", "node.id AS record_id", *_MASTER_KEY
        )
    )

    def with_master_key(df: DataFrame, record_type: str, id_column: str) -> DataFrame:
        filtered_mapping = master_mapping.filter(f"record_type = '{record_type}'")
        lookup_columns = alias_expressions(
            **{
                f"{record_type}_id": "record_id",
                f"of_{record_type}": F.struct(*_MASTER_KEY),
            }
        )
        return join_skew_aware(
            df, filtered_mapping.select(*lookup_columns), f"{record_type}_id", id_column
        )

    mapped_members = with_master_key(
        with_master_key(members, "contact", "campaign_member_id"),
        "lead",
        "campaign_member_id",
    )
    remapped_tables = {
        "master_tasks": with_master_key(tasks, "contact", "task_id").select(
            *tasks.columns, "of_contact.*"
        ),
        "master_campaign_members": mapped_members.select(
            *members.columns,
            *(
                F.coalesce("of_contact", "of_lead")[name].alias(name)
                for name in _MASTER_KEY
            ),
        ),
    }
    tasks, members = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(MARTS, name).replace(remapped_tables[name]),
        remapped_tables,
    )
    return _with_engagement_metrics(masters, tasks, members)


def _cluster_records(people: DataFrame, max_records_per_key: int) -> DataFrame:
    """Assign each record its ``component`` and null out emails and phones that are not valid match keys."""
    keys = materialize(extract_match_keys(people, max_records_per_key), "keys")
    key_flags = keys.groupBy("node").agg(
        *alias_expressions(
            has_email="bool_or(is_email)", has_phone="bool_or(NOT is_email)"
        )
    )
    joined = people.join(key_flags, "node", "left").join(
        find_person_components(keys), "node", "left"
    )
    return joined.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "email": F.expr("IF(has_email, email, NULL)"),
            "phone": F.expr("IF(has_phone, phone, NULL)"),
        }
    )


def _build_master_records(records: DataFrame) -> DataFrame:
    survivorship_exprs = {
        name: f"min_by({name}, {_SURVIVORSHIP_ORDER}) FILTER (WHERE {name} IS NOT NULL)"
        for name in _ATTRIBUTE_COLUMNS
    }
    return records.groupBy("component").agg(
        *alias_expressions(
            master_type=f"min_by(node.type, {_SURVIVORSHIP_ORDER})",
            master_id=f"min_by(node.id, {_SURVIVORSHIP_ORDER})",
            **survivorship_exprs,
        ),
        *alias_expressions(
            contact_count="count_if(node.type = 'contact')",
            lead_count="count_if(node.type = 'lead')",
        ),
    )


def _with_engagement_metrics(
    masters: DataFrame, tasks: DataFrame, members: DataFrame
) -> DataFrame:
    task_counts = tasks.groupBy(*_MASTER_KEY).agg(
        *alias_expressions(task_count="count(*)")
    )
    campaign_counts = (
        members.filter("campaign_id IS NOT NULL")
        .groupBy(*_MASTER_KEY, "campaign_id")
        .agg(*alias_expressions(responded="bool_or(has_responded)"))
        .groupBy(*_MASTER_KEY)
        .agg(
            *alias_expressions(
                campaign_count="count(*)", responded_campaigns="count_if(responded)"
            )
        )
    )
    joined = masters.join(task_counts, _MASTER_KEY, "left").join(
        campaign_counts, _MASTER_KEY, "left"
    )
    return fill_nulls_with_zero(
        joined, [*task_counts.columns, *campaign_counts.columns]
    )
