"""Staging models that standardise raw column names without filtering rows or changing values."""

from pyspark.sql import DataFrame

from dealhouse.functions.text import full_name
from dealhouse.sources import objects
from dealhouse.sources.objects import CrmObject


def users(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.USERS,
        id="user_id",
        name="user_name",
        manager_id="manager_user_id",
    )


def accounts(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.ACCOUNTS,
        id="account_id",
        name="account_name",
        type="account_type",
    )


def contacts(raw_df: DataFrame) -> DataFrame:
    return _with_full_name(
        _rename_raw_columns(raw_df, objects.CONTACTS, id="contact_id"),
        "contact_id",
        "account_id",
    )


def leads(raw_df: DataFrame) -> DataFrame:
    staged_df = _rename_raw_columns(
        raw_df, objects.LEADS, id="lead_id", status="lead_status", rating="lead_rating"
    )
    return _with_full_name(staged_df.drop("description"), "lead_id")


def campaigns(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.CAMPAIGNS,
        id="campaign_id",
        name="campaign_name",
        type="campaign_type",
        status="campaign_status",
        parent_id="parent_campaign_id",
    )


def campaign_members(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.CAMPAIGN_MEMBERS,
        id="campaign_member_id",
        status="member_status",
    )


def products(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.PRODUCTS,
        id="product_id",
        name="product_name",
        family="product_family",
        description="product_description",
    )


def opportunities(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.OPPORTUNITIES,
        id="opportunity_id",
        name="opportunity_name",
        type="opportunity_type",
    )


def tasks(raw_df: DataFrame) -> DataFrame:
    return _rename_raw_columns(
        raw_df,
        objects.TASKS,
        id="task_id",
        who_id="contact_id",
        what_id="related_to_id",
        type="task_type",
        status="task_status",
        priority="task_priority",
    )


def _rename_raw_columns(
    raw_df: DataFrame, crm_object: CrmObject, **column_mapping: str
) -> DataFrame:
    column_mapping = {"owner_id": "owner_user_id", **column_mapping}
    return raw_df.selectExpr(
        *(
            f"{name} AS {column_mapping.get(name, name)}"
            for name in crm_object.table_columns
        )
    )


def _with_full_name(df: DataFrame, *keys: str) -> DataFrame:
    leading_cols = [*keys, "owner_user_id", "first_name", "last_name", "full_name"]
    other_cols = [name for name in df.columns if name not in leading_cols]
    return df.withColumn("full_name", full_name()).selectExpr(
        *leading_cols, *other_cols
    )
