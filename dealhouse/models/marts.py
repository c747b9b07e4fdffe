"""Star schema dimension and fact tables that join on the CRM's natural keys."""

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import date_key
from dealhouse.operators.ordering import get_latest_per_key
from dealhouse.operators.skew import join_skew_aware

# Columns of the staged tasks required to build activity facts.
ACTIVITY_INPUTS = (
    *("task_id", "related_to_id", "contact_id", "owner_user_id", "activity_date"),
    *(
        "task_type",
        "subject",
        "task_status",
        "task_priority",
        "call_duration_in_seconds",
    ),
)


def build_account_dimension(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(
        "account_id",
        "account_name",
        "industry",
        "account_type",
        "owner_user_id",
        "created_date",
        "loaded_at",
    )


def build_contact_dimension(enriched_contacts: DataFrame) -> DataFrame:
    return enriched_contacts.selectExpr(
        "contact_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "title",
        "department",
        "lead_source",
        "account_id",
        "account_name",
        "industry",
        "account_type",
        "total_tasks",
        "completed_tasks",
        "total_opportunities",
        "won_opportunities",
        "engagement_level",
        "contact_created_date",
        "loaded_at",
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "product_id",
        "product_name",
        "product_code",
        "product_family",
        "product_description",
        "is_active",
        "created_date",
        "loaded_at",
    )


def build_campaign_dimension(campaign_performance: DataFrame) -> DataFrame:
    return campaign_performance.selectExpr(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "campaign_status",
        "is_active",
        "budgeted_cost",
        "actual_cost",
        "expected_revenue",
        "total_members",
        "responded_members",
        "response_rate",
        "performance_category",
        "start_date",
        "end_date",
        "campaign_duration_days",
        "campaign_created_date",
        "loaded_at",
    )


def deal_facts(enhanced_deals: DataFrame) -> DataFrame:
    """Return one row per deal. ``date_key`` is the close date, even if it is outside the date dimension's range."""
    return enhanced_deals.selectExpr(
        "opportunity_id",
        "account_id",
        "owner_user_id",
        "close_date AS date_key",
        "opportunity_name",
        "stage_name",
        "stage_category",
        "deal_status",
        "lead_source",
        "opportunity_type",
        "amount",
        "probability",
        "expected_revenue",
        "deal_age_days",
        "sales_cycle_days",
        "is_closed",
        "is_won",
        "opportunity_created_date",
        "loaded_at",
    )


def build_membership_facts(members: DataFrame) -> DataFrame:
    """Return one row per campaign membership, with counts that are additive across all dimensions."""
    return members.selectExpr(
        "campaign_member_id",
        "campaign_id",
        "contact_id",
        "lead_id",
        "date(created_date) AS date_key",
        "member_status",
        "IF(has_responded, 1, 0) AS responded_count",
        "1 AS member_count",
        "has_responded",
        "created_date",
        "last_modified_date",
        "loaded_at",
    )


def build_activity_facts(
    tasks: DataFrame, accounts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return one row per task, resolving its related account or deal to an account id.

    Accounts and deals share one lookup table, so tasks are shuffled once. If an id matches both, the account takes
    precedence.
    """
    account_lookup = accounts.selectExpr(
        "account_id AS related_to_id", "true AS is_account", "account_id"
    )
    deal_lookup = deals.selectExpr(
        "opportunity_id AS related_to_id", "false AS is_account", "account_id"
    )
    related_lookup = get_latest_per_key(
        account_lookup.unionByName(deal_lookup), "related_to_id", "is_account"
    )
    return join_skew_aware(tasks, related_lookup, "related_to_id", "task_id").select(
        *alias_expressions(
            activity_id="task_id",
            related_type="CASE is_account WHEN true THEN 'account' WHEN false THEN 'opportunity' ELSE 'none' END",
            account_id="account_id",
            opportunity_id="IF(NOT is_account, related_to_id, NULL)",
            contact_id="contact_id",
            owner_user_id="owner_user_id",
            activity_date_key=date_key("activity_date"),
            activity_type="task_type",
            subject="subject",
            status="task_status",
            priority="task_priority",
            duration_minutes="int(call_duration_in_seconds DIV 60)",
        )
    )


def get_latest_list_prices(pricebook: DataFrame, eligible: str) -> DataFrame:
    """Return ``product_id`` and ``list_price`` from each product's most recently loaded entry matching ``eligible``."""
    entries = pricebook.filter(eligible).select(
        "product2_id", "unit_price", "loaded_at", "id"
    )
    latest_entries = get_latest_per_key(entries, "product2_id", ["loaded_at", "id"])
    return latest_entries.selectExpr(
        "product2_id AS product_id", "unit_price AS list_price"
    )
