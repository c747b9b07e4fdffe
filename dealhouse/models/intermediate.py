"""Intermediate models: deals, contacts and campaigns enriched from the other staging models.

Child rows are aggregated before they are joined, so each model keeps exactly one row per entity.
"""

from datetime import date

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import days_between
from dealhouse.functions.numbers import percent, ratio, weighted_revenue
from dealhouse.models import rules
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.skew import join_skew_aware

ACCOUNT_FIELDS = ("account_name", "industry", "account_type")
OWNER_FIELDS = (
    "user_name AS owner_name",
    "email AS owner_email",
    "department AS owner_department",
)


def with_deal_measures(deals: DataFrame, as_of: date) -> DataFrame:
    """Add measures derived from each deal's own columns. Both durations are computed for open and closed deals."""
    return deals.withColumns(
        {
            "deal_age_days": days_between("created_date", as_of),
            "sales_cycle_days": days_between("created_date", "close_date"),
            "expected_revenue": weighted_revenue(),
            "stage_category": rules.stage_category(),
            "deal_status": rules.deal_status(),
        }
    )


def enhance_opportunities(
    deals: DataFrame, accounts: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per deal with its account, owner and measures.

    Unmatched account and owner ids are set to null, so the fact table has no orphaned foreign keys.
    """
    account_lookup = accounts.selectExpr(
        "account_id", "account_id AS known_account_id", *ACCOUNT_FIELDS
    )
    owner_lookup = users.selectExpr(
        "user_id AS owner_user_id", "user_id AS known_owner_id", *OWNER_FIELDS
    )
    with_account = join_skew_aware(
        deals, account_lookup, "account_id", "opportunity_id"
    )
    with_owner = join_skew_aware(
        with_account, owner_lookup, "owner_user_id", "opportunity_id"
    )
    enhanced = with_owner.selectExpr(
        "opportunity_id",
        "opportunity_name",
        "stage_name",
        "amount",
        "probability",
        "close_date",
        "is_closed",
        "is_won",
        "lead_source",
        "opportunity_type",
        "created_date",
        "loaded_at",
        "known_account_id AS account_id",
        *ACCOUNT_FIELDS,
        "known_owner_id AS owner_user_id",
        "owner_name",
        "owner_email",
        "owner_department",
    )
    return with_deal_measures(enhanced, as_of).withColumnRenamed(
        "created_date", "opportunity_created_date"
    )


def aggregate_task_metrics(tasks: DataFrame) -> DataFrame:
    """Aggregate task metrics per contact. Call durations are summed across all task types."""
    metrics = alias_expressions(
        total_tasks="count(*)",
        completed_tasks=f"count_if({rules.IS_COMPLETED})",
        call_tasks="count_if(task_type = 'Call')",
        email_tasks="count_if(task_type = 'Email')",
        last_activity_date="max(activity_date)",
        total_call_duration_seconds="sum(call_duration_in_seconds)",
    )
    return tasks.filter("contact_id IS NOT NULL").groupBy("contact_id").agg(*metrics)


def aggregate_deal_metrics(deals: DataFrame, key: str = "account_id") -> DataFrame:
    """Aggregate deal counts and value per ``key``. The latest close date may be an open deal's expected close date."""
    metrics = alias_expressions(
        total_opportunities="count(*)",
        won_opportunities="count_if(is_won)",
        lost_opportunities=f"count_if({rules.IS_LOST})",
        total_opportunity_value="sum(amount)",
        won_opportunity_value=f"sum({rules.WON_AMOUNT})",
        most_recent_close_date="max(close_date)",
    )
    return deals.filter(f"{key} IS NOT NULL").groupBy(key).agg(*metrics)


def contact_deal_links(
    contacts: DataFrame, deals: DataFrame, tasks: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return distinct contact-deal pairs linked by a task or converted lead, where both records exist."""
    task_links = tasks.selectExpr("contact_id", "related_to_id AS opportunity_id")
    lead_links = leads.filter("is_converted").select(
        "converted_contact_id", "converted_opportunity_id"
    )
    links = task_links.union(lead_links).dropna().distinct()
    matched_links = join_skew_aware(
        links,
        deals.select("opportunity_id"),
        "opportunity_id",
        "contact_id",
        "left_semi",
    )
    return join_skew_aware(
        matched_links,
        contacts.select("contact_id"),
        "contact_id",
        "opportunity_id",
        "left_semi",
    )


def aggregate_contact_deal_metrics(
    contacts: DataFrame, deals: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate deal metrics for every contact via ``links``. A deal is fully attributed to each linked contact."""
    deal_metrics = aggregate_deal_metrics(
        join_skew_aware(links, deals, "opportunity_id", "contact_id", "inner"),
        key="contact_id",
    )
    joined = fill_nulls_with_zero(
        contacts.select("contact_id").join(deal_metrics, "contact_id", "left"),
        deal_metrics.columns,
    )
    return joined.withColumn(
        "win_rate", percent("won_opportunities", "total_opportunities", on_zero=0)
    )


def enrich_contacts(
    contacts: DataFrame,
    accounts: DataFrame,
    tasks: DataFrame,
    deals: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per contact with its account, task metrics and account-level deal metrics.

    Deals have no contact id, so all contacts of an account share the same deal metrics. Never sum them across contacts.
    """
    task_metrics = aggregate_task_metrics(tasks)
    deal_metrics = aggregate_deal_metrics(deals)
    # Use a full outer join to keep deal metrics for account ids that have no matching account.
    account_lookup = accounts.selectExpr(
        "account_id", "account_id AS known_account_id", *ACCOUNT_FIELDS
    )
    accounts_with_metrics = account_lookup.join(deal_metrics, "account_id", "full")
    metric_columns = [*task_metrics.columns[1:], *deal_metrics.columns[1:]]
    joined = (
        join_skew_aware(contacts, accounts_with_metrics, "account_id", "contact_id")
        .join(task_metrics, "contact_id", "left")
        .selectExpr(
            "contact_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "title",
            "department",
            "lead_source",
            "created_date AS contact_created_date",
            "loaded_at",
            "known_account_id AS account_id",
            *ACCOUNT_FIELDS,
            *metric_columns,
        )
    )
    return fill_nulls_with_zero(joined, metric_columns).withColumns(
        {
            "task_completion_rate": percent(
                "completed_tasks", "total_tasks", on_zero=0
            ),
            "win_rate": percent("won_opportunities", "total_opportunities", on_zero=0),
            "contact_age_days": days_between("contact_created_date", as_of),
            "days_since_last_activity": days_between("last_activity_date", as_of),
            "engagement_level": rules.engagement_level(
                "total_tasks", "total_opportunities"
            ),
        }
    )


def aggregate_member_metrics(
    members: DataFrame, count_statuses: bool = False
) -> DataFrame:
    """Aggregate member metrics per campaign id, without deduplicating people who were added more than once.

    ``count_statuses`` adds ``unique_statuses``, which requires a second shuffle and is unsupported in streaming.
    """
    metrics = alias_expressions(
        total_members="count(*)",
        responded_members="count_if(has_responded)",
        contact_members="count(contact_id)",
        lead_members="count(lead_id)",
        most_recent_member_date="max(created_date)",
    )
    if count_statuses:
        metrics += alias_expressions(unique_statuses="count(DISTINCT member_status)")
    return members.groupBy("campaign_id").agg(*metrics)


def compute_campaign_performance(
    campaigns: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per campaign, including deleted ones, with member metrics, ratios and performance category.

    Ratios with a zero denominator are set to 0.
    """
    member_metrics = aggregate_member_metrics(members)
    campaign_attributes = campaigns.selectExpr(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "campaign_status",
        "start_date",
        "end_date",
        "expected_revenue",
        "budgeted_cost",
        "actual_cost",
        "number_sent",
        "is_active",
        "created_date AS campaign_created_date",
        "loaded_at",
    )
    measures = {
        "response_rate": percent("responded_members", "total_members", on_zero=0),
        "member_to_sent_ratio": percent("total_members", "number_sent", on_zero=0),
        "cost_per_member": ratio("actual_cost", "total_members", on_zero=0),
        "cost_per_response": ratio("actual_cost", "responded_members", on_zero=0),
        "expected_roi_percent": percent(
            "expected_revenue - actual_cost", "actual_cost", on_zero=0
        ),
        "campaign_duration_days": days_between("start_date", "end_date"),
        "days_since_start": days_between("start_date", as_of),
    }
    return (
        fill_nulls_with_zero(
            campaign_attributes.join(member_metrics, "campaign_id", "left"),
            member_metrics.columns,
        )
        .withColumns(measures)
        .withColumn(
            "performance_category",
            rules.performance_category("responded_members", "response_rate"),
        )
    )
