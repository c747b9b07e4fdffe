"""Campaign and lead reports. Inputs are staging models unless otherwise noted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import period_start
from dealhouse.functions.numbers import MONEY_TOTAL, percent, ratio, total
from dealhouse.models.intermediate import aggregate_member_metrics
from dealhouse.models.rules import IS_COMPLETED
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.hierarchy import roll_up_hierarchy
from dealhouse.operators.skew import join_skew_aware
from dealhouse.operators.timelines import as_of_join


def compute_campaign_roi(campaigns: DataFrame) -> DataFrame:
    """Compute expected ROI for campaigns with positive spend, sorted by ROI descending.

    ``campaigns`` is the campaign dimension. Unlike in the dimension, a ratio with a zero denominator is null, so a
    campaign with no members does not report a cost per member of zero.
    """
    return (
        campaigns.filter("actual_cost > 0")
        .select(
            "campaign_id",
            "campaign_name",
            "campaign_type",
            "campaign_status",
            "start_date",
            "end_date",
            "campaign_duration_days",
            "total_members",
            "responded_members",
            "response_rate",
            "budgeted_cost",
            "actual_cost",
            "expected_revenue",
            *alias_expressions(
                expected_profit="expected_revenue - actual_cost",
                roi_percent=percent("expected_revenue - actual_cost", "actual_cost"),
                cost_per_member=ratio("actual_cost", "total_members"),
                cost_per_response=ratio("actual_cost", "responded_members"),
                performance_category="performance_category",
                budget_variance="actual_cost - budgeted_cost",
                budget_variance_pct=percent(
                    "actual_cost - budgeted_cost", "budgeted_cost"
                ),
            ),
        )
        .orderBy(F.desc_nulls_last("roi_percent"), "campaign_id")
    )


def roll_up_campaigns(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Sum cost, members and responses over each campaign and all its descendants."""
    campaign_metrics = campaigns.join(
        aggregate_member_metrics(members), "campaign_id", "left"
    ).selectExpr(
        "campaign_id",
        "parent_campaign_id",
        "1L AS family_size",
        f"CAST(actual_cost AS {MONEY_TOTAL}) AS family_cost",
        "total_members AS family_members",
        "responded_members AS family_responses",
    )
    measures = campaign_metrics.columns[2:]
    totals = roll_up_hierarchy(
        fill_nulls_with_zero(campaign_metrics, measures),
        "campaign_id",
        "parent_campaign_id",
        measures,
    )
    return totals.withColumnRenamed("root", "root_campaign_id")


def attribute_last_touch_revenue(
    deals: DataFrame, contacts: DataFrame, members: DataFrame
) -> DataFrame:
    """Sum won revenue per campaign, attributing each deal to its account's latest response as of deal creation.

    Ties are broken by the lowest campaign ID. Deals with no matching response are grouped under a null campaign ID.
    """
    responses = members.filter(
        "has_responded AND campaign_id IS NOT NULL AND created_date IS NOT NULL"
    )
    contact_accounts = contacts.filter("account_id IS NOT NULL").select(
        "contact_id", "account_id"
    )
    touchpoints = (
        join_skew_aware(
            responses, contact_accounts, "contact_id", "campaign_member_id", "inner"
        )
        .groupBy("account_id", "created_date")
        .agg(*alias_expressions(campaign_id="min(campaign_id)"))
    )
    won_deals = deals.filter("is_won").select(
        "opportunity_id", "account_id", "created_date", "amount"
    )
    return (
        as_of_join(
            won_deals, touchpoints, "account_id", "created_date", "opportunity_id"
        )
        .groupBy("campaign_id")
        .agg(
            *alias_expressions(
                won_deals="count(*)",
                account_count="count(DISTINCT account_id)",
                won_revenue=total("amount"),
            )
        )
    )


def build_lead_funnel(
    leads: DataFrame, members: DataFrame, deals: DataFrame
) -> DataFrame:
    """Count leads at each funnel stage (responded, converted, deal created, won) by creation month and source."""
    responders = (
        members.filter("has_responded AND lead_id IS NOT NULL")
        .select("lead_id", "has_responded")
        .distinct()
    )
    deal_outcomes = deals.selectExpr(
        "opportunity_id AS converted_opportunity_id", "true AS has_deal", "is_won"
    )
    measures = alias_expressions(
        lead_count="count(*)",
        responded_leads="count_if(has_responded)",
        converted_leads="count_if(is_converted)",
        leads_with_deal="count_if(is_converted AND has_deal)",
        leads_won="count_if(is_converted AND is_won)",
        conversion_pct=percent("count_if(is_converted)", "count(*)"),
        avg_days_to_convert="avg(datediff(converted_date, created_date)) FILTER (WHERE is_converted)",
    )
    return (
        join_skew_aware(leads, deal_outcomes, "converted_opportunity_id", "lead_id")
        .join(responders, "lead_id", "left")
        .groupBy(
            period_start("created_date", "month").alias("cohort_month"), "lead_source"
        )
        .agg(*measures)
    )


def estimate_campaign_reach(
    campaigns: DataFrame, members: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct people reached per campaign type and quarter, per type, and overall.

    Members are aggregated in one pass into a HyperLogLog sketch per type and quarter, and the higher rollup levels
    merge those sketches. At 14 bits of precision the standard error is 0.8%.
    """
    identified_members = members.selectExpr(
        "*", "coalesce(contact_id, lead_id) AS person"
    ).filter("person IS NOT NULL")
    group_columns = ["campaign_type", "quarter_start"]
    rollup_exprs = alias_expressions(
        grain="array('quarter', 'type', 'total')[bit_count(grouping_id())]",
        member_count="sum(members)",
        people_reached="hll_sketch_estimate(hll_union_agg(people))",
    )
    return (
        join_skew_aware(
            identified_members,
            campaigns.select("campaign_id", "campaign_type"),
            "campaign_id",
            "campaign_member_id",
        )
        .withColumn("quarter_start", period_start("created_date", "quarter"))
        .groupBy(*group_columns)
        .agg(
            *alias_expressions(
                members="count(*)",
                people=f"hll_sketch_agg(xxhash64(person), {precision_bits})",
            )
        )
        .rollup(*group_columns)
        .agg(*rollup_exprs)
        .select("grain", *group_columns, "member_count", "people_reached")
    )


def compute_engagement_overlap(members: DataFrame, tasks: DataFrame) -> DataFrame:
    """Segment contacts by whether they responded to marketing, had a completed sales task, or both.

    Aggregating the union of the two sets yields their intersection and both differences in a single shuffle.
    """
    marketing_contacts = members.filter("has_responded").selectExpr(
        "contact_id", "true AS by_marketing"
    )
    sales_contacts = tasks.filter(IS_COMPLETED).selectExpr(
        "contact_id", "false AS by_marketing"
    )
    segment = """CASE WHEN bool_and(by_marketing) THEN 'marketing_only'
                      WHEN bool_or(by_marketing) THEN 'both' ELSE 'sales_only' END"""
    engaged_contacts = marketing_contacts.unionByName(sales_contacts).filter(
        "contact_id IS NOT NULL"
    )
    return engaged_contacts.groupBy("contact_id").agg(
        *alias_expressions(segment=segment)
    )
