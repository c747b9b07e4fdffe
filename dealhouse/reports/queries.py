"""Predefined reports over ``data_dir``, which is a warehouse root or a directory of raw Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models.calendar import CALENDAR_END, CALENDAR_START
from dealhouse.models.catalog import read_tables
from dealhouse.periods import FIRST_DAY
from dealhouse.reports import derived_fields, marketing, sales, team


def deals_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts, value, expected revenue and win rate per calendar quarter of the close date."""
    return sales.aggregate_deals_by_quarter(
        *read_tables(spark, data_dir, "stg_opportunities")
    )


def top_accounts_by_revenue(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top accounts by won revenue, with their deal counts and win rate."""
    return sales.get_top_accounts(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_accounts"), limit
    )


def bookings_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won revenue per fiscal quarter, with year-to-date totals. The fiscal year starts in February."""
    return sales.aggregate_fiscal_bookings(
        *read_tables(spark, data_dir, "stg_opportunities")
    )


def bookings_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return the date dimension with daily won deals and revenue, plus a null-date row for all other won deals."""
    return sales.aggregate_daily_bookings(
        *read_tables(spark, data_dir, "stg_opportunities"), start_date, end_date
    )


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly account and revenue retention, with cohorts based on each account's first won deal."""
    return sales.build_retention_cohorts(
        *read_tables(spark, data_dir, "stg_opportunities")
    )


def open_deals_by_stage_rep_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deal value by region, rep and stage, with subtotals and a grand total."""
    return sales.roll_up_open_deals(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_accounts")
    )


def win_rate_by_industry_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate by account industry and deal size."""
    return sales.compute_win_rates(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_accounts")
    )


def approx_deal_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of deal amounts per industry."""
    return sales.estimate_deal_size_percentiles(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_accounts")
    )


def stored_function_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue forecast, computed with a stored SQL function."""
    return sales.forecast_monthly_revenue(
        *read_tables(spark, data_dir, "stg_opportunities")
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list price, units and won revenue per product."""
    table_names = (
        "stg_products",
        "raw_pricebook_entries",
        "raw_opportunity_line_items",
        "stg_opportunities",
    )
    return sales.aggregate_product_sales(*read_tables(spark, data_dir, *table_names))


def account_deal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per account with its stages, largest deals and tags."""
    return sales.summarize_account_deals(
        *read_tables(spark, data_dir, "stg_opportunities")
    )


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's manager, deal counts, won revenue, completed tasks and department rank."""
    return team.build_rep_scorecard(
        *read_tables(spark, data_dir, "stg_users", "stg_opportunities", "stg_tasks")
    )


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal counts and won revenue rolled up the management hierarchy."""
    return team.roll_up_team_totals(
        *read_tables(spark, data_dir, "stg_users", "stg_opportunities")
    )


def rep_month_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly task counts per rep, including months with no activity."""
    return team.aggregate_monthly_activity(
        *read_tables(spark, data_dir, "stg_users", "stg_tasks")
    )


def activity_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each type of sales activity and winning a deal."""
    return team.correlate_activity_with_wins(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_tasks")
    )


def stalled_open_deals(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_DAY
) -> DataFrame:
    """Return open deals that are overdue or have no recent activity, for their owners to follow up on."""
    return team.find_stalled_deals(
        *read_tables(spark, data_dir, "stg_opportunities", "stg_tasks"), as_of
    )


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns ranked by expected ROI, with cost efficiency and budget variance."""
    return marketing.compute_campaign_roi(
        *read_tables(spark, data_dir, "dim_campaigns")
    )


def campaign_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost, members and responses rolled up from child campaigns to all their ancestors."""
    return marketing.roll_up_campaigns(
        *read_tables(spark, data_dir, "stg_campaigns", "stg_campaign_members")
    )


def campaign_last_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return won revenue attributed to the last campaign that one of the account's contacts responded to."""
    table_names = ("stg_opportunities", "stg_contacts", "stg_campaign_members")
    return marketing.attribute_last_touch_revenue(
        *read_tables(spark, data_dir, *table_names)
    )


def lead_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response, conversion and won-deal funnel per monthly lead cohort and source."""
    table_names = ("stg_leads", "stg_campaign_members", "stg_opportunities")
    return marketing.build_lead_funnel(*read_tables(spark, data_dir, *table_names))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of people reached per campaign type and quarter."""
    return marketing.estimate_campaign_reach(
        *read_tables(spark, data_dir, "stg_campaigns", "stg_campaign_members")
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engaged contacts segmented by whether they were reached by marketing, sales or both."""
    return marketing.compute_engagement_overlap(
        *read_tables(spark, data_dir, "stg_campaign_members", "stg_tasks")
    )


def deal_date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return period boundaries, date differences and renewal dates for each deal."""
    return derived_fields.derive_deal_date_fields(
        *read_tables(spark, data_dir, "raw_opportunities")
    )


def lead_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email domains, phone suffixes, hashes and typed values derived from free-text lead fields."""
    return derived_fields.derive_lead_text_fields(
        *read_tables(spark, data_dir, "raw_leads")
    )
