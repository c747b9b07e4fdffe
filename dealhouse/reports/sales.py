"""Reports on deals. Inputs are staging models unless noted otherwise.

Deals are pre-aggregated per account before joining to accounts, so large accounts do not skew the join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.arrays import append_to_array
from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import (
    days_between,
    fiscal_quarter,
    fiscal_year,
    period_start,
    year_quarter,
)
from dealhouse.functions.numbers import (
    MONEY_TOTAL,
    WEIGHTED_TOTAL,
    percent,
    total,
    weighted_revenue,
)
from dealhouse.models.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
    with_planning_columns,
)
from dealhouse.models.marts import get_latest_list_prices
from dealhouse.models.rules import IS_LOST, IS_OPEN, WON_AMOUNT
from dealhouse.models.stored_functions import WEIGHTED_REVENUE
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.lists import aggregate_ordered_list
from dealhouse.operators.skew import join_skew_aware

_AVERAGE_AMOUNT = "try_divide(double(sum(amount)), count(amount))"


def aggregate_deals_by_quarter(
    deals: DataFrame, start_date: date = CALENDAR_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Aggregate deal counts, value and win rate by close quarter. Deals outside the date range get a null quarter."""
    quarter = F.when(
        F.col("close_date").between(start_date, end_date), year_quarter("close_date")
    )
    measures = alias_expressions(
        total_opportunities="count(*)",
        won_count="count_if(is_won)",
        lost_count=f"count_if({IS_LOST})",
        open_count=f"count_if({IS_OPEN})",
        total_deal_value="sum(amount)",
        total_expected_revenue=F.sum(weighted_revenue()),
        avg_deal_size=_AVERAGE_AMOUNT,
        avg_sales_cycle_days=F.avg(days_between("created_date", "close_date")),
        win_rate_pct=percent("count_if(is_won)", "count_if(is_closed)"),
    )
    return (
        deals.groupBy(quarter.alias("year_quarter"))
        .agg(*measures)
        .orderBy(F.asc_nulls_last("year_quarter"))
    )


def get_top_accounts(
    deals: DataFrame, accounts: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top accounts by won revenue. Null revenue sorts first so that missing data is visible."""
    measures = alias_expressions(
        total_opportunities="count(*)",
        won_opportunities="count_if(is_won)",
        lost_opportunities=f"count_if({IS_LOST})",
        open_opportunities=f"count_if({IS_OPEN})",
        total_deal_value="sum(amount)",
        total_revenue="sum(IF(is_won, amount, 0))",
        avg_deal_size=_AVERAGE_AMOUNT,
        closed="count_if(is_closed)",
    )
    return (
        accounts.select("account_id", "account_name", "industry", "account_type")
        .join(deals.groupBy("account_id").agg(*measures), "account_id")
        .orderBy(F.desc_nulls_first("total_revenue"), "account_id")
        .limit(limit)
        .withColumn("win_rate_pct", percent("won_opportunities", "closed"))
        .drop("closed")
    )


def aggregate_fiscal_bookings(deals: DataFrame) -> DataFrame:
    """Aggregate won revenue by fiscal quarter, with a fiscal year-to-date total."""
    running_total = (
        "sum(bookings) OVER (PARTITION BY fiscal_year ORDER BY fiscal_quarter)"
    )
    return (
        deals.filter("is_won AND close_date IS NOT NULL")
        .groupBy(
            *alias_expressions(
                fiscal_year=fiscal_year("close_date"),
                fiscal_quarter=fiscal_quarter("close_date"),
            )
        )
        .agg(*alias_expressions(won_deals="count(*)", bookings=total("amount")))
        .selectExpr("*", f"CAST({running_total} AS {MONEY_TOTAL}) AS bookings_to_date")
    )


def aggregate_daily_bookings(
    deals: DataFrame, start_date: date = CALENDAR_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Aggregate won deals for every day in the range, to show weekday, holiday and period-end patterns.

    Any won deals with a null or out-of-range close date are grouped into one extra row with a null date.
    """
    calendar = with_planning_columns(
        build_date_dimension(deals.sparkSession, start_date, end_date)
    )
    booking_date = f"IF(close_date BETWEEN DATE '{start_date}' AND DATE '{end_date}', close_date, NULL)"
    daily_bookings = (
        deals.filter("is_won")
        .groupBy(*alias_expressions(date_day=booking_date))
        .agg(*alias_expressions(won_deals="count(*)", bookings="sum(amount)"))
    )
    return fill_nulls_with_zero(
        calendar.join(daily_bookings, "date_day", "full"), daily_bookings.columns
    )


def build_retention_cohorts(deals: DataFrame) -> DataFrame:
    """Compute quarterly account and revenue retention relative to each cohort's first quarter.

    An account's cohort is the quarter of its first won deal. Won deals with a null account or close date are grouped
    into one row with only a deal count and revenue.
    """
    has_cohort_keys = "account_id IS NOT NULL AND close_date IS NOT NULL"
    group_keys = alias_expressions(
        account=f"IF({has_cohort_keys}, account_id, NULL)",
        won_in=f"IF({has_cohort_keys}, trunc(close_date, 'quarter'), NULL)",
    )
    cohort_metrics = (
        deals.filter("is_won")
        .groupBy(*group_keys)
        .agg(*alias_expressions(deals="count(*)", amount="sum(amount)"))
        .selectExpr("*", "min(won_in) OVER (PARTITION BY account) AS cohort_quarter")
        .groupBy(
            "cohort_quarter",
            *alias_expressions(
                quarters_since="int(months_between(won_in, cohort_quarter) / 3)"
            ),
        )
        .agg(
            *alias_expressions(
                won_deals="sum(deals)",
                revenue=total("amount"),
                active_accounts="nullif(count(account), 0)",
            )
        )
    )
    cohort_window = Window.partitionBy("cohort_quarter").orderBy("quarters_since")
    cohort_size = F.first("active_accounts").over(cohort_window)
    initial_revenue = F.first(F.expr("IF(quarters_since = 0, revenue, NULL)")).over(
        cohort_window
    )
    return cohort_metrics.withColumns(
        {
            "cohort_accounts": cohort_size,
            "account_retention_pct": percent("active_accounts", cohort_size),
            "revenue_retention_pct": percent(
                "revenue", initial_revenue, data_type="decimal(29,2)"
            ),
        }
    )


def roll_up_open_deals(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up open deals by region, rep and stage. ``grain`` identifies the subtotal and grand total rows."""
    per_account = (
        deals.filter(IS_OPEN)
        .groupBy("account_id", "owner_user_id", "stage_name")
        .agg(
            *alias_expressions(
                deals="count(*)",
                amount="sum(amount)",
                weighted=F.sum(weighted_revenue()),
            )
        )
        .join(
            accounts.selectExpr("account_id", "billing_state AS region"),
            "account_id",
            "left",
        )
    )
    # A rollup over empty input has no grand total row, so add a zero-count placeholder.
    placeholder_row = deals.sparkSession.sql("SELECT 0L AS deals")
    levels = ["region", "owner_user_id", "stage_name"]
    measures = alias_expressions(
        grain="array('stage', 'rep', 'region', 'total')[bit_count(grouping_id())]",
        open_deals="sum(deals)",
        open_value=total("amount"),
        expected_revenue=total("weighted", WEIGHTED_TOTAL),
    )
    return (
        per_account.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(*measures)
        .filter("open_deals > 0 OR grain = 'total'")
        .select("grain", *levels, "open_deals", "open_value", "expected_revenue")
    )


def compute_win_rates(
    deals: DataFrame,
    accounts: DataFrame,
    medium_threshold: int = 10_000,
    large_threshold: int = 100_000,
) -> DataFrame:
    """Compute the win rate of closed deals by account industry and deal size band."""
    size_band = f"""CASE WHEN amount < {medium_threshold} THEN 'small' WHEN amount < {large_threshold} THEN 'medium'
                         WHEN amount IS NOT NULL THEN 'large' ELSE 'unknown' END"""
    return (
        deals.filter("is_closed")
        .groupBy("account_id", *alias_expressions(size_band=size_band))
        .agg(
            *alias_expressions(
                closed="count(*)", won="count_if(is_won)", revenue=f"sum({WON_AMOUNT})"
            )
        )
        .join(accounts.select("account_id", "industry"), "account_id", "left")
        .groupBy("industry", "size_band")
        .agg(
            *alias_expressions(
                closed_deals="sum(closed)",
                won_deals="sum(won)",
                won_revenue=total("revenue"),
            )
        )
        .withColumn("win_rate_pct", percent("won_deals", "closed_deals"))
    )


def estimate_deal_size_percentiles(
    deals: DataFrame, accounts: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 deal amounts per industry, with a relative rank error of about ``1 / accuracy``.

    Quantile sketches are merged across tasks, which avoids sorting an industry's amounts in a single partition.
    """
    deals_with_amount = deals.filter("amount IS NOT NULL")
    measures = alias_expressions(
        deal_count="count(*)",
        min_amount="min(amount)",
        max_amount="max(amount)",
        p=f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy})",
    )
    return (
        join_skew_aware(
            deals_with_amount,
            accounts.select("account_id", "industry"),
            "account_id",
            "opportunity_id",
        )
        .groupBy("industry")
        .agg(*measures)
        .selectExpr(
            "industry",
            "deal_count",
            "min_amount",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_amount",
        )
    )


def forecast_monthly_revenue(deals: DataFrame) -> DataFrame:
    """Sum probability-weighted open deal value by close month, using the stored ``weighted_revenue`` function."""
    WEIGHTED_REVENUE.register(deals.sparkSession)
    measures = alias_expressions(
        open_deals="count(*)",
        unvalued_deals="count_if(value IS NULL)",
        forecast=total("value", WEIGHTED_TOTAL),
    )
    return (
        deals.filter(IS_OPEN)
        .selectExpr(
            "close_date", f"{WEIGHTED_REVENUE.name}(amount, probability) AS value"
        )
        .groupBy(period_start("close_date", "month").alias("close_month"))
        .agg(*measures)
    )


def aggregate_product_sales(
    products: DataFrame, pricebook: DataFrame, line_items: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return list price, line item count, won units and won revenue per product.

    ``pricebook`` and ``line_items`` are raw tables.
    """
    won_deals = deals.filter("is_won").select("opportunity_id", "is_won")
    measures = alias_expressions(
        line_count="sum(lines)",
        won_deals="count_if(is_won)",
        won_quantity="sum(IF(is_won, quantity, NULL))",
        won_revenue=total("IF(is_won, revenue, NULL)"),
    )
    per_deal = line_items.groupBy(
        "opportunity_id", *alias_expressions(product_id="product2_id")
    ).agg(
        *alias_expressions(
            lines="count(*)", quantity="sum(quantity)", revenue="sum(total_price)"
        )
    )
    sales = (
        join_skew_aware(per_deal, won_deals, "opportunity_id", "product_id")
        .groupBy("product_id")
        .agg(*measures)
    )
    joined = (
        products.select("product_id", "product_name", "product_family")
        .join(
            get_latest_list_prices(
                pricebook, eligible="is_active AND unit_price IS NOT NULL"
            ),
            "product_id",
            "left",
        )
        .join(sales, "product_id", "left")
    )
    return fill_nulls_with_zero(joined, sales.columns)


def summarize_account_deals(deals: DataFrame, top_n: int = 5) -> DataFrame:
    """Summarize each account's deals in one row. The collected sets hold picklist values, so they stay small."""
    deals = deals.filter("account_id IS NOT NULL")
    sort_order = [F.desc_nulls_last("amount"), F.asc("opportunity_id")]
    top_deal_names = aggregate_ordered_list(
        deals, "account_id", "opportunity_name", sort_order, top_n, "top_deal_names"
    )
    summary = deals.groupBy("account_id").agg(
        *alias_expressions(
            stages="sort_array(collect_set(stage_name))",
            any_won="bool_or(is_won)",
            sample_owner_id="min(owner_user_id)",
            tags="concat(sort_array(collect_set(opportunity_type)), sort_array(collect_set(lead_source)))",
        )
    )
    return summary.join(top_deal_names, "account_id").select(
        "account_id",
        *alias_expressions(
            stage_count="bigint(size(stages))",
            any_won="any_won",
            sample_owner_id="sample_owner_id",
            stage_list="IF(size(stages) > 0, array_join(stages, ','), NULL)",
            top_deal_names="top_deal_names",
            tags=F.when(F.col("any_won"), append_to_array("tags", "'won'")).otherwise(
                F.col("tags")
            ),
        ),
    )
