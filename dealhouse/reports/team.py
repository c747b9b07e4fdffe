"""Reports on sales reps and their activity. Inputs are staging models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions, sql_literal_list
from dealhouse.functions.dates import days_between
from dealhouse.models.rules import IS_COMPLETED, IS_OPEN, TASK_TYPES, WON_AMOUNT
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.hierarchy import roll_up_hierarchy
from dealhouse.operators.ordering import rank_per_key
from dealhouse.operators.skew import join_skew_aware


def build_rep_scorecard(
    users: DataFrame, deals: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Return each user's manager, deal counts, won revenue, completed tasks and revenue rank in their department."""
    managers = users.selectExpr(
        "user_id AS manager_user_id", "user_name AS manager_name"
    )
    deal_metrics = _aggregate_deals_by_owner(deals)
    task_metrics = (
        tasks.filter(IS_COMPLETED)
        .groupBy(*alias_expressions(user_id="owner_user_id"))
        .agg(*alias_expressions(completed_tasks="count(*)"))
    )
    scorecard = (
        join_skew_aware(users, managers, "manager_user_id", "user_id")
        .selectExpr(
            "user_id",
            "user_name AS full_name",
            "department",
            "is_active",
            "date(created_date) AS hire_date",
            "manager_name",
        )
        .join(deal_metrics, "user_id", "left")
        .join(task_metrics, "user_id", "left")
    )
    scorecard = fill_nulls_with_zero(
        scorecard, [*deal_metrics.columns, *task_metrics.columns]
    )
    ranked = rank_per_key(scorecard, "department", "-won_revenue", "user_id", "place")
    return ranked.selectExpr(*scorecard.columns, "int(place) AS department_rank")


def roll_up_team_totals(users: DataFrame, deals: DataFrame) -> DataFrame:
    """Roll up headcount, deal count and won revenue over each user and their direct and indirect reports."""
    deal_metrics = _aggregate_deals_by_owner(deals)
    user_metrics = fill_nulls_with_zero(
        users.join(deal_metrics, "user_id", "left"), deal_metrics.columns
    ).selectExpr(
        "user_id",
        "manager_user_id",
        "1L AS team_size",
        "total_deals AS team_deals",
        "won_revenue AS team_won_revenue",
    )
    totals = roll_up_hierarchy(
        user_metrics,
        "user_id",
        "manager_user_id",
        ["team_size", "team_deals", "team_won_revenue"],
    )
    return totals.withColumnRenamed("root", "top_user_id")


def aggregate_monthly_activity(users: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count tasks per user and month from the earliest to the latest activity date, filling gaps with zeros."""
    counts = (
        tasks.filter("activity_date IS NOT NULL")
        .groupBy(
            *alias_expressions(
                user_id="owner_user_id", month_start="trunc(activity_date, 'month')"
            )
        )
        .agg(
            *alias_expressions(
                task_count="count(*)", completed_tasks=f"count_if({IS_COMPLETED})"
            )
        )
    )
    month_bounds = tasks.selectExpr(
        "trunc(min(activity_date), 'month') AS first",
        "trunc(max(activity_date), 'month') AS last",
    )
    months = month_bounds.selectExpr(
        "transform(sequence(0, int(months_between(last, first))), n -> add_months(first, n))"
    )
    user_months = (
        users.select("user_id", months.scalar().alias("months"))
        .selectExpr("user_id", "posexplode(months) AS (month_index, month_start)")
        .selectExpr("user_id", "month_start", "month_index + 1 AS month_number")
    )
    return fill_nulls_with_zero(
        user_months.join(counts, ["user_id", "month_start"], "left"), counts.columns
    )


def correlate_activity_with_wins(deals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Correlate a deal's task count up to its close date with whether it was won, for each task type.

    Deals without tasks contribute zero to the task sums, so the Pearson coefficient is computed from overall deal
    counts and exact sums over the deals that have tasks. This avoids materializing the many zero-count rows.
    """
    closed_deals = deals.filter(
        "is_closed AND is_won IS NOT NULL AND close_date IS NOT NULL"
    )
    outcomes = closed_deals.selectExpr(
        "opportunity_id AS related_to_id", "close_date", "is_won"
    )
    task_sums = (
        join_skew_aware(
            tasks.filter(f"task_type IN ({sql_literal_list(TASK_TYPES)})"),
            outcomes,
            "related_to_id",
            "task_id",
            "inner",
        )
        .filter("activity_date <= close_date")
        .groupBy("task_type", "related_to_id", "is_won")
        .agg(*alias_expressions(n="CAST(count(*) AS decimal(14,0))"))
        .groupBy("task_type")
        .agg(
            *alias_expressions(
                active="count(*)",
                tasks="sum(n)",
                squares="sum(n * n)",
                won_tasks="sum(IF(is_won, n, 0))",
            )
        )
    )
    deal_counts = closed_deals.selectExpr(
        "count(*) AS deals", "count_if(is_won) AS won"
    ).selectExpr("*", f"explode(array({sql_literal_list(TASK_TYPES)})) AS task_type")
    return fill_nulls_with_zero(
        deal_counts.join(task_sums, "task_type", "left"), task_sums.columns
    ).selectExpr(
        "task_type",
        "deals AS deal_count",
        "active AS deals_with_activity",
        "try_divide(double(won_tasks), won) AS avg_tasks_won",
        "try_divide(double(tasks - won_tasks), deals - won) AS avg_tasks_lost",
        """try_divide(double(deals * won_tasks - tasks * won),
                      sqrt(double(deals * squares - tasks * tasks) * won * (deals - won))) AS correlation""",
    )


def find_stalled_deals(
    deals: DataFrame, tasks: DataFrame, as_of: date, max_idle_days: int = 90
) -> DataFrame:
    """Find open deals that are past their close date or have had no completed task for over ``max_idle_days``.

    For deals with no completed tasks, idle time is measured from the creation date.
    """
    last_activity = (
        tasks.filter(f"{IS_COMPLETED} AND activity_date <= DATE '{as_of}'")
        .groupBy(*alias_expressions(opportunity_id="related_to_id"))
        .agg(*alias_expressions(last_activity_date="max(activity_date)"))
    )
    aging_columns = {
        "days_idle": days_between(
            "coalesce(last_activity_date, date(created_date))", as_of
        ),
        "days_overdue": F.greatest(days_between("close_date", as_of), F.lit(0)),
    }
    return (
        deals.filter(IS_OPEN)
        .join(last_activity, "opportunity_id", "left")
        .withColumns(aging_columns)
        .filter(f"days_overdue > 0 OR days_idle > {max_idle_days}")
        .select(
            "opportunity_id",
            "owner_user_id",
            "stage_name",
            "amount",
            "close_date",
            "last_activity_date",
            *aging_columns,
        )
    )


def _aggregate_deals_by_owner(deals: DataFrame) -> DataFrame:
    return deals.groupBy(*alias_expressions(user_id="owner_user_id")).agg(
        *alias_expressions(
            total_deals="count(*)",
            won_deals="count_if(is_won)",
            won_revenue=f"sum({WON_AMOUNT})",
        )
    )
