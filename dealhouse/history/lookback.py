"""Point-in-time views of deals and accounts, reconstructed from their full state history.

State rows have ``id``, ``last_modified_date`` and ``load_order``, and may be unordered or duplicated. States,
including late-arriving ones, are ordered by modification time; on ties, the most recently loaded row is kept.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import days_between, end_of_day
from dealhouse.functions.numbers import (
    MONEY_TOTAL,
    WEIGHTED_TOTAL,
    percent,
    total,
    weighted_revenue,
)
from dealhouse.loading.states import deduplicate_dated_states
from dealhouse.operators.ordering import with_sequence_columns, get_latest_per_key
from dealhouse.operators.series import generate_date_range
from dealhouse.operators.skew import materialize_if_large, get_shuffle_partitions
from dealhouse.operators.timelines import as_of_join, collapse_consecutive_states
from dealhouse.sources.scratch import checkpoint

_TIMESTAMP_COLUMN = "last_modified_date"


def versions(states: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Build a gap-free SCD Type 2 history per ``id``, with a new version whenever a tracked column changes."""
    return collapse_consecutive_states(
        deduplicate_dated_states(states), "id", _TIMESTAMP_COLUMN, tracked_columns
    ).selectExpr(
        "id",
        "int(run_number) AS version_number",
        *tracked_columns,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def compute_stage_durations(deal_states: DataFrame, as_of: date) -> DataFrame:
    """Return each deal's contiguous stage intervals with the next stage. The last one is measured up to ``as_of``."""
    return collapse_consecutive_states(
        deduplicate_dated_states(deal_states), "id", _TIMESTAMP_COLUMN, ["stage_name"]
    ).select(
        *alias_expressions(
            opportunity_id="id",
            stay_number="int(run_number)",
            stage_name="stage_name",
            entered_at="valid_from",
            left_at="valid_to",
            next_stage="next_run.stage_name",
            days_in_stage=days_between(
                "valid_from", f"coalesce(date(valid_to), DATE '{as_of}')"
            ),
        )
    )


def compute_stage_transitions(stage_durations: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_stage_durations` output into count, average days and share of exits per transition."""
    transitions = (
        stage_durations.filter("left_at IS NOT NULL")
        .groupBy("stage_name", "next_stage")
        .agg(
            *alias_expressions(moves="count(*)", avg_days_in_stage="avg(days_in_stage)")
        )
    )
    return transitions.withColumn(
        "share_of_exits_pct",
        percent("moves", "sum(moves) OVER (PARTITION BY stage_name)"),
    )


def summarize_close_date_changes(deal_states: DataFrame) -> DataFrame:
    """Summarize slippage for deals whose close date changed: times pushed out, times pulled in and net days slipped."""
    states_with_close_date = materialize_if_large(
        deduplicate_dated_states(deal_states).filter("close_date IS NOT NULL"), "states"
    )
    aggregations = alias_expressions(
        first_close_date="min_by(close_date, position)",
        last_close_date="max_by(following, position)",
        times_pushed="count_if(following > close_date)",
        times_pulled="count_if(following < close_date)",
        days_slipped="sum(datediff(following, close_date))",
    )
    changes = with_sequence_columns(
        states_with_close_date, "id", _TIMESTAMP_COLUMN, "close_date"
    ).filter("following != close_date")
    return changes.groupBy(*alias_expressions(opportunity_id="id")).agg(*aggregations)


def build_daily_deal_states(
    deal_states: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build end-of-day deal snapshots: one row per day while a deal is open, otherwise only on days it was modified."""
    state_intervals = _states_as_of_days(deal_states, start_date, end_date, step=1)
    snapshot_intervals = state_intervals.filter(
        f"NOT is_closed OR date({_TIMESTAMP_COLUMN}) = held_from"
    )
    # Repartition explicitly, or Spark would size tasks by the small input rather than the exploded daily rows.
    return snapshot_intervals.repartition(
        get_shuffle_partitions(snapshot_intervals), "id", "held_from"
    ).select(
        *alias_expressions(
            opportunity_id="id",
            snapshot_date="explode(sequence(held_from, IF(NOT is_closed, held_until, held_from)))",
            stage_name="stage_name",
            amount="amount",
            expected_revenue=weighted_revenue(),
            close_date="close_date",
            is_closed="is_closed",
        )
    )


def summarize_weekly_open_deals(
    deal_states: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return open deal count and value at the end of each Sunday in the range, with the week-over-week change."""
    first_sunday = start_date + timedelta(days=6 - start_date.weekday())
    weekly_open_deals = (
        _states_as_of_days(deal_states, first_sunday, end_date, step=7)
        .filter("NOT is_closed")
        .selectExpr(
            "*", "explode(sequence(held_from, held_until, INTERVAL 7 DAYS)) AS week_end"
        )
    )
    # Add a placeholder row per Sunday so that weeks with no open deals still appear.
    sundays = (
        generate_date_range(deal_states.sparkSession, start_date, end_date)
        .filter("weekday(date_day) = 6")
        .toDF("week_end")
    )
    weekly_totals = (
        weekly_open_deals.unionByName(sundays, allowMissingColumns=True)
        .groupBy("week_end")
        .agg(
            *alias_expressions(
                open_deals="count(id)",
                open_value=total("amount"),
                expected_revenue=total(weighted_revenue(), WEIGHTED_TOTAL),
            )
        )
    )
    # Only one row per week remains, so an unpartitioned window is safe.
    return (
        weekly_totals.withColumn(
            "week_before", F.lag("open_value").over(Window.orderBy("week_end"))
        )
        .withColumn(
            "value_change", F.expr(f"CAST(open_value - week_before AS {MONEY_TOTAL})")
        )
        .withColumn("value_change_pct", percent("value_change", "week_before"))
        .drop("week_before")
    )


def compute_weekly_movements(deal_states: DataFrame) -> DataFrame:
    """Return the deal count and week-over-week change in open value per week (ending Sunday) and movement type.

    A deal can change only in a week with a state record, so each such week is compared with the deal's previous one.
    """
    states_with_week = deal_states.filter(
        f"{_TIMESTAMP_COLUMN} IS NOT NULL"
    ).selectExpr(
        "*",
        f"date_add(date({_TIMESTAMP_COLUMN}), 6 - weekday({_TIMESTAMP_COLUMN})) AS week_end",
        "is_closed <=> false AS is_open",
        "IF(NOT is_closed, coalesce(amount, 0), 0) AS value",
    )
    deal_window = Window.partitionBy("id").orderBy("week_end")
    weekly_changes = get_latest_per_key(
        states_with_week, ["id", "week_end"], [_TIMESTAMP_COLUMN, "load_order"]
    ).withColumns(
        {
            "was_open": F.lag("is_open").over(deal_window),
            "change": F.col("value") - F.zeroifnull(F.lag("value").over(deal_window)),
        }
    )
    movement_expr = """
        CASE WHEN is_open THEN CASE WHEN was_open IS NULL THEN 'added' WHEN NOT was_open THEN 'reopened'
                                    WHEN change > 0 THEN 'increased' WHEN change < 0 THEN 'decreased' END
             WHEN was_open THEN CASE WHEN is_won THEN 'won' WHEN is_closed AND NOT is_won THEN 'lost' ELSE 'unknown' END
        END"""
    movements = weekly_changes.select(
        "week_end", "change", *alias_expressions(movement=movement_expr)
    ).filter("movement IS NOT NULL")
    return movements.groupBy("week_end", "movement").agg(
        *alias_expressions(deal_count="count(*)", value_change=total("change"))
    )


def join_accounts_as_of_close(
    closed_deals: DataFrame, account_states: DataFrame
) -> DataFrame:
    """Join each deal to its account's industry and type as of the end of the close date.

    If the account's history starts later, fall back to its earliest state and set ``is_backdated`` to true.
    """
    deduplicated_states = checkpoint(
        deduplicate_dated_states(account_states)
    ).selectExpr(
        "id AS account_id",
        f"{_TIMESTAMP_COLUMN} AS moment",
        f"struct({_TIMESTAMP_COLUMN} AS time, industry, type) AS state",
    )
    # Copy the earliest state to a minimum sentinel timestamp so that deals predating the history still match.
    backdated_states = deduplicated_states.groupBy("account_id").agg(
        *alias_expressions(
            moment="TIMESTAMP_NTZ '0001-01-01'", state="min(state)", is_backdated="true"
        )
    )
    timeline = deduplicated_states.withColumn("is_backdated", F.lit(False)).unionByName(
        backdated_states
    )
    deals = closed_deals.withColumn("moment", end_of_day("close_date"))
    return as_of_join(deals, timeline, "account_id", "moment", "id").selectExpr(
        "id AS opportunity_id",
        "account_id",
        "close_date",
        "amount",
        "is_won",
        "state.industry AS industry_at_close",
        "state.type AS account_type_at_close",
        "state.time AS state_time",
        "coalesce(is_backdated, false) AS is_backdated",
    )


def _states_as_of_days(
    states: DataFrame, start_date: date, end_date: date, step: int
) -> DataFrame:
    """Return the end-of-day states for snapshot dates every ``step`` days from ``start_date`` through ``end_date``.

    Adds ``held_from``, the state's first snapshot date, and ``held_until``, the day before the next state's
    ``held_from`` (or ``end_date``). States are first aggregated to one per id and snapshot date, so window partitions
    stay small regardless of how often an id changed.
    """
    snapshot_index_expr = f"greatest(0, ceil(datediff({_TIMESTAMP_COLUMN}, DATE '{start_date}') / {step}))"
    states_with_snapshot_date = (
        states.filter(f"{_TIMESTAMP_COLUMN} IS NOT NULL")
        .selectExpr(
            "*",
            f"date_add(DATE '{start_date}', int({snapshot_index_expr} * {step})) AS held_from",
        )
        .filter(f"held_from <= DATE '{end_date}'")
    )
    return get_latest_per_key(
        states_with_snapshot_date,
        ["id", "held_from"],
        [_TIMESTAMP_COLUMN, "load_order"],
    ).selectExpr(
        "*",
        f"coalesce(lead(held_from) OVER (PARTITION BY id ORDER BY held_from) - 1, DATE '{end_date}') AS held_until",
    )
