"""Running aggregations over staging models. Inputs can be streaming or batch DataFrames.

No watermark is set, because rows may arrive years late and must not be dropped. The state holds one row per group.
"""

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.numbers import percent, total
from dealhouse.models.intermediate import aggregate_member_metrics
from dealhouse.models.rules import IS_COMPLETED


def aggregate_campaign_responses(members: DataFrame) -> DataFrame:
    """Aggregate member and response metrics per campaign ID."""
    return aggregate_member_metrics(members).select(
        "campaign_id",
        "total_members",
        "responded_members",
        "contact_members",
        "lead_members",
        percent("responded_members", "total_members").alias("response_rate"),
        "most_recent_member_date",
    )


def aggregate_daily_activity(tasks: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Aggregate task metrics by creation date and type, including the number of late-arriving tasks."""
    measures = alias_expressions(
        task_count="count(*)",
        completed_tasks=f"count_if({IS_COMPLETED})",
        late_tasks=f"count_if(loaded_at > created_date + INTERVAL {late_after_hours} HOURS)",
        call_seconds=total("call_duration_in_seconds", "bigint"),
    )
    dated_tasks = tasks.filter("created_date IS NOT NULL")
    return dated_tasks.groupBy(
        *alias_expressions(created_day="date(created_date)"), "task_type"
    ).agg(*measures)
