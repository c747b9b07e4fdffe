"""Business rules shared by models and reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column

# A null flag is neither true nor false, so a deal may match none of the won, lost and open predicates.
IS_LOST = "is_closed AND NOT is_won"
IS_OPEN = "NOT is_closed"
IS_COMPLETED = "task_status = 'Completed'"
WON_AMOUNT = "IF(is_won, amount, NULL)"

# CRM picklist values: sales stages by category, task types and statuses, and campaign member statuses.
STAGE_CATEGORIES = {
    "Early": ("Prospecting", "Qualification"),
    "Middle": ("Needs Analysis", "Value Proposition", "Proposal/Price Quote"),
    "Late": ("Negotiation/Review", "Closed Won", "Closed Lost"),
}
STAGES = tuple(stage for stages in STAGE_CATEGORIES.values() for stage in stages)
TASK_TYPES = ("Call", "Email", "Meeting", "Demo", "Follow-up", "Other")
TASK_STATUSES = ("Not Started", "In Progress", "Completed", "Deferred")
MEMBER_STATUSES = ("Sent", "Responded", "Attended", "No Show")

# Minimum task and deal counts for each contact engagement level, highest first.
ENGAGEMENT_LEVELS = {"High": (10, 3), "Medium": (5, 1)}

# Minimum response rate (percent) for each campaign performance category, highest first.
PERFORMANCE_CATEGORIES = {"High Performance": 20, "Medium Performance": 10}


def first_matching_label(conditions: Mapping[str, ColumnLike], default: str) -> Column:
    """Return the first label whose condition is true, or ``default`` if none is."""
    labels = (
        F.when(as_column(condition), label) for label, condition in conditions.items()
    )
    return F.coalesce(*labels, F.lit(default))


def stage_category(
    stage: ColumnLike = "stage_name",
    categories: Mapping[str, Sequence[str]] = STAGE_CATEGORIES,
) -> Column:
    """Map a stage to its category. Matching is exact, so ``Negotiation`` alone is ``Unknown`` unless listed."""
    stage = as_column(stage)
    return first_matching_label(
        {category: stage.isin(*stages) for category, stages in categories.items()},
        "Unknown",
    )


def deal_status() -> Column:
    """Classify a deal as ``Won``, ``Lost``, ``Open`` or ``Unknown``. ``Won`` takes precedence if flags conflict."""
    return first_matching_label(
        {"Won": "is_won", "Lost": IS_LOST, "Open": IS_OPEN}, "Unknown"
    )


def engagement_level(
    task_count: ColumnLike,
    deal_count: ColumnLike,
    levels: Mapping[str, tuple[int, int]] = ENGAGEMENT_LEVELS,
) -> Column:
    """Return the highest engagement level for which a contact meets both the task and deal thresholds."""
    task_count, deal_count = as_column(task_count), as_column(deal_count)
    conditions = {
        level: (task_count >= min_tasks) & (deal_count >= min_deals)
        for level, (min_tasks, min_deals) in levels.items()
    }
    return first_matching_label(conditions, "Low")


def performance_category(
    responder_count: ColumnLike,
    response_rate: ColumnLike,
    categories: Mapping[str, int] = PERFORMANCE_CATEGORIES,
) -> Column:
    """Classify a campaign by its rounded response rate, so that the label always matches the displayed rate."""
    rate = as_column(response_rate)
    conditions = {
        category: rate >= min_rate for category, min_rate in categories.items()
    }
    return first_matching_label(
        {"No Response": as_column(responder_count) == 0, **conditions},
        "Low Performance",
    )
