"""Assign owners and related records using seeded, reproducible random sampling.

Candidates are assigned row numbers, each record draws a random row number, and an equi-join looks up that candidate.
Each record matches at most one candidate, so the join never fans out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.hashing import draw
from dealhouse.operators.frames import fill_nulls_with_zero
from dealhouse.operators.ordering import with_sequence_columns, assign_row_numbers
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

DEFAULT_SEED = 42


def assign_random_owners(
    users: DataFrame, accounts: DataFrame, contacts: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each account an active user uniformly at random. Contacts inherit their account's new owner."""
    active_users = users.filter("is_active").selectExpr("user_id AS owner_user_id")
    reps, rep_count = assign_row_numbers(active_users, ["owner_user_id"], "pick")
    sampled_indices = accounts.select(
        "account_id", (draw(rep_count, seed, "owner", "account_id") + 1).alias("pick")
    )
    account_owners = join_skew_aware(
        sampled_indices, reps, "pick", "account_id"
    ).select("account_id", "owner_user_id")
    contact_owners = join_skew_aware(
        contacts.select("contact_id", "account_id"),
        account_owners,
        "account_id",
        "contact_id",
    )
    return account_owners.selectExpr(
        "'account' AS record_type", "account_id AS record_id", *account_owners.columns
    ).unionByName(
        contact_owners.selectExpr(
            "'contact' AS record_type",
            "contact_id AS record_id",
            *account_owners.columns,
        )
    )


def assign_random_activity_links(
    tasks: DataFrame,
    accounts: DataFrame,
    contacts: DataFrame,
    deals: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Link each account task to one contact and one deal from that account, sampled independently per task."""
    candidates = (
        contacts.selectExpr(
            "account_id", "'contact' AS kind", "contact_id AS candidate"
        )
        .unionByName(
            deals.selectExpr(
                "account_id", "'deal' AS kind", "opportunity_id AS candidate"
            )
        )
        .filter("account_id IS NOT NULL")
    )
    numbered = with_sequence_columns(
        candidates, ["account_id", "kind"], "candidate"
    ).drop("previous", "following")
    numbered = materialize(numbered, "candidates")
    candidate_counts = numbered.groupBy("account_id").agg(
        *alias_expressions(
            contact_choices="count_if(kind = 'contact')",
            deal_choices="count_if(kind = 'deal')",
        )
    )
    accounts_with_counts = fill_nulls_with_zero(
        accounts.select("account_id").join(candidate_counts, "account_id", "left"),
        candidate_counts.columns,
    )

    activities = tasks.selectExpr("task_id", "related_to_id AS account_id")
    linked_tasks = join_skew_aware(
        activities, accounts_with_counts, "account_id", "task_id", "inner"
    )
    for kind, id_column in (("contact", "contact_id"), ("deal", "opportunity_id")):
        candidate_lookup = numbered.filter(F.col("kind") == kind).selectExpr(
            "account_id", "position", f"candidate AS {id_column}"
        )
        tasks_with_position = linked_tasks.withColumn(
            "position", draw(f"{kind}_choices", seed, kind, "task_id") + 1
        )
        linked_tasks = join_skew_aware(
            tasks_with_position, candidate_lookup, ["account_id", "position"], "task_id"
        )
    return linked_tasks.select(
        "task_id",
        "account_id",
        "contact_choices",
        "deal_choices",
        "contact_id",
        "opportunity_id",
    )
