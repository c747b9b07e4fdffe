"""Candidate generation for set similarity joins, with no false negatives and without enumerating pairs.

A DataFrame of sets has a unique ``set_id``, a ``size`` and the distinct ``tokens``. Two sets match if their Jaccard
similarity is at least ``percent``, so each must share at least that percentage of its own tokens. Only built-in Spark
functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.workspace import Workspace
from dealhouse.operators.components import connected_components
from dealhouse.operators.skew import join_skew_aware


def find_shared_tokens(sets: DataFrame, percent: int, ws: Workspace) -> DataFrame:
    """Return the sets with enough shared tokens to match, keeping only those ``tokens``, sorted rarest first."""
    postings = sets.select(
        "set_id", "size", *alias_expressions(token="explode(tokens)")
    )
    token_counts = ws.store(
        postings.groupBy("token")
        .agg(*alias_expressions(holders="count(*)"))
        .filter("holders > 1")
    )
    sorted_tokens = alias_expressions(
        tokens="sort_array(collect_list(struct(holders, token))).token"
    )
    shared = (
        join_skew_aware(postings, token_counts, "token", "set_id", "inner")
        .groupBy("set_id", "size")
        .agg(*sorted_tokens)
    )
    return ws.store(shared.filter(f"100L * size(tokens) >= {percent} * size"))


def build_candidate_groups(shared: DataFrame, percent: int, ws: Workspace) -> DataFrame:
    """Group the sets from :func:`find_shared_tokens` so that every matching pair shares a group.

    Uses prefix filtering: two matching sets have a common token in their prefixes (their rarest few tokens). A set is
    assigned to one group per prefix token, identified by the smallest ``set_id`` with that token in its prefix.
    Co-occurring tokens therefore collapse into one group, and frequent boilerplate tokens create no group unless they
    make up nearly all of a set.

    Returns ``group``, ``set_id``, ``size`` and ``is_close``. The smaller set of a pair must share more of its tokens,
    so the common token lies in an even shorter prefix. ``is_close`` flags members whose token is in that shorter
    prefix; two members only need to be compared if at least one is flagged.
    """

    def prefix_length_sql(numerator: int, denominator: int) -> str:
        return f"CAST(size(tokens) - ({numerator} * size + {denominator - 1}) DIV {denominator} + 1 AS int)"

    prefix_lengths = alias_expressions(
        prefix=prefix_length_sql(percent, 100),
        short_prefix=prefix_length_sql(2 * percent, 100 + percent),
    )
    postings = (
        shared.select("*", *prefix_lengths)
        .selectExpr(
            "set_id",
            "size",
            "short_prefix",
            "posexplode(slice(tokens, 1, prefix)) AS (place, token)",
        )
        .selectExpr("set_id", "size", "token", "place < short_prefix AS is_close")
    )
    token_stats = postings.groupBy("token").agg(
        *alias_expressions(
            group="min(set_id)", holders="count(*)", any_close="max(is_close)"
        )
    )
    token_groups = ws.store(
        token_stats.filter("holders > 1 AND any_close").select("token", "group")
    )
    members = join_skew_aware(
        postings, token_groups, "token", "set_id", "inner"
    ).groupBy("group", "set_id", "size")
    return ws.store(members.agg(*alias_expressions(is_close="max(is_close)")))


def find_unresolved_members(
    members: DataFrame, components: DataFrame, ws: Workspace
) -> DataFrame:
    """Return the members of groups that still span multiple ``components`` (``node``, ``component``).

    Adds each member's ``component``, ``is_outsider`` (true outside the group's largest component) and the group's
    count of ``outsiders``. Every edge that is still missing involves an outsider.
    """
    set_components = components.withColumnRenamed("node", "set_id")
    labelled = members.join(set_components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    labelled = ws.store(labelled)
    group_aggs = alias_expressions(
        main="max(struct(count, component)).component",
        outsiders="sum(count) - max(count)",
    )
    unresolved_groups = (
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(*group_aggs)
        .filter("outsiders > 0")
    )
    unresolved = join_skew_aware(
        labelled, unresolved_groups, "group", "set_id", "inner"
    )
    return ws.store(
        unresolved.select(
            *labelled.columns,
            *alias_expressions(is_outsider="component != main"),
            "outsiders",
        )
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``components`` with additional ``edges`` between sets, which should already be materialised."""
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def assign_representatives(
    sets: DataFrame, components: DataFrame, ws: Workspace
) -> DataFrame:
    """Map each set's ``digest`` to its component's representative, the minimum ``first`` document."""
    joined = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = ws.store(
        joined.select(
            "digest",
            "first",
            *alias_expressions(component="coalesce(component, set_id)"),
        )
    )
    representatives = labelled.groupBy("component").agg(
        *alias_expressions(first="min(first)")
    )
    return join_skew_aware(
        labelled.drop("first"), representatives, "component", "digest"
    ).drop("component")
