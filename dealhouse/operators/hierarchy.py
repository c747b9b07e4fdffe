"""Roll up measures over a parent-child hierarchy of any depth, which may contain cycles.

Computing the transitive closure is quadratic on a long chain. This module uses pointer jumping instead, so there
is at most one row per node, and a depth of d takes about log2(d) iterations. After k iterations each row holds:

- ``jump``: the ancestor 2^k levels up, or null if the root is closer than that;
- ``top`` and ``steps``: the farthest ancestor reached and the distance to it;
- ``least_seen``: the minimum node ID on the path to that ancestor, used to identify cycles;
- the measures, summed over the node and its descendants fewer than 2^k levels down;
- ``is_target``: whether the node was a jump target in the last iteration.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.frames import union_all
from dealhouse.operators.skew import join_skew_aware, materialize_if_large
from dealhouse.sources.scratch import materialize


def roll_up_hierarchy(
    nodes: DataFrame, key: str, parent_key: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node's ``root`` and ``depth``, with each measure summed over the node and its descendants.

    ``key`` must be unique, and the measures must be non-null with types wide enough for their totals. A node whose
    parent is null or unknown is a root. Root and depth are null for a node whose ancestor path reaches a cycle. The
    totals of a node on a cycle include every node that reaches that cycle.
    """
    measure_types = dict(nodes.select(*measures).dtypes)
    base_nodes = materialize(
        nodes.selectExpr(f"{key} AS node", f"{parent_key} AS jump", *measures),
        "hierarchy",
    )
    rooted, unrooted = _run_pointer_jumping(
        _initialize_state(base_nodes, measures), measure_types
    )
    result = rooted.selectExpr("node", "top AS root", "int(steps) AS depth", *measures)
    if unrooted is not None:
        result = result.unionByName(
            _resolve_cycles(unrooted, base_nodes, measure_types),
            allowMissingColumns=True,
        )
    return result.withColumnRenamed("node", key)


def _initialize_state(base_nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    state = join_skew_aware(
        base_nodes,
        base_nodes.selectExpr("node AS jump", "true AS has_parent"),
        "jump",
        "node",
    ).selectExpr(
        "node",
        "IF(has_parent, jump, NULL) AS jump",
        "IF(has_parent, jump, node) AS top",
        "IF(has_parent, 1L, 0L) AS steps",
        "node AS least_seen",
        *measures,
    )
    return materialize_if_large(state, "hierarchy")


def _run_pointer_jumping(
    active_nodes: DataFrame, measure_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame | None]:
    """Iterate to convergence and return the rooted and unrooted nodes. The latter is ``None`` if all have a root."""
    metric_exprs = alias_expressions(
        targets="count_if(is_target)",
        renamed="count_if(saw_lesser)",
        jumping="count(jump)",
    )
    completed_dfs, previous_target_count = [], None
    while True:
        observation = Observation()
        state = materialize(
            _jump_pointers(active_nodes, measure_types).observe(
                observation, *metric_exprs
            ),
            "hierarchy",
        )
        metrics = observation.get
        # Once the target count stops falling, all targets are on cycles. A cycle is identified once its nodes
        # agree on the minimum node ID.
        if not metrics["jumping"] or (
            metrics["targets"] == previous_target_count and not metrics["renamed"]
        ):
            rooted = union_all([*completed_dfs, state.filter("jump IS NULL")])
            return rooted, (
                state.filter("jump IS NOT NULL") if metrics["jumping"] else None
            )
        # Nodes that have reached their root and are not jump targets can be excluded from later iterations.
        completed_dfs.append(state.filter("jump IS NULL AND NOT is_target"))
        active_nodes = state.filter("jump IS NOT NULL OR is_target").drop("is_target")
        previous_target_count = metrics["targets"]


def _jump_pointers(state: DataFrame, measure_types: Mapping[str, str]) -> DataFrame:
    """Run one iteration: add each node's totals to its jump target, then advance to that target's ``jump``."""
    propagated_totals = (
        state.filter("jump IS NOT NULL")
        .groupBy(*alias_expressions(node="jump"))
        .agg(*_sum_columns(measure_types, prefix="received_"))
    )
    ancestor_state = state.selectExpr(
        "node AS jump", "struct(jump, top, steps, least_seen) AS ahead"
    )
    # Totals propagated around a cycle grow without bound and are discarded later, so overflow is tolerated.
    total_exprs = (
        f"try_cast(try_add({name}, coalesce(received_{name}, 0)) AS {measure_types[name]}) AS {name}"
        for name in measure_types
    )
    return (
        join_skew_aware(state, ancestor_state, "jump", "node")
        .join(propagated_totals.selectExpr("*", "true AS is_target"), "node", "left")
        .selectExpr(
            "node",
            "ahead.jump",
            "coalesce(ahead.top, top) AS top",
            "steps + coalesce(ahead.steps, 0) AS steps",
            "least(least_seen, ahead.least_seen) AS least_seen",
            *total_exprs,
            "coalesce(is_target, false) AS is_target",
            "coalesce(ahead.least_seen < least_seen, false) AS saw_lesser",
        )
    )


def _resolve_cycles(
    unrooted: DataFrame, base_nodes: DataFrame, measure_types: Mapping[str, str]
) -> DataFrame:
    """Return totals for unrooted nodes. Cycle nodes get their component's totals; the rest keep their own."""
    cycle_nodes = unrooted.filter("is_target").selectExpr("node", "least_seen AS loop")
    component_nodes = join_skew_aware(
        unrooted.select("node", "jump"),
        cycle_nodes.withColumnRenamed("node", "jump"),
        "jump",
        "node",
    )
    component_totals = (
        component_nodes.join(base_nodes.drop("jump"), "node")
        .groupBy("loop")
        .agg(*_sum_columns(measure_types))
    )
    non_cycle_nodes = unrooted.filter("NOT is_target").select("node", *measure_types)
    return (
        join_skew_aware(cycle_nodes, component_totals, "loop", "node")
        .drop("loop")
        .unionByName(non_cycle_nodes)
    )


def _sum_columns(measure_types: Mapping[str, str], prefix: str = "") -> list[Column]:
    return alias_expressions(
        **{
            prefix + name: f"try_cast(try_sum({name}) AS {data_type})"
            for name, data_type in measure_types.items()
        }
    )
