"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. The graph
shrinks by a constant factor on average regardless of topology, so even a long chain converges in O(log n)
iterations, each on a smaller graph than the last.
"""

from pyspark.sql import DataFrame, Observation

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, which must have two columns of the same type.

    Each component is labelled with one of its nodes, chosen deterministically for a given set of edges. Nodes that
    have only self-loops are excluded.
    """
    edges, edge_count = _materialize_edges(edges.toDF("left", "right"))
    merge_mappings = [_find_merge_targets(edges, 0)]
    while edge_count:
        edges, edge_count = _materialize_edges(
            _contract_edges(edges, merge_mappings[-1])
        )
        if edge_count:
            merge_mappings.append(_find_merge_targets(edges, len(merge_mappings)))

    components = merge_mappings.pop()
    while merge_mappings:
        final_labels = components.toDF("target", "final")
        components = join_skew_aware(
            merge_mappings.pop(), final_labels, "target", "node"
        ).selectExpr("node", "coalesce(final, target)")
    return components.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    observation = Observation()
    materialized_edges = materialize(
        canonical_edges.distinct().observe(
            observation, *alias_expressions(edges="count(*)")
        ),
        "components",
    )
    return materialized_edges, observation.get["edges"]


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, left, left, left, right, right, left, right, right) AS (node, candidate)"
    )
    target_agg = alias_expressions(
        target=f"min_by(candidate, struct(xxhash64({seed}, candidate), candidate))"
    )
    return materialize(candidates.groupBy("node").agg(*target_agg), "components")


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    left_mapped = join_skew_aware(
        edges, merge_mapping.toDF("left", "new_left"), "left", "right"
    )
    both_mapped = join_skew_aware(
        left_mapped, merge_mapping.toDF("right", "new_right"), "right", "left"
    )
    return both_mapped.selectExpr("new_left AS left", "new_right AS right")
