"""Tests for hierarchy rollups and connected components, checked against brute-force implementations."""

import random

import pytest

from dealhouse.operators.components import connected_components
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.hierarchy import roll_up_hierarchy
from tests.support import rows_of


def shuffled_node_ids(count: int) -> list[int]:
    return random.Random(count).sample(range(count), count)


def compute_expected_rollup(parents: dict) -> list[tuple]:
    totals = dict.fromkeys(parents, 0)
    root_and_depth = {}
    for node in parents:
        path, current = [], node
        while current in parents and current not in path:
            path.append(current)
            totals[current] += node + 1
            current = parents[current]
        root_and_depth[node] = (
            (None, None) if current in path else (path[-1], len(path) - 1)
        )
    return sorted((node, *root_and_depth[node], totals[node]) for node in parents)


def build_cycle_with_tail(cycle_length: int, tail_length: int) -> dict:
    node_ids = shuffled_node_ids(cycle_length + tail_length)
    return {
        node_id: node_ids[index - 1 if index else cycle_length - 1]
        for index, node_id in enumerate(node_ids)
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param({}, id="empty"),
        pytest.param({0: None, 1: 99, 2: 2}, id="roots and a self-loop"),
        pytest.param({node: node - 1 for node in range(130)}, id="long chain"),
        pytest.param(build_cycle_with_tail(32, 1), id="long loop"),
        pytest.param(build_cycle_with_tail(3, 40), id="long tail"),
        pytest.param(
            {node: random.Random(node).randrange(204) for node in range(200)},
            id="random",
        ),
    ],
)
def test_roll_up_hierarchy(spark, parents):
    nodes_df = create_small_dataframe(
        spark,
        [(node, parent, node + 1) for node, parent in parents.items()],
        "id int, up int, n long",
    )
    assert rows_of(
        roll_up_hierarchy(nodes_df, "id", "up", ["n"])
    ) == compute_expected_rollup(parents)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="empty"),
        pytest.param([(1, 1), (2, 3), (3, 2), (2, 3)], id="repeats"),
        pytest.param(
            list(zip(shuffled_node_ids(300), shuffled_node_ids(300)[1:])),
            id="long chain",
        ),
        pytest.param(
            [random.Random(n).sample(range(300), 2) for n in range(170)], id="random"
        ),
    ],
)
def test_connected_components(spark, edges):
    expected = set()
    for edge in map(frozenset, edges):
        overlapping = {group for group in expected if group & edge}
        expected = expected - overlapping | {edge.union(*overlapping)}

    actual = {}
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        sorted(group) for group in expected if len(group) > 1
    )
