"""Tests for the Jaccard similarity join on shingles. Texts that do not come from the sample tables are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from dealhouse.llm import expected_sql, jaccard_join, signature_tree
from dealhouse.llm.batches import lengths_to_offsets
from dealhouse.llm.jaccard_join import drop_near_duplicates, jaccard_components
from dealhouse.llm.queries import near_copy_components
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    find_jaccard_components,
    build_near_duplicate_corpus,
    create_edge_case_documents,
    generate_text,
    shingle_set,
)
from tests.support import rows_of, sample_data_dir


def find_spanning_links(
    token_sets: list[set[int]], threshold_percent: int
) -> list[tuple[int, int]]:
    tokens = np.array([token for token_set in token_sets for token in token_set])
    sizes = [len(token_set) for token_set in token_sets]
    return list(
        signature_tree.find_spanning_edges(
            tokens,
            lengths_to_offsets(sizes),
            sizes,
            range(len(token_sets)),
            threshold_percent,
        )
    )


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(0, 11), min_size=1), min_size=1, max_size=25
    ),
    strategies.sampled_from([30, 60, 80, 100]),
)
def test_signature_tree_components_match_brute_force(token_sets, threshold_percent):
    edges = find_spanning_links(token_sets, threshold_percent)
    assert all(
        100 * len(token_sets[a] & token_sets[b])
        >= threshold_percent * len(token_sets[a] | token_sets[b])
        for a, b in edges
    )
    incident_edges = {
        node: {edge for edge in edges if node in edge}
        for node in range(len(token_sets))
    }
    assert find_jaccard_components(incident_edges, 0) == find_jaccard_components(
        dict(enumerate(token_sets)), threshold_percent
    )


@pytest.mark.parametrize(("common", "links"), [(100, 999), (0, 0), (20, 0)])
def test_signature_tree_prunes_most_pairs(monkeypatch, common, links):
    comparisons = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparisons.append(1) or original_may_link(*args),
    )
    token_sets = [
        {*range(-common, 0), *range(10 * i, 10 * i + 10)} for i in range(1000)
    ]
    assert len(find_spanning_links(token_sets, 80)) == links
    assert len(comparisons) < 5 * len(token_sets)


def test_sample_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_corpus_sql(
        near_copy_components(spark, data_dir),
        data_dir,
        expected_sql.NEAR_COPY_COMPONENTS,
    )


@pytest.mark.parametrize("block_shingles", [2**18, 5000])
def test_components_match_brute_force(spark, block_shingles):
    texts = build_near_duplicate_corpus()
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    result = jaccard_components(
        documents(spark, texts.items()), block_shingles=block_shingles
    )
    expected = sorted(
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_jaccard_components(shingle_sets).items()
    )
    assert rows_of(result, "doc_id", "n_shingles", "component_id") == expected


def test_star_graph_component_takes_linear_work(spark, monkeypatch):
    input_row_counts = []
    original_join_cells = jaccard_join._join_cells

    def join_cells_spy(df, *args):
        input_row_counts.append(df.count())
        return original_join_cells(df, *args)

    monkeypatch.setattr(jaccard_join, "_join_cells", join_cells_spy)
    rows = [
        (doc_id, f"{generate_text(0, 104)} {generate_text(doc_id, 20)}")
        for doc_id in range(1, 600)
    ]
    result = jaccard_components(
        documents(spark, [*rows, (600, generate_text(0, 104))]), block_shingles=10_000
    )
    assert rows_of(result.select("component_id").distinct()) == [(1,)]
    assert sum(input_row_counts) < 4 * len(rows)


def test_threshold_boundary_short_texts_and_ascii_case_folding(spark, as_if_large):
    eight_words = "a b c d e f g h"
    texts = [
        eight_words,
        f"{eight_words} i",
        eight_words[:-4],
        "X  y",
        "x\ny",
        "x y z",
        "É",
        "é",
        " ",
        " ",
    ]
    result = jaccard_components(documents(spark, enumerate(texts)))
    assert [
        row[1:] for row in rows_of(result, "doc_id", "n_shingles", "component_id")
    ] == [
        *[(4, 0), (5, 0), (2, 2)],
        *[(1, 3), (1, 3), (1, 5), (1, 6), (1, 7)],
        *[(0, 8), (0, 9)],
    ]


def test_handles_edge_case_rows(spark):
    corpus = create_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert [doc_id for (doc_id,) in rows_of(deduplicated, "doc_id")] == [
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        2**62,
    ]
    assert jaccard_components(documents(spark, [])).collect() == []
