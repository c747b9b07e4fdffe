"""Tests for near-duplicate detection with spot signatures. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from dealhouse.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_texts,
    length_partition,
    spot_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_runs_no_python,
    documents,
    apply_random_edits,
    find_jaccard_components,
    build_near_duplicate_corpus,
    create_edge_case_documents,
    generate_text,
)
from tests.support import rows_of

PAIR_SCHEMA = "doc_id bigint, text string, other_text string"


def spots(text: str, scheme: SpotSignatureConfig) -> set[tuple[str, ...]]:
    words = ["", *text.lower().split()]
    signatures = set()
    for position, word in enumerate(words):
        if not word or word in scheme.common_words:
            content_words = [
                token
                for token in words[position + 1 :]
                if token not in scheme.common_words
            ]
            signatures.add(
                (
                    word,
                    *content_words[scheme.distance - 1 :: scheme.distance][
                        : scheme.chain
                    ],
                )
            )
    return signatures


@pytest.mark.parametrize(
    "scheme",
    [
        SpotSignatureConfig(spare_anchors=0),
        SpotSignatureConfig(("the", "of"), 3, 2, spare_anchors=0),
    ],
)
def test_score_equals_jaccard_similarity_of_signatures(spark, scheme):
    pairs = [
        (
            edits,
            generate_text(edits, 150, 40),
            apply_random_edits(generate_text(edits, 150, 40), 0, edits),
        )
        for edits in range(12)
    ]
    expected = []
    for doc_id, text, other_text in pairs:
        signatures = spots(text, scheme)
        other_signatures = spots(other_text, scheme)
        intersection = len(signatures & other_signatures)
        union = len(signatures | other_signatures)
        expected.append(
            (
                doc_id,
                len(signatures),
                pytest.approx(intersection / union),
                100 * intersection >= 80 * union,
            )
        )
    comparison_df = compare_texts(
        documents(spark, pairs, PAIR_SCHEMA), ["other"], scheme=scheme
    )
    assert (
        rows_of(comparison_df, "doc_id", "n_signatures", "near_other", "matches_other")
        == expected
    )


def test_handles_texts_without_stopwords_or_any_words(spark):
    menu = " | ".join(f"item{i}" for i in range(900))
    pairs = [
        (menu, menu[: len(menu) // 2]),
        ("The Cat, sat!", "the cat sat"),
        (None, ""),
        ("?", "!"),
        ("", "word"),
    ]
    corpus = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], PAIR_SCHEMA
    )
    actual = rows_of(
        compare_texts(corpus, ["other"]),
        "doc_id",
        "near_other",
        "fingerprint = other_fingerprint",
    )
    assert actual == [
        (0, pytest.approx(0.5, abs=0.2), False),
        (1, 1, True),
        (2, 1, True),
        (3, 0, False),
        (4, 0, False),
    ]


@pytest.mark.parametrize("percent", [44, 80, 100])
def test_candidate_sizes_map_to_same_or_adjacent_partitions(spark, percent):
    sizes_df = spark.range(1, 100_000).selectExpr(
        "id", f"100 * id DIV {percent} AS largest"
    )
    partition_distance = length_partition(F.col("largest"), percent) - length_partition(
        F.col("id"), percent
    )
    assert sizes_df.filter(partition_distance > 1).isEmpty()


def test_duplicate_clusters_match_brute_force(spark):
    texts = build_near_duplicate_corpus()
    scheme = SpotSignatureConfig(spare_anchors=0)
    expected = find_jaccard_components(
        {doc_id: spots(text, scheme) for doc_id, text in texts.items()}
    )
    actual_df = spot_classes(documents(spark, texts.items()), scheme=scheme)
    assert rows_of(actual_df, "doc_id", "class_id") == sorted(expected.items())


def test_handles_edge_case_rows(spark, capsys):
    signatures_df = compare_texts(create_edge_case_documents(spark).repartition(2))
    assert_runs_no_python(signatures_df, capsys)
    assert [row.n_signatures > 0 for row in signatures_df.collect()].count(False) == 3
    assignments = rows_of(
        spot_classes(create_edge_case_documents(spark)), "doc_id", "class_id"
    )
    assert len(assignments) == len(EDGE_CASE_ROWS)
    assert [row for row in assignments if row[0] != row[1]] == [
        (None, 1),
        (None, 4),
        (2, 1),
    ]
    assert (
        compare_texts(documents(spark, [])).collect()
        == spot_classes(documents(spark, [])).collect()
        == []
    )
