"""Tests for the quality classifier. Texts outside the sample tables are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from dealhouse.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from dealhouse.llm.quality import train_quality_classifier
from dealhouse.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import rows_of, sample_data_dir

LABEL_SCHEMA = "doc_id bigint, quality int"
SHORT_TRAINING = TrainingConfig(steps=60)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        0.2, rng.normal(0, 0.3, 30), rng.normal(0, 0.3, (30, 4))
    )
    features = np.array([3, 9, 11, 29, 0, 5])
    values = rng.normal(size=6)
    expected = []
    for row in (range(4), range(4, 5), range(5, 6)):
        logit = model.bias + sum(model.weights[features[i]] * values[i] for i in row)
        for i, j in combinations(row, 2):
            logit += (
                model.factors[features[i]]
                @ model.factors[features[j]]
                * values[i]
                * values[j]
            )
        expected.append(1 / (1 + np.exp(-logit)))
    assert model.probabilities(
        SparseRows(features, values, np.array([0, 4, 5, 6]))
    ) == pytest.approx(expected)


def test_learns_nonlinear_feature_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    assert fit(rows, labels, 4).probabilities(rows) == pytest.approx(labels, abs=0.05)


def test_classifies_held_out_documents_accurately(spark):
    data_dir = sample_data_dir("sf0.01")
    scores_df = quality_scores(spark, data_dir)
    scored_rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left"
    ).collect()
    held_out = [row for row in scored_rows if row.held_out and row.quality is not None]
    assert len(scored_rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert {row.quality for row in held_out} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97


def test_scores_ignore_held_out_labels_sources_and_languages(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    texts_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows_of(quality_scores(spark, str(tmp_path))) == rows_of(
        quality_scores(spark, data_dir)
    )


def test_metadata_features_distinguish_identical_texts(spark):
    rows = [
        (doc_id, "the same text", "forum" if doc_id % 2 else None)
        for doc_id in range(40)
    ]
    corpus = documents(spark, rows, "doc_id bigint, text string, site string")
    labels_df = documents(
        spark, [(doc_id, doc_id % 2) for doc_id in range(30)], LABEL_SCHEMA
    )
    classifier = train_quality_classifier(
        corpus, labels_df, ["site"], max_examples=20, training=SHORT_TRAINING
    )
    assert rows_of(classifier.keep_good(corpus)) == rows[1::2]


def test_handles_edge_case_rows_and_labels(spark):
    corpus = create_edge_case_documents(spark)
    labels_df = documents(
        spark,
        [(4, 1), (4, 1), (5, 1), (1, 0), (2, None), (3, 0), (3, 1), (None, 1), (99, 0)],
        LABEL_SCHEMA,
    )
    classifier = train_quality_classifier(corpus, labels_df, training=SHORT_TRAINING)
    scored_rows = classifier.score(corpus).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert {
        row.predicted for row in scored_rows if row.text == generate_text(4, 60)
    } == {1}
    assert classifier.keep_good(corpus).columns == corpus.columns


def test_score_is_one_half_without_training_examples(spark):
    classifier = train_quality_classifier(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert classifier.score(documents(spark, [])).collect() == []
    assert rows_of(classifier.score(documents(spark, [(1, None)]))) == [
        (1, None, 0.5, 1)
    ]
