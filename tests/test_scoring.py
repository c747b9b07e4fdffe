"""Evaluate propensity scores on holdout data and segments by distance to their centroids."""

from pathlib import Path

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from dealhouse.operators.frames import create_small_dataframe
from dealhouse.scoring import queries
from dealhouse.scoring.propensity import Propensity
from dealhouse.scoring.segments import assign_segments, fit_segments
from dealhouse.sources.warehouse import SCORING
from tests.support import rows_of, run_sql, sample_data_dir

# Per job: SQL selecting each row's id, label, single baseline feature, and whether it precedes the training cutoff.
EXAMPLES = {
    queries.predict_deal_win: """SELECT id, if(is_closed, is_won, NULL), type, close_date < '2024-07-01'
                                 FROM raw_opportunities""",
    queries.predict_lead_conversion: "SELECT id, is_converted, rating, created_date < '2024-01-01' FROM raw_leads",
    queries.predict_campaign_response: """SELECT m.id, has_responded, c.type, m.created_date < '2024-07-01'
                                          FROM raw_campaign_members m
                                          LEFT JOIN raw_campaigns c ON c.id = campaign_id""",
}
# Per job: the table containing the labels, the label column, and a predicate for rows on or after the training cutoff.
HOLDOUT_OUTCOMES = {
    queries.predict_deal_win: (
        "raw_opportunities",
        "is_won",
        "close_date >= '2024-07-01'",
    ),
    queries.predict_lead_conversion: (
        "raw_leads",
        "is_converted",
        "created_date >= '2024-01-01'",
    ),
    queries.predict_campaign_response: (
        "raw_campaign_members",
        "has_responded",
        "created_date >= '2024-07-01'",
    ),
}
PROPENSITY_SPEC = Propensity(
    "id", "outcome", categories=("colour",), magnitudes=("size",), entity="owner"
)
SCHEMA = "id int, outcome boolean, colour string, size int, owner string"


def area_under_curve(labels: pandas.Series, scores: pandas.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_holdout_auc_exceeds_single_feature_baseline(spark, job, scale):
    _, rows = run_sql(sample_data_dir(scale), EXAMPLES[job])
    examples = pandas.DataFrame(rows, columns=["id", "outcome", "group", "early"])
    examples = examples.set_index("id").fillna({"group": "none"})
    train_mask = examples.outcome.notna() & examples.early.eq(True)
    group_rates = (
        examples[train_mask].astype({"outcome": float}).groupby("group").outcome.mean()
    )

    scores = {
        key: score for key, _, score in job(spark, sample_data_dir(scale)).collect()
    }
    assert scores.keys() == set(examples.index[~train_mask])
    assert all(0 <= score <= 1 for score in scores.values())

    holdout = examples[~train_mask & examples.outcome.notna()]
    labels = holdout.outcome.astype(bool)
    baseline_auc = area_under_curve(
        labels, holdout.group.map(group_rates).fillna(group_rates.mean())
    )
    assert area_under_curve(labels, pandas.Series(scores)[holdout.index]) > baseline_auc


@pytest.mark.parametrize(
    "job", [*EXAMPLES, queries.segment_accounts], ids=lambda job: job.__name__
)
def test_saved_model_scores_edge_cases_without_retraining(
    spark, awkward_tables, warehouse, as_if_large, job
):
    predictions = rows_of(job(spark, awkward_tables, warehouse.root))
    assert all(
        0 <= row[-1] <= 1 if job in EXAMPLES else row[-1] in range(5)
        for row in predictions
    )
    assert (
        rows_of(job(spark, awkward_tables, warehouse.root, retrain=False))
        == predictions
    )


@pytest.mark.parametrize("job", HOLDOUT_OUTCOMES, ids=lambda job: job.__name__)
def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path, job):
    table_name, label_col, holdout_predicate = HOLDOUT_OUTCOMES[job]
    for path in Path(sample_data_dir("sf0.001")).glob("raw_*.parquet"):
        if path.stem == table_name:
            flipped_label = F.expr(
                f"IF({holdout_predicate}, NOT {label_col}, {label_col})"
            )
            spark.read.parquet(str(path)).withColumn(
                label_col, flipped_label
            ).write.parquet(str(tmp_path / path.name))
        else:
            (tmp_path / path.name).symlink_to(path)
    original_rows, flipped_rows = (
        rows_of(job(spark, input_dir))
        for input_dir in (sample_data_dir("sf0.001"), str(tmp_path))
    )
    assert original_rows != flipped_rows
    assert [(key, score) for key, _, score in original_rows] == [
        (key, score) for key, _, score in flipped_rows
    ]


def test_high_cardinality_feature_has_weight_per_category(spark, warehouse):
    df = spark.range(100_000).selectExpr(
        "id",
        "id % 2 = 0 AS outcome",
        "string(id % 1000) AS colour",
        "1 AS size",
        "'all' AS owner",
    )
    model = warehouse.table(SCORING, "model")
    PROPENSITY_SPEC.train(df, model)
    assert model.read().where("kind = 'category' AND weight != 0").count() == 1000
    assert (
        PROPENSITY_SPEC.score(df, model, "score")
        .where("abs(score - int(outcome)) > 0.05")
        .isEmpty()
    )


def test_training_recovers_true_probabilities_regardless_of_partitioning(
    spark, warehouse
):
    df = spark.range(300_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'it\\'s', 'blue') AS colour",
        "1 AS size",
        "string(id % 101) AS owner",
    )
    df = df.selectExpr(
        "*", "1 / (1 + exp(3 - 2 * (id % 2) - (id % 101 - 50) / 100)) AS truth"
    )
    df = df.selectExpr("*", "pmod(xxhash64(id), 10000) < 10000 * truth AS outcome")
    model = warehouse.table(SCORING, "model")
    retrained_model = warehouse.table(SCORING, "again")
    PROPENSITY_SPEC.train(df, model)
    PROPENSITY_SPEC.train(df.repartition(3), retrained_model)

    scored_df = PROPENSITY_SPEC.score(
        PROPENSITY_SPEC.score(df.limit(202), model, "score"),
        retrained_model,
        "repeated",
    )
    mean_abs_error, max_score_diff = scored_df.selectExpr(
        "avg(abs(score - truth))", "max(abs(score - repeated))"
    ).first()
    assert mean_abs_error < 0.01
    assert max_score_diff == 0


@pytest.mark.parametrize(
    "training", [[], [(1, True, "red", None, "x"), (2, True, None, None, None)]]
)
def test_scoring_handles_empty_or_single_class_training_data(
    spark, warehouse, training
):
    model = warehouse.table(SCORING, "model")
    PROPENSITY_SPEC.train(create_small_dataframe(spark, training, SCHEMA), model)
    unseen_df = create_small_dataframe(
        spark, [(3, None, "green", -5, "y"), (4, None, None, None, None)], SCHEMA
    )
    assert all(
        0.5 <= score < 1
        for (score,) in rows_of(
            PROPENSITY_SPEC.score(unseen_df, model, "score"), "score"
        )
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, scale):
    rows = numpy.array(
        [
            row[1:]
            for row in queries.segment_accounts(spark, sample_data_dir(scale)).collect()
        ],
        dtype=float,
    )
    features, segments = numpy.log1p(rows[:, :4].clip(0)), rows[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = numpy.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[range(len(features)), segments].sum()
        <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("values", [[], [3], [3, 3, 3], [0, -2, 7, 7]])
def test_segmentation_handles_fewer_points_than_segments(spark, warehouse, values):
    df = create_small_dataframe(spark, [(value, 1) for value in values], "a int, b int")
    model = warehouse.table(SCORING, "model")
    fit_segments(df, ["a", "b"], model)
    assert rows_of(assign_segments(df, model), "a", "segment") == [
        (a, int(a > 3)) for a in sorted(values)
    ]
