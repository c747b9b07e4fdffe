"""K-means segmentation on long-tailed features, each log-transformed and scaled to unit variance."""

from collections.abc import Sequence

import numpy
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.session import run_concurrently
from dealhouse.sources.scratch import checkpoint
from dealhouse.sources.tables import Table

_MODEL_SCHEMA = "segment int, centre array<double>, measures array<string>, means array<double>, scales array<double>"


def fit_segments(
    df: DataFrame,
    feature_cols: Sequence[str],
    model_table: Table,
    num_segments: int = 5,
    num_runs: int = 3,
    max_iter: int = 50,
    tolerance: float = 0.01,
) -> None:
    """Fit up to ``num_segments`` clusters and store one row for each with its centroid and the scaling parameters.

    K-means finds only a local optimum, so several seeds run concurrently and the lowest-cost model is kept.
    A run stops when no centroid moves further than ``tolerance``, or after ``max_iter`` iterations.
    """
    spark = df.sparkSession
    means, scales = df.selectExpr(
        f"array({', '.join(f'coalesce(avg({_log1p_sql(name)}), 0)' for name in feature_cols)})",
        f"array({', '.join(f'coalesce(try_divide(1, stddev_pop({_log1p_sql(name)})), 0)' for name in feature_cols)})",
    ).first()
    # Deduplicate points and use their counts as sample weights.
    distinct_points = df.groupBy(
        *alias_expressions(point=_scaled_features_sql(feature_cols, means, scales))
    ).agg(*alias_expressions(weight="count(*)"))
    points = checkpoint(
        distinct_points.select(array_to_vector("point").alias("features"), "weight")
    )

    # With no more points than segments, each point is its own centroid.
    centroids = [row.features.toArray() for row in points.take(num_segments + 1)] or [
        numpy.zeros(len(feature_cols))
    ]
    if len(centroids) > num_segments:
        models = run_concurrently(
            spark,
            lambda seed: KMeans(
                k=num_segments,
                seed=seed,
                weightCol="weight",
                maxIter=max_iter,
                tol=tolerance,
            ).fit(points),
            range(num_runs),
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    sorted_centroids = sorted(centroid.tolist() for centroid in centroids)
    model_rows = [
        (segment, centroid, list(feature_cols), means, scales)
        for segment, centroid in enumerate(sorted_centroids)
    ]
    model_table.replace(create_small_dataframe(spark, model_rows, _MODEL_SCHEMA))


def assign_segments(df: DataFrame, model_table: Table) -> DataFrame:
    """Add a ``segment`` column that assigns each row to the nearest stored centroid."""
    segments = model_table.read().collect()
    scaling = segments[0]

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(_point[{index}] - {value!r}D, 2)"
            for index, value in enumerate(centroid)
        )

    candidates = ", ".join(
        f"struct({squared_distance_sql(row.centre)} AS distance, {row.segment} AS segment)"
        for row in segments
    )
    scaled = df.selectExpr(
        "*",
        f"{_scaled_features_sql(scaling.measures, scaling.means, scaling.scales)} AS _point",
    )
    return scaled.selectExpr(
        "* EXCEPT (_point)", f"array_min(array({candidates})).segment AS segment"
    )


def _log1p_sql(column: str) -> str:
    return f"log1p(greatest(`{column}`, 0))"


def _scaled_features_sql(
    feature_cols: Sequence[str], means: Sequence[float], scales: Sequence[float]
) -> str:
    scaled_exprs = (
        f"({_log1p_sql(name)} - {mean!r}D) * {scale!r}D"
        for name, mean, scale in zip(feature_cols, means, scales)
    )
    return f"array({', '.join(scaled_exprs)})"
