"""Document quality scoring with a factorisation machine trained on labelled examples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.batches import (
    TextBuffer,
    list_column,
    lengths_to_offsets,
    release_memory,
    text_udf,
)
from dealhouse.llm.documents import UTF8
from dealhouse.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit,
)
from dealhouse.llm.text_features import TOTAL_FEATURES, extract_features

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size model (about 5 MB) over the full ``text``, with ``metadata`` columns as categorical features."""

    machine: FactorizationMachine
    metadata: tuple[str, ...] = ()

    def score(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

        Rows are scored independently without a shuffle, including empty documents, duplicates and rows with no id.
        Null metadata is treated as its own category.
        """
        scored = documents.withColumn(
            "score", self._probability(documents.sparkSession)
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving the input schema."""
        return documents.filter(self._probability(documents.sparkSession) >= threshold)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(tuple(self.machine))

        def predict_probabilities(texts: TextBuffer, metadata: pa.Array) -> pa.Array:
            return pa.array(
                FactorizationMachine(*broadcast_model.value).probabilities(
                    extract_features(texts, metadata)
                )
            )

        return text_udf(predict_probabilities, "double")(
            F.expr(UTF8), _metadata_hashes(self.metadata)
        )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids; only their ids are
    broadcast and only their features collected. Null or unknown ids, and ids with null or conflicting labels, are
    skipped. If an id has several texts, the lexicographically smallest is used. With no examples every score is 0.5.
    """
    model = fit(
        *_collect_examples(documents, labels, metadata, max_examples),
        TOTAL_FEATURES,
        training,
    )
    release_memory()
    return QualityClassifier(model, tuple(metadata))


def _collect_examples(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[str], max_examples: int
) -> tuple[SparseRows, np.ndarray]:
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(*alias_expressions(label="min(quality)", other="max(quality)"))
        .filter("label = other")
    )
    matched_labels = consistent_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    inputs = documents.select(
        "doc_id",
        F.struct(
            *alias_expressions(utf8=UTF8, metadata=_metadata_hashes(metadata))
        ).alias("input"),
    )
    examples = (
        inputs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*alias_expressions(input="min(input)"))
    )

    featurize = text_udf(
        _feature_lists, "struct<features: array<int>, values: array<float>>"
    )
    featurized = examples.select(
        "doc_id", "label", featurize("input.utf8", "input.metadata").alias("row")
    )
    table = featurized.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    values = table["values"].combine_chunks()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return rows, table["label"].to_numpy()


def _metadata_hashes(columns: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(index), F.col(name).cast("string"))
        for index, name in enumerate(columns)
    )
    return F.array(*hashes).cast("array<bigint>")


def _feature_lists(texts: TextBuffer, metadata: pa.Array) -> pa.Array:
    rows = extract_features(texts, metadata)
    columns = [
        list_column(rows.features, rows.offsets),
        list_column(rows.values, rows.offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["features", "values"])
