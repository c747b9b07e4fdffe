"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.batches import (
    TextBuffer,
    mix64,
    lengths_to_offsets,
    slices,
    text_udf,
)
from dealhouse.llm.documents import UTF8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17

# Sentinel bucket, after the regular ones, for n-grams with no letters. Its counts are discarded and its weight is zero.
_IGNORED_BUCKET = 2**BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: the sorted languages, their log priors, and a log probability per bucket and language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the whole ``text``, and ``score``, its posterior probability.

        Rows are scored independently, without a shuffle. Ties go to the language that sorts first. A text that is
        null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
        """
        broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        labels = np.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        def classify(texts: TextBuffer) -> pa.Array:
            label_indices, scores = _classify(
                texts, log_priors, broadcast_log_probs.value
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels[label_indices]), pa.array(scores)],
                ["language", "posterior"],
            )

        prediction_col = text_udf(
            classify, "struct<language: string, posterior: double>"
        )(F.expr(UTF8))
        predictions = documents.withColumn("lang_pred", prediction_col)
        return predictions.withColumns(
            {
                "lang_pred": F.col("lang_pred.language"),
                "score": F.col("lang_pred.posterior"),
            }
        )


def train_language_model(
    documents: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the n-gram counts of rows with a non-null ``lang``. Duplicate rows are counted each time.

    Counts are pre-aggregated per task, so a dominant language causes no skew. The model takes 0.5 MB per language;
    exceeding ``max_languages`` raises ``ValueError``, which bounds the data that is collected and broadcast.
    """
    examples = documents.filter("lang IS NOT NULL").select(
        *alias_expressions(lang="CAST(lang AS string)", utf8=UTF8)
    )
    language_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    languages = tuple(row.lang for row in language_counts)

    partial_counts = examples.mapInArrow(
        lambda batches: _count_ngrams(batches, languages), "cell bigint, times bigint"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(*alias_expressions(times="sum(times)"))
        .toArrow()
    )
    counts = np.full((len(languages), _IGNORED_BUCKET), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["times"].to_numpy()
    log_probabilities = np.zeros((_IGNORED_BUCKET + 1, len(languages)), np.float32)
    log_probabilities[:_IGNORED_BUCKET] = np.log(
        counts / counts.sum(axis=1, keepdims=True)
    ).T
    priors = np.array([row["count"] for row in language_counts], np.float64)
    return LanguageModel(languages, np.log(priors / priors.sum()), log_probabilities)


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(_IGNORED_BUCKET + 1, np.int64)
            )
            for _, texts in slices(
                batch["utf8"].filter(compute.equal(batch["lang"], language))
            ):
                for buckets in _ngram_buckets(_extract_letters(texts)[0]):
                    bucket_counts += np.bincount(buckets, minlength=len(bucket_counts))
    for language, bucket_counts in counts_by_language.items():
        seen_buckets = np.flatnonzero(bucket_counts[:_IGNORED_BUCKET])
        yield pa.record_batch(
            {
                "cell": languages.index(language) * _IGNORED_BUCKET + seen_buckets,
                "times": bucket_counts[seen_buckets],
            }
        )


def _classify(
    texts: TextBuffer, log_priors: np.ndarray, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most likely language index (-1 if undetermined) and its posterior probability."""
    letters, offsets = _extract_letters(texts)
    if not len(log_priors):
        return np.full(len(offsets) - 1, -1), np.zeros(len(offsets) - 1)
    joint_log_probs = np.tile(log_priors, (len(offsets) - 1, 1))
    # Multiply the sparse text-by-bucket counts by the log probability matrix, one language at a time.
    for buckets in _ngram_buckets(letters):
        for language_index, bucket_log_probs in enumerate(log_probabilities.T):
            joint_log_probs[:, language_index] += np.add.reduceat(
                bucket_log_probs[buckets], offsets[:-1], dtype=np.float64
            )
    posteriors = 1 / np.exp(
        joint_log_probs - joint_log_probs.max(axis=1, keepdims=True)
    ).sum(axis=1)
    has_letter = np.maximum.reduceat(letters, offsets[:-1]) > 0
    return (
        np.where(has_letter, joint_log_probs.argmax(axis=1), -1),
        posteriors * has_letter,
    )


def _extract_letters(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 for non-letters) and text offsets. Zero padding stops n-grams spanning texts."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [
        padding + text.decode(errors="replace").lower() + padding
        for text in texts.to_list()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    lookup = np.bincount(code_points)
    seen_code_points = np.flatnonzero(lookup)
    lookup[seen_code_points] = [
        code_point if chr(code_point).isalpha() else 0
        for code_point in seen_code_points
    ]
    return lookup.astype(np.uint64)[code_points], lengths_to_offsets(
        [len(text) for text in padded]
    )


def _ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position, or ``_IGNORED_BUCKET`` if it has no letters."""
    padded = np.concatenate([np.zeros(MAX_NGRAM_LENGTH, np.uint64), letters])
    hashes = np.zeros(len(letters), np.uint64)
    for lag, multiplier in enumerate(
        mix64(np.arange(1, MAX_NGRAM_LENGTH + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[MAX_NGRAM_LENGTH - lag : len(padded) - lag] * multiplier
        # Adding the multiplier distinguishes an n-gram with a leading non-letter from the shorter n-gram without it.
        yield np.where(
            hashes == 0,
            _IGNORED_BUCKET,
            ((hashes + multiplier) >> (64 - BUCKET_BITS)).view(np.int64),
        )
