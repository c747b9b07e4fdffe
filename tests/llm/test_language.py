"""Tests for language identification. Texts that do not come from the sample tables are synthetic."""

import math
from collections import Counter

import pytest

from dealhouse.llm.language import BUCKET_BITS, train_language_model
from dealhouse.llm.queries import language_guesses, read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import rows_of, sample_data_dir

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
EXAMPLES = [
    (1, "The cat.", "en"),
    (2, "a hat", "en"),
    (3, "Die Katze saß", "de"),
    (4, "xyz", None),
    (5, None, "de"),
]


def count_ngrams(text: str) -> Counter:
    normalized = "".join(
        char if char.isalpha() else " " for char in f"   {text.lower()}   "
    )
    ngrams = (
        normalized[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


def test_posteriors_match_reference_naive_bayes(spark):
    log_likelihoods = {}
    for language in ("de", "en"):
        counts = sum(
            (
                count_ngrams(text or "")
                for _, text, lang in EXAMPLES
                if lang == language
            ),
            Counter(),
        )
        smoothed_total = counts.total() + 0.1 * 2**BUCKET_BITS
        log_likelihoods[language] = sum(
            math.log((counts[ngram] + 0.1) / smoothed_total)
            for ngram in count_ngrams("E!").elements()
        )
    expected_language = max(log_likelihoods, key=log_likelihoods.get)
    model = train_language_model(documents(spark, EXAMPLES, LABELLED_SCHEMA))
    (row,) = model.predict(documents(spark, [(1, "E!")])).collect()
    assert row.lang_pred == expected_language
    assert row.score == pytest.approx(
        1
        / sum(
            math.exp(value - log_likelihoods[expected_language])
            for value in log_likelihoods.values()
        ),
        1e-4,
    )


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions = (
        language_guesses(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .drop("text")
        .collect()
    )
    held_out_matches = [
        row.lang == row.lang_pred for row in predictions if row.held_out
    ]
    assert len(predictions) == 1000 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(held_out_matches) >= 0.98 * len(held_out_matches) > 150


def test_scores_full_text_and_breaks_ties_alphabetically(spark):
    model = train_language_model(
        documents(spark, [(1, "aaa", "y"), (2, "bbb", "x")], LABELLED_SCHEMA)
    )
    corpus = documents(spark, [(1, "bbb " * 100_000 + "aaa " * 100_100), (2, "ccc")])
    assert rows_of(model.predict(corpus), "doc_id", "lang_pred", "score") == [
        (1, "y", 1.0),
        (2, "x", 0.5),
    ]


def test_handles_edge_case_rows(spark):
    predictions = (
        train_language_model(documents(spark, EXAMPLES, LABELLED_SCHEMA))
        .predict(create_edge_case_documents(spark))
        .collect()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", row.score > 0) == (has_letter, has_letter)


def test_handles_empty_training_set_and_rejects_too_many_languages(spark):
    model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert model.predict(documents(spark, [])).collect() == []
    assert rows_of(model.predict(documents(spark, [(1, "word")]))) == [
        (1, "word", "und", 0.0)
    ]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            documents(spark, EXAMPLES, LABELLED_SCHEMA), max_languages=1
        )
