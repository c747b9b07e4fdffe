"""Tests for sampling a corpus to target proportions. Texts outside the sample tables are synthetic."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from dealhouse.llm import mixing, workspace
from dealhouse.llm.mixing import Mixture, MixtureTarget, keyword_topic
from dealhouse.llm.queries import mixture_draws
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_runs_no_python,
    documents,
    create_edge_case_documents,
)
from tests.support import get_query_plan, rows_of, sample_data_dir

SOURCES = {"web": 2, "books": 1, None: 1}
LANGUAGES = {"en": 3, "de": 1}


@pytest.fixture
def corpus(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' END AS source",
        "IF(id % 10 = 0 OR id % 3 = 0, 'de', 'en') AS lang",
        "least(id % 11, 1) AS topic",
    )


def shares(rows: list, column: str, weight_column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row[weight_column] * row.n_tokens
    return {value: total / totals.total() for value, total in totals.items()}


def test_rates_and_sampled_copies_match_target_marginals(corpus):
    mixture = Mixture(
        (
            MixtureTarget("source", SOURCES),
            MixtureTarget("lang", LANGUAGES),
            MixtureTarget("topic", exponent=0),
        ),
        0.5,
        9,
    )
    draws = mixture.draw(corpus).collect()
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25},
        "lang": {"en": 0.75, "de": 0.25},
    }
    for column, expected in {**target_shares, "topic": {0: 0.5, 1: 0.5}}.items():
        assert shares(draws, column, "rate") == pytest.approx(expected, abs=1e-3)
        assert shares(draws, column, "copies") == pytest.approx(expected, abs=0.015)
    assert sum(row.rate * row.n_tokens for row in draws) == pytest.approx(
        0.5 * sum(row.n_tokens for row in draws)
    )
    sampled_df = mixture.sample(corpus.repartition(3))
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        {row.doc_id: row.copies for row in draws}
    )


@pytest.mark.parametrize("cells_per_task", [100, 1])
def test_rates_match_reference_raking(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    tokens = np.array([[900, 50, 0], [200, 300, 40], [10, 80, 500]])
    raked = tokens.astype(float)
    for _ in range(500):
        for axis in (1, 0):
            raked *= 0.1 * tokens.sum() / 3 / raked.sum(axis, keepdims=True)
    rows = [([str(a), str(b)], int(count)) for (a, b), count in np.ndenumerate(tokens)]
    mixture = Mixture(
        (MixtureTarget("a", exponent=0), MixtureTarget("b", exponent=0)), 0.1
    )
    rates = rows_of(
        mixture.fit(documents(spark, rows, "cell array<string>, tokens bigint"))
    )
    assert [rate for _, rate in rates] == pytest.approx(
        raked[tokens > 0] / tokens[tokens > 0], rel=2e-3
    )


def test_query_plan_does_not_grow_with_iterations(spark, monkeypatch, caplog):
    operators = []
    original_write = workspace.write_parquet

    def record_plan_and_write(df, path):
        operators[-1] += re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)
        original_write(df, path)

    monkeypatch.setattr(workspace, "write_parquet", record_plan_and_write)
    rows = [(["a", "x"], 900), (["a", None], 20), (["b", "x"], 10), (["b", None], 100)]
    cells_df = documents(spark, rows, "cell array<string>, tokens bigint")
    for max_sweeps, should_converge in (5, False), (200, True):
        operators.append([])
        caplog.clear()
        Mixture(
            (MixtureTarget("source", exponent=0), MixtureTarget("lang", exponent=0)),
            0.1,
            max_sweeps=max_sweeps,
        ).fit(cells_df)
        assert ("still move" not in caplog.text) == should_converge
    assert operators[0] and operators[0] == operators[1]
    assert not re.search("Python|Pandas|Arrow", " ".join(operators[1]))


def test_single_task_and_join_based_fits_produce_same_rates(spark, monkeypatch):
    rows = [
        (["a", "x"], 700),
        (["a", None], 30),
        ([None, "x"], 90),
        ([None, None], 5),
        (["b", "x"], 40),
    ]
    cells_df = documents(spark, [*rows, rows[1]], "cell array<string>, tokens bigint")
    mixture = Mixture(
        (
            MixtureTarget("source", {"a": 2, None: 1}),
            MixtureTarget("lang", exponent=0.3),
        ),
        0.7,
        2,
        max_sweeps=5,
    )
    single_task_rates = sorted(row.rate for row in mixture.fit(cells_df).collect())
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 1)
    assert sorted(row.rate for row in mixture.fit(cells_df).collect()) == pytest.approx(
        single_task_rates, rel=1e-12
    )


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(corpus):
    draws_df = Mixture((MixtureTarget("source", {"web": 1, "books": 1}),), 0.6).draw(
        corpus
    )
    rates = dict(draws_df.select("source", "rate").distinct().collect())
    assert rates == pytest.approx({"web": 2 / 3, "books": 1, None: 0}, abs=0.01)


def test_token_shortfall_is_redistributed_until_sources_are_exhausted(spark, caplog):
    rows = [
        (["a", "en"], 10),
        (["b", "en"], 200),
        (["b", "xx"], 190),
        (["c", "en"], 600),
    ]
    cells_df = documents(spark, rows, "cell array<string>, tokens bigint")
    mixture = Mixture(
        (MixtureTarget("source", exponent=0), MixtureTarget("lang", {"en": 1})), 0.5
    )
    assert [rate for _, rate in rows_of(mixture.fit(cells_df))] == pytest.approx(
        [1, 1, 0, 290 / 600], rel=2e-3
    )
    assert "tokens wanted" not in caplog.text
    assert [
        rate for _, rate in rows_of(replace(mixture, share=0.9).fit(cells_df))
    ] == pytest.approx([1, 1, 0, 1])
    assert "only 810 of the 900 tokens wanted" in caplog.text


def test_topic_is_derived_from_most_frequent_long_word(spark):
    texts = [
        "harbour",
        "mountain harbour a a a harbour elephant",
        "mountain",
        "harbour mountain mountain",
        "a",
        None,
    ]
    topics = [
        topic
        for _, topic in rows_of(
            documents(spark, enumerate(texts)), "doc_id", keyword_topic(10**6)
        )
    ]
    assert topics[0] == topics[1] != topics[2] == topics[3] and topics[4:] == [
        None,
        None,
    ]


def test_sample_data_is_rebalanced_without_python_udfs(spark, capsys):
    draws_df = mixture_draws(spark, sample_data_dir("sf0.01"))
    assert_runs_no_python(draws_df, capsys)
    rows = draws_df.selectExpr("*", "1 AS whole").collect()
    smoothed_weights = {
        lang: share**0.7 for lang, share in shares(rows, "lang", "whole").items()
    }
    expected = {
        lang: weight / sum(smoothed_weights.values())
        for lang, weight in smoothed_weights.items()
    }
    assert len(rows) == 1000 and shares(rows, "lang", "probability") == pytest.approx(
        expected, abs=0.005
    )


def test_sample_data_yields_target_token_fraction(spark):
    draws_df = mixture_draws(spark, sample_data_dir("sf0.1"))
    fraction_exprs = (
        f"sum({copies} * n_tokens) / sum(n_tokens)"
        for copies in ("probability", "int(selected)")
    )
    expected, actual = draws_df.selectExpr(*fraction_exprs).first()
    assert expected == pytest.approx(0.6, abs=0.002) and actual == pytest.approx(
        0.6, abs=0.02
    )


def test_handles_edge_case_rows(spark, as_if_large):
    mixture = Mixture((MixtureTarget("doc_id > 3"), MixtureTarget("rate")), 1.0)
    corpus = create_edge_case_documents(spark)
    assert [row.rate for row in mixture.draw(corpus).collect()] == pytest.approx(
        [1] * len(EDGE_CASE_ROWS)
    )
    assert mixture.sample(corpus).dtypes == corpus.dtypes
    assert replace(mixture, tokens="NULL").sample(corpus).collect() == []
    assert mixture.draw(corpus.limit(0)).collect() == []
