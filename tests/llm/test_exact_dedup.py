"""Tests for exact deduplication. Texts that do not come from the sample tables are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from dealhouse.llm import exact_dedup, expected_sql
from dealhouse.llm.exact_dedup import (
    Snapshot,
    decisions,
    drop_exact_duplicates,
    find_exact_duplicates,
    ingest,
)
from dealhouse.llm.fuse_filter import build_filter
from dealhouse.llm.queries import exact_copies
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    create_edge_case_documents,
)
from tests.support import rows_of, sample_data_dir


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 50_000, dtype=np.uint64
    )
    members, non_members = keys[:size], keys[size:]
    fuse_filter = build_filter(np.concatenate([members, members[:5]]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 1.5 / 256
    assert len(fuse_filter.fingerprints) < 1.2 * size + 500


def test_sample_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_corpus_sql(
        exact_copies(spark, data_dir), data_dir, expected_sql.EXACT_COPIES
    )


def test_normalizes_only_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "a b ",
        "A b",
        "a\u00a0b",
        None,
        "",
        " ",
    ]
    result = find_exact_duplicates(documents(spark, enumerate(texts)), batches=3)
    assert [keep_id for _, keep_id in rows_of(result, "doc_id", "keep_id")] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


def test_deduplicates_later_batches_against_reopened_snapshots(
    spark, tmp_path, as_if_large, capsys
):
    batches = [
        [(50, "old"), (51, "own")],
        [(1, "old"), (3, "new"), (2, "new")],
        [(0, "old"), (4, "new"), (5, "last")],
    ]
    for batch_id, rows in enumerate(batches):
        previous_snapshots = [
            Snapshot.open(spark, f"{tmp_path}/day {day}") for day in range(batch_id)
        ]
        snapshot = ingest(
            documents(spark, rows), f"{tmp_path}/day {batch_id}", previous_snapshots
        )
    result = decisions(documents(spark, batches[-1]), [snapshot])
    assert rows_of(result, "doc_id", "keep_id", "kept") == [
        (0, 50, False),
        (4, 2, False),
        (5, 5, True),
    ]

    snapshot.texts().join(previous_snapshots[0].texts(), "digest").explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("snapshot_")
    ]


@pytest.mark.parametrize("batches", [1, 2])
def test_raises_on_hash_collision(spark, monkeypatch, batches):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: f"unhex(sha2(left({text}, 1), 256))"
    )
    with pytest.raises(PySparkException, match="different texts have the digest"):
        find_exact_duplicates(documents(spark, [(1, "ab"), (2, "ac")]), batches)


def test_handles_edge_case_rows(spark):
    corpus = create_edge_case_documents(spark)
    assert rows_of(
        find_exact_duplicates(corpus).filter("group_size > 1"),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 1, 3, False),
        (None, 4, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]
    deduplicated = drop_exact_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert [doc_id for (doc_id,) in rows_of(deduplicated, "doc_id")] == [
        -7,
        1,
        3,
        4,
        5,
        5,
        2**62,
    ]
    assert find_exact_duplicates(documents(spark, [])).collect() == []
