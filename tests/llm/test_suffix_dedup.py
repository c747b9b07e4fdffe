"""Tests for substring deduplication. Texts outside the sample tables are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from dealhouse.llm.batches import sliding_uint64_view
from dealhouse.llm.prefix_free import find_triggers, sort_suffixes
from dealhouse.llm.queries import repeated_strings
from dealhouse.llm.suffix_dedup import deduplicate_substrings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
    remove_duplicate_substrings,
)
from tests.support import rows_of, sample_data_dir

BYTE_FRAGMENTS = [
    b"\x00",
    b"a",
    b"ab",
    b"\xff\xfe",
    b"\x00" * 30,
    b"the same old phrase again, ",
    bytes(range(40)),
]
REPETITIVE_BYTES_STRATEGY = strategies.lists(
    strategies.sampled_from(BYTE_FRAGMENTS), min_size=50, max_size=120
).map(b"".join)


@settings(database=None, deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, strategies.sampled_from([10, 13, 25]))
def test_prefix_free_parsing_sorts_suffixes_in_byte_order(text, width):
    data = np.frombuffer(text, np.uint8)
    depth = 2 * width
    assert (
        np.diff(find_triggers(sliding_uint64_view(data), width), prepend=-1).max()
        <= width - 8
    )

    order, is_new_prefix = sort_suffixes(
        data, np.arange(len(text) - depth + 1), depth, width
    )
    prefixes = [text[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes) and sorted(order) == list(range(len(order)))
    assert list(is_new_prefix) == [
        previous != current for previous, current in zip([None, *prefixes], prefixes)
    ]


def build_repetitive_corpus() -> dict[int, str]:
    rng = random.Random(3)
    passage = generate_text(7, 200)
    other = generate_text(8, 60)
    texts = [
        "a" * 9000,
        "ab" * 300 + "c" + "ab" * 90,
        "é" * 120,
        other[:-40],
        other[-40:] + passage[:70],
        other * 3,
    ]
    for i in range(60):
        start = rng.randrange(len(passage) - 130)
        excerpt = passage[start : start + rng.randrange(70, 130)]
        texts.append(
            generate_text(100 + i, rng.randrange(30))
            + excerpt
            + generate_text(200 + i, i % 3)
        )
    threshold_text = "".join(rng.choices("xyz", k=100))
    texts += [
        threshold_text,
        f"1{threshold_text}1",
        f"2{threshold_text[1:]}2",
        threshold_text[:99],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("min_bytes", "crowded_bytes"), [(100, 2**20), (100, 400), (20, 2**20)]
)
def test_removed_ranges_match_brute_force(spark, as_if_large, min_bytes, crowded_bytes):
    texts = build_repetitive_corpus()
    deduped_rows = deduplicate_substrings(
        documents(spark, texts.items()), min_bytes, crowded_bytes
    ).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.removed], row.kept)
        for row in deduped_rows
    }
    assert actual == remove_duplicate_substrings(texts, min_bytes)


def test_sample_data_results_match_brute_force(spark):
    texts = load_sample_texts()
    assert rows_of(repeated_strings(spark, sample_data_dir("sf0.01"))) == [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in remove_duplicate_substrings(texts, 100).items()
    ]


def test_handles_edge_case_rows(spark):
    deduped_rows = deduplicate_substrings(create_edge_case_documents(spark)).collect()
    assert len(deduped_rows) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, row.kept) for row in deduped_rows if row.removed] == [
        (None, b"")
    ]
    assert LONG_TEXT.encode() in [row.kept for row in deduped_rows]
    assert deduplicate_substrings(documents(spark, [])).collect() == []
