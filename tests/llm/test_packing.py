"""Tests for tokenization and sequence packing. Texts outside the sample tables are synthetic."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from dealhouse.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from dealhouse.llm.queries import TOKENIZER_FILE, pack_documents, packed_pieces
from dealhouse.llm.tokens import tokenize_and_chunk, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    load_sample_texts,
)
from tests.support import sample_data_dir

TRICKY_TEXTS = [
    "It's ΟΔΟΣ. İ, don't!! e.g.;x 1,000.5?'s",
    "a<|endoftext|>b <|ENDOFTEXT|> c.<|startoftext|>",
    "e \u0301x e\u0301. a\u00a0b\u2003c\x1c\x85d\x0b\x0c\u3000日本語。:",
    ".starts with a mark and ends in a letter",
]
LENGTH_COUNTS_STRATEGY = strategies.dictionaries(
    strategies.integers(1, 30), strategies.integers(0, 5), max_size=5
)


def expected_chunks(rows, tokenizer_file: str, max_tokens: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            chunks[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunks


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(database=None, deadline=None)
@given(LENGTH_COUNTS_STRATEGY, strategies.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(length_counts, capacity):
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    subset = solve_subset_sum(length_counts, capacity)
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert subset <= Counter(length_counts)


@settings(database=None, deadline=None)
@given(LENGTH_COUNTS_STRATEGY, strategies.sampled_from([1, 10**12 + 7]))
def test_bin_plan_assigns_each_chunk_once_with_bounded_pattern_count(
    length_counts, factor
):
    counts = Counter(
        {length: count * factor for length, count in length_counts.items()}
    )
    assigned_counts = Counter()
    patterns = list(plan_bins(counts, 30))
    for pattern, num_bins in patterns:
        assert sum(Counter(pattern).elements()) <= 30
        assigned_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert assigned_counts == counts and len(patterns) <= 6 * len(length_counts)


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(num_bins for _, num_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    rows = [*enumerate(TRICKY_TEXTS), (9, None)]
    chunks = tokenize_and_chunk(
        documents(spark, rows).coalesce(1), tokenizer_path(name), 7, 1
    ).collect()
    assert Counter(
        (*row[:4], zlib.crc32(row.ids)) for row in chunks
    ) == expected_chunks(rows, name, 7)


def test_sample_data_packs_into_minimum_number_of_sequences(spark):
    packed_rows = packed_pieces(spark, sample_data_dir("sf0.01")).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_chunks(
        load_sample_texts().items(), TOKENIZER_FILE, 4096
    )
    assert count_gapless_sequences(packed_rows, 4096) == math.ceil(
        sum(row.length for row in packed_rows) / 4096
    )


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    corpus = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(30)]
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(corpus, tokenizer_path(TOKENIZER_FILE), 64, 1), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_handles_edge_case_rows(spark, as_if_large):
    packed_rows = pack_documents(create_edge_case_documents(spark)).collect()
    assert Counter(row[:5] for row in packed_rows) == expected_chunks(
        EDGE_CASE_ROWS, TOKENIZER_FILE, 4096
    )
    count_gapless_sequences(packed_rows, 4096)
    assert pack_documents(documents(spark, [])).collect() == []


def test_packs_duplicate_chunks_and_rejects_oversized_chunks(spark):
    chunks_df = spark.range(1000).selectExpr(
        "7 AS doc_id", "0 AS piece", "3 AS length", "'x' AS number", "'x' AS offset"
    )
    packed_df = pack_pieces(chunks_df, 10)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "number",
        "sequence_id",
        "offset",
    ]
    assert count_gapless_sequences(packed_df.collect(), 10) == 334
    with pytest.raises(ValueError, match="1000 pieces"):
        pack_pieces(chunks_df, 2)
