"""Feature extraction for the quality classifier: structural statistics, hashed words and hashed metadata."""

import string

import numpy as np
import pyarrow as pa

from dealhouse.llm.batches import (
    Spans,
    TextBuffer,
    find_runs,
    find_words,
    hash_shingles,
    hash_spans,
    hash_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from dealhouse.llm.factorization_machine import SparseRows

# A feature vector has three parts, in this order.
STRUCTURE_FEATURES = 2**8
METADATA_FEATURES = 2**12
WORD_FEATURES = 2**17
TOTAL_FEATURES = STRUCTURE_FEATURES + METADATA_FEATURES + WORD_FEATURES

# Each statistic is also one-hot encoded into this many bins, so the model can learn nonlinear effects.
LEVELS = 8

_HASH_BITS = 48


def extract_features(texts: TextBuffer, metadata_hashes: pa.ListArray) -> SparseRows:
    """Return one sparse row per text. Word weights are square roots of term frequencies, so they have unit L2 norm."""
    n_texts = len(texts.offsets) - 1
    words = find_words(texts)
    hashes = hash_words(texts, words)
    text_indices, term_hashes, term_counts = _count_per_text(hashes, words.offsets)
    frequencies = term_counts / np.diff(words.offsets)[text_indices]

    statistics = np.sqrt(
        np.column_stack(
            [
                *_byte_class_ratios(texts),
                *_layout_features(texts, words, hashes, text_indices, frequencies),
            ]
        )
    )
    row_indices, stat_indices = np.indices(statistics.shape).reshape(2, -1)
    bins = np.minimum(statistics.ravel() * LEVELS, LEVELS - 1).astype(np.int64)
    metadata_indices = metadata_hashes.flatten().to_numpy() % METADATA_FEATURES
    feature_groups = [
        (row_indices, stat_indices * (LEVELS + 1) + LEVELS, 2 * statistics.ravel()),
        (
            row_indices,
            stat_indices * (LEVELS + 1) + bins,
            np.full(len(row_indices), 0.5),
        ),
        (
            offsets_to_parent_indices(metadata_hashes.offsets.to_numpy()),
            STRUCTURE_FEATURES + metadata_indices,
            np.ones(len(metadata_indices)),
        ),
        (
            text_indices,
            STRUCTURE_FEATURES + METADATA_FEATURES + term_hashes % WORD_FEATURES,
            np.sqrt(frequencies),
        ),
    ]
    rows, features, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_texts))
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _byte_class_ratios(texts: TextBuffer) -> list[np.ndarray]:
    """Return the ratios of uppercase letters, digits, basic punctuation, exclamation marks, other symbols and newlines."""
    basic_punctuation = ".,;:?'\"()-"
    symbols = "".join(sorted(set(string.punctuation) - set(basic_punctuation) - {"!"}))
    lengths = np.diff(texts.offsets)
    counts = np.bincount(
        offsets_to_parent_indices(texts.offsets) * 256 + texts.data,
        minlength=256 * len(lengths),
    ).reshape(-1, 256)
    byte_classes = (
        string.ascii_uppercase,
        string.digits,
        basic_punctuation,
        "!",
        symbols,
        "\n",
    )
    return [
        counts[:, list(byte_class.encode())].sum(axis=1) / np.maximum(lengths, 1)
        for byte_class in byte_classes
    ]


def _layout_features(
    texts: TextBuffer,
    words: Spans,
    hashes: np.ndarray,
    text_indices: np.ndarray,
    frequencies: np.ndarray,
) -> list[np.ndarray]:
    """Return length, word length and repetition features in [0, 1]. ``text_indices`` maps term ``frequencies`` to texts."""
    word_counts = np.diff(words.offsets)
    parent_indices = offsets_to_parent_indices(words.offsets)
    word_lengths = words.ends - words.starts
    lines = find_runs(texts.data != ord("\n"), texts.offsets)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent_indices, values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    return [
        10 / (10 + word_counts),
        mean_per_text(np.minimum(word_lengths, 20) / 20),
        mean_per_text(word_lengths == 1),
        mean_per_text((word_lengths == 2) | (word_lengths == 3)),
        mean_per_text(~run_start_mask(parent_indices, hashes)),
        np.bincount(text_indices, frequencies**2, len(word_counts)),
        (word_counts - np.bincount(text_indices, minlength=len(word_counts)))
        / np.maximum(word_counts, 1),
        _repetition_ratio(*hash_shingles(hashes, words.offsets, 4)),
        _repetition_ratio(
            hash_spans(texts.data, lines.starts, lines.ends), lines.offsets
        ),
    ]


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_indices, _, counts = _count_per_text(hashes, offsets)
    return np.bincount(text_indices, counts - 1, len(offsets) - 1) / np.maximum(
        np.diff(offsets), 1
    )


def _count_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, truncated hash) pairs and their counts as parallel arrays."""
    truncated_hashes = (hashes >> (64 - _HASH_BITS)).astype(np.int64)
    pairs, counts = np.unique(
        offsets_to_parent_indices(offsets) << _HASH_BITS | truncated_hashes,
        return_counts=True,
    )
    return pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1), counts
