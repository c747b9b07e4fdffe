"""Hash fixed-size sliding windows of words, ignoring line and sentence boundaries.

A *window* is a fixed number of consecutive words. Its *anchor* is the minimum hash of its half-length shingles, so
equal windows have equal anchors (winnowing; Schleimer et al., 2003). Windows that share one occurrence of an anchor
shingle form a *segment*. They are all distinct, since each contains the shingle at a different offset.
"""

import unicodedata
from typing import NamedTuple

import numpy as np

from dealhouse.llm.batches import (
    GOLDEN_RATIO_64,
    Spans,
    find_runs,
    hash_shingles,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from dealhouse.llm.prefix_free import sliding_min

# The highest Unicode whitespace code point is U+3000, so the entry after it covers all higher code points.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


class HashedSpans(NamedTuple):
    """Parallel arrays holding each span's text index, code point range, anchor hash and content digest."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def normalize_and_casefold(text: str) -> str:
    """Apply Unicode NFKC normalization and case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def find_segments(texts: list[str], window_size: int) -> HashedSpans:
    """Return the segments that together cover every window of ``window_size`` words."""
    (text_index, start, end, anchor, digest), segment_offsets = _hash_windows(
        texts, window_size
    )
    first = segment_offsets[:-1]
    last = segment_offsets[1:] - 1
    return HashedSpans(
        text_index[first],
        start[first],
        end[last],
        anchor[first],
        np.add.reduceat(digest, first),
    )


def find_windows(
    texts: list[str], window_size: int, anchors: np.ndarray
) -> HashedSpans:
    """Return the windows of ``window_size`` words whose anchor is in ``anchors``."""
    windows, _ = _hash_windows(texts, window_size)
    mask = np.isin(windows.anchor, anchors)
    return HashedSpans(*(values[mask] for values in windows))


def _hash_windows(texts: list[str], window_size: int) -> tuple[HashedSpans, np.ndarray]:
    """Return all hashed windows and the offsets that group them into segments."""
    words = _find_words(texts)
    counts = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    if not counts.any():
        return HashedSpans(*[np.zeros(0, np.int64)] * 5), np.zeros(1, np.int64)
    shingle_size = (window_size + 1) // 2
    shingles, shingle_offsets = hash_shingles(
        _hash_folded_words(texts), words.offsets, shingle_size
    )
    first_word = concat_ranges(words.offsets[:-1], counts)
    first_shingle = concat_ranges(shingle_offsets[:-1], counts)

    priorities = shingles << 32 | np.arange(len(shingles), dtype=np.uint64)
    anchor_indices = sliding_min(priorities, window_size - shingle_size + 1)[
        first_shingle
    ].astype(np.uint32)
    # The first and last shingles together cover the whole window.
    digests = mix64(
        shingles[first_shingle] * GOLDEN_RATIO_64
        + shingles[first_shingle + window_size - shingle_size]
    )
    locations = (
        offsets_to_parent_indices(lengths_to_offsets(counts)),
        words.starts[first_word],
        words.ends[first_word + window_size - 1],
    )
    windows = HashedSpans(
        *locations, shingles[anchor_indices].view(np.int64), digests.view(np.int64)
    )
    return windows, np.append(
        np.flatnonzero(run_start_mask(anchor_indices)), len(anchor_indices)
    )


def _find_words(texts: list[str]) -> Spans:
    """Return the word spans matching ``str.split``, as code point offsets within each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    starts, ends, word_offsets = find_runs(
        ~_IS_SPACE.take(code_points, mode="clip"), text_offsets
    )
    text_starts = text_offsets[offsets_to_parent_indices(word_offsets)]
    return Spans(starts - text_starts, ends - text_starts, word_offsets)


def _hash_folded_words(texts: list[str]) -> np.ndarray:
    # Delimit words with newlines: normalization can insert a space into a word, but never a line break.
    data = np.frombuffer(
        b"\n".join(
            normalize_and_casefold("\n".join(text.split())).encode() for text in texts
        ),
        np.uint8,
    )
    words = find_runs(data != ord("\n"), lengths_to_offsets([len(data)]))
    return hash_spans(data, words.starts, words.ends)
