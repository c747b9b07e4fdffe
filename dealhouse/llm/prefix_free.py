"""Suffix sorting via prefix-free parsing (Boucher, Gagie, Kuhnle et al., 2019).

A *trigger* is a string of ``width`` bytes whose minimum rolling 8-byte hash is its first or last. This depends only on
those bytes, and guarantees that triggers are at most ``width - 8`` bytes apart in any text. A *phrase* runs from the
start of one trigger to the end of the next. The *dictionary* holds the distinct phrases, and the *parse* is the text as
a sequence of phrases. No phrase suffix longer than its closing trigger is a proper prefix of another, so the suffixes
of the text can be sorted by their phrase suffix, with ties broken by the following suffix of the parse.
"""

from collections.abc import Callable

import numpy as np

from dealhouse.llm.batches import GOLDEN_RATIO_64, sliding_uint64_view, run_start_mask

HASHED_BYTES = 8


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_triggers(words: np.ndarray, width: int) -> np.ndarray:
    """Return the start offsets of all triggers, given the :func:`sliding_uint64_view` of a text."""
    hashes = (words[:-HASHED_BYTES] * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
    min_hashes = sliding_min(hashes, width - HASHED_BYTES + 1)
    return np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes)
        | (hashes[width - HASHED_BYTES :] == min_hashes)
    )


def sort_suffixes(
    data: np.ndarray, positions: np.ndarray, depth: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``positions`` by their first ``depth`` bytes.

    Returns the sort order, as indices into ``positions``, and a mask of the sorted suffixes that differ from their
    predecessor in those bytes. Every suffix must have at least ``depth`` bytes, and ``depth`` must be at least twice
    the trigger ``width``.
    """
    # Zero padding adds a final trigger and keeps reads up to the maximum phrase length in bounds.
    data = np.concatenate([data, np.zeros(2 * width, np.uint8)])
    words = sliding_uint64_view(data, ">")
    bounds = find_triggers(sliding_uint64_view(data[:-width]), width)
    bounds = np.concatenate([[0], bounds[bounds > 0]])
    starts, ends = bounds[:-1], bounds[1:] + width

    dictionary = _sort_strings(words, starts, ends)
    parse = dictionary.ranks
    phrase_indices = np.repeat(np.arange(len(starts)), np.diff(bounds))[positions]

    # Sort each suffix of a distinct phrase only once, using the phrase's canonical occurrence in the dictionary.
    canonical_phrases = dictionary.order[parse[phrase_indices]]
    canonical_positions = starts[canonical_phrases] + positions - starts[phrase_indices]
    by_position = np.zeros(len(data), np.int64)
    by_position[canonical_positions] = ends[canonical_phrases]
    distinct_positions = np.flatnonzero(by_position)
    by_position[distinct_positions] = _sort_strings(
        words, distinct_positions, by_position[distinct_positions]
    ).ranks
    suffix_ranks = by_position[canonical_positions]

    order = np.argsort(
        suffix_ranks * len(parse)
        + _rank_parse_suffixes(dictionary, depth)[phrase_indices + 1]
    )
    tied = np.flatnonzero(~run_start_mask(suffix_ranks[order]))
    sorted_positions = positions[order]
    for offset in (depth - 8, *range(0, depth - 8, 8)):
        tied = tied[
            words[sorted_positions[tied] + offset]
            == words[sorted_positions[tied - 1] + offset]
        ]
    differs = np.ones(len(order), bool)
    differs[tied] = False
    return order, differs


class _PartitionRefinement:
    """A sort order refined one key at a time. An item's rank is the start index of its group of tied items."""

    def __init__(self, size: int) -> None:
        self.order = np.arange(size)
        self.ranks = np.zeros(size, np.int64)
        self.tied = np.arange(size)

    def refine(self, key_func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Break ties with an additional sort key, which is computed for tied items only."""
        if not len(self.tied):
            return
        items = self.order[self.tied]
        ranks, keys = self.ranks[items], key_func(items)
        key_order = (
            np.argsort(keys)
            if ranks[0] == ranks[-1]
            else self._sort_within(ranks, keys)
        )
        items = items[key_order]
        is_group_start = run_start_mask(ranks, keys[key_order])
        self.order[self.tied] = items
        self.ranks[items] = np.maximum.accumulate(self.tied * is_group_start)
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]

    @staticmethod
    def _sort_within(ranks: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices that sort ``keys`` within each group of equal rank.

        In repetitive text most groups remain tied, so only groups with differing keys are sorted.
        """
        is_group_start = run_start_mask(ranks)
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        order = np.arange(len(keys))
        to_sort = np.flatnonzero(needs_sort[group_ids])
        order[to_sort] = to_sort[np.lexsort((keys[to_sort], ranks[to_sort]))]
        return order


def _sort_strings(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _PartitionRefinement:
    """Sort a prefix-free set of strings, eight bytes at a time."""
    refinement = _PartitionRefinement(len(starts))
    lengths = ends - starts
    masks = np.array(
        [2**64 - 2 ** (64 - 8 * num_bytes) for num_bytes in range(9)], np.uint64
    )
    for offset in range(0, lengths.max(initial=0), 8):
        refinement.refine(
            lambda tied: words[starts[tied] + offset]
            & masks[np.clip(lengths[tied] - offset, 0, 8)]
        )
    return refinement


def _rank_parse_suffixes(phrases: _PartitionRefinement, depth: int) -> np.ndarray:
    """Rank the parse's suffixes to ``depth`` phrases by prefix doubling, refining ``phrases`` in place."""
    prefix_length = 1
    while prefix_length < depth and len(phrases.tied):
        shifted_ranks = np.concatenate([phrases.ranks, np.full(prefix_length, -1)])[
            prefix_length:
        ]
        phrases.refine(shifted_ranks.take)
        prefix_length *= 2
    return phrases.ranks
