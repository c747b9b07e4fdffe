"""Exact substring deduplication: remove every byte covered by a long substring that occurs earlier in the corpus.

A *window* is a substring of ``min_bytes``. Its *anchor* is one of its complete phrases, chosen by content alone, so equal
windows have equal anchors. Consecutive windows with the same anchor form a *segment*. The job has three steps:

1. Parse all texts and count the anchors. Windows whose anchor is unique cannot have duplicates.
2. Process the remaining, repetitive part of the corpus. Deduplicate segments, keeping the earliest, and repartition
   by anchor. Each task sorts its windows using the suffix arrays of the dictionary and the parse, which makes equal
   windows adjacent, and emits the first occurrence of each.
3. Treat every window that neither step emitted as a duplicate. Only first occurrences are joined back to the
   documents, so a passage with a billion copies costs one row.

Hashes are used only for grouping and partitioning. Window equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.batches import (
    TextBuffer,
    as_text_buffer,
    binary_column,
    sliding_uint64_view,
    find_runs,
    hash_spans,
    list_column,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    slices,
    text_udf,
)
from dealhouse.llm.documents import DOCUMENT_KEY, select_keyed_texts
from dealhouse.llm.prefix_free import (
    HASHED_BYTES,
    find_triggers,
    sliding_min,
    sort_suffixes,
)
from dealhouse.llm.workspace import workspace
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

# Periodic text keeps the same anchor indefinitely, so segments are split at multiples of this many windows.
_PAGE = 2**12

# A *run* of windows is packed into one integer: start position * _RUN + window count.
_RUN = 2**32


class _Segments(NamedTuple):
    """Parallel arrays of each segment's text index, packed run, anchor hash and number of anchor occurrences."""

    text: np.ndarray
    run: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, skew_threshold_bytes: int = 2**20
) -> DataFrame:
    """Remove each byte of the UTF-8 texts covered by a substring of ``min_bytes`` that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap,
    never span documents, and are matched against the original input. Returns ``doc_id``, ``n_bytes``, ``removed``
    (the maximal removed ranges, ``start`` to ``end``) and ``kept`` (the remaining bytes; a range may split a
    character). All rows of a document get the same result. Anchors with more than ``skew_threshold_bytes`` of
    distinct segments are repartitioned by individual window, which bounds task memory without changing the result.
    """
    if min_bytes < 20:
        raise ValueError("min_bytes must be at least 20")
    texts = select_keyed_texts(documents)
    with workspace(documents.sparkSession, "suffixes") as scratch:
        unique_runs = scratch.store(_find_unique_anchor_runs(texts, min_bytes))
        segments = scratch.store(
            _deduplicate_segments(
                _find_candidate_segments(texts, unique_runs, min_bytes)
            ),
            compression="zstd",
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            *alias_expressions(anchor_bytes="sum(length(segment))")
        )
        skewed_anchors = scratch.store(
            anchor_sizes.filter(f"anchor_bytes > {skew_threshold_bytes}")
        )
        partitioned = (
            _split_skewed_anchors(segments, skewed_anchors, min_bytes)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        first_occurrences = partitioned.mapInArrow(
            partial(_find_first_occurrence_runs, min_bytes),
            "rank bigint, text_hash bigint, run bigint",
        )
        run_lists = (
            first_occurrences.groupBy(*DOCUMENT_KEY)
            .agg(*alias_expressions(runs="collect_list(run)"))
            .unionByName(unique_runs)
        )
        first_runs = materialize(
            run_lists.groupBy(*DOCUMENT_KEY).agg(
                *alias_expressions(runs="flatten(collect_list(runs))")
            ),
            "first-windows",
        )

    dedup_udf = text_udf(
        partial(_remove_duplicate_ranges, min_bytes),
        "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>",
    )
    joined = texts.join(first_runs, DOCUMENT_KEY, "left")
    result = joined.select(
        "doc_id",
        *alias_expressions(
            n_bytes="CAST(length(utf8) AS bigint)", cut=dedup_udf("utf8", "runs")
        ),
    )
    return result.select("doc_id", "n_bytes", "cut.*")


def _find_unique_anchor_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs only once in the corpus."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, buffer in slices(batch["utf8"]):
                segments = _find_segments(buffer, min_bytes)
                keys = {
                    name: batch[name][row_slice].take(segments.text)
                    for name in DOCUMENT_KEY
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "run": segments.run,
                        "anchor": segments.anchor,
                        "times": segments.occurrences,
                    }
                )

    schema = "rank bigint, text_hash bigint, run bigint, anchor bigint, times bigint"
    aggregations = alias_expressions(
        times="sum(times)", rank="min(rank)", text_hash="min(text_hash)", run="min(run)"
    )
    anchors = (
        texts.mapInArrow(extract_anchors, schema).groupBy("anchor").agg(*aggregations)
    )
    return (
        anchors.filter("times = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(*alias_expressions(runs="collect_list(run)"))
    )


def _find_candidate_segments(
    texts: DataFrame, unique_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the segments that are not in ``unique_runs``, with their bytes."""

    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, buffer in slices(batch["utf8"]):
                segments = _find_segments(buffer, min_bytes)
                starts = buffer.offsets[segments.text] + segments.run // _RUN
                is_unique = np.zeros(len(buffer.data), bool)
                is_unique[_locate_runs(buffer, batch["runs"][row_slice])[0]] = True
                text_indices, runs, anchors, starts = (
                    values[~is_unique[starts]] for values in (*segments[:3], starts)
                )
                lengths = runs % _RUN + min_bytes - 1
                segment_bytes = binary_column(
                    buffer.data[concat_ranges(starts, lengths)],
                    lengths_to_offsets(lengths),
                )
                keys = {
                    name: batch[name][row_slice].take(text_indices)
                    for name in DOCUMENT_KEY
                }
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "segment": segment_bytes,
                        **keys,
                        "start": runs // _RUN,
                    }
                )

    schema = (
        "anchor bigint, segment binary, rank bigint, text_hash bigint, start bigint"
    )
    return (
        texts.drop("doc_id")
        .join(unique_runs, DOCUMENT_KEY, "left")
        .mapInArrow(extract_segments, schema)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrences = segments.groupBy("anchor", "segment").agg(
        *alias_expressions(place="min(struct(rank, text_hash, start))")
    )
    return first_occurrences.select("anchor", "segment", "place.*")


def _split_skewed_anchors(
    segments: DataFrame, skewed_anchors: DataFrame, min_bytes: int
) -> DataFrame:
    """Explode the segments of ``skewed_anchors`` into single-window segments, each using its own hash as the anchor."""
    if skewed_anchors.isEmpty():
        return segments
    segment_key = [*DOCUMENT_KEY, "start"]
    shifts = alias_expressions(
        shift=f"explode(sequence(0, length(segment) - {min_bytes}))"
    )
    window_sql = f"substring(segment, shift + 1, {min_bytes})"
    window_segments = (
        join_skew_aware(segments, skewed_anchors, "anchor", segment_key, "left_semi")
        .select("*", *shifts)
        .select(
            *alias_expressions(anchor=f"xxhash64({window_sql})", segment=window_sql),
            *DOCUMENT_KEY,
            *alias_expressions(start="start + shift"),
        )
    )
    return join_skew_aware(
        segments, skewed_anchors, "anchor", segment_key, "left_anti"
    ).unionByName(_deduplicate_segments(window_segments))


def _trigger_width(min_bytes: int) -> int:
    return max(min_bytes // 5, HASHED_BYTES + 2)


def _find_segments(texts: TextBuffer, min_bytes: int) -> _Segments:
    """Group each text's consecutive windows into segments by anchor."""
    data, offsets = texts
    if not (np.diff(offsets) >= min_bytes).any():
        return _Segments(*[np.zeros(0, np.int64)] * 4)
    width = _trigger_width(min_bytes)
    uint64_view = sliding_uint64_view(data)
    triggers = find_triggers(uint64_view, width)

    # A window's anchor is the first phrase with the minimum priority among those that start early enough to end in it.
    priorities = np.full(len(data), 2**64 - 1, np.uint64)
    priorities[triggers] = mix64(uint64_view[triggers]) << 32 | np.arange(
        len(triggers), dtype=np.uint64
    )
    max_phrase_bytes = 2 * width - HASHED_BYTES
    anchor_indices = sliding_min(priorities, min_bytes - max_phrase_bytes + 1).astype(
        np.uint32
    )
    starts, ends, run_offsets = find_runs(
        _window_start_mask(offsets, min_bytes),
        offsets,
        np.flatnonzero(run_start_mask(anchor_indices)),
    )
    anchors = hash_spans(
        data,
        triggers[anchor_indices[starts]],
        triggers[anchor_indices[starts] + 1] + width,
    ).view(np.int64)

    text_indices = offsets_to_parent_indices(run_offsets)
    relative_starts = starts - offsets[text_indices]
    group_starts = np.flatnonzero(
        run_start_mask(text_indices, anchors, relative_starts // _PAGE)
    )
    runs = relative_starts[group_starts] * _RUN + np.add.reduceat(
        ends - starts, group_starts
    )
    return _Segments(
        text_indices[group_starts],
        runs,
        anchors[group_starts],
        np.diff(group_starts, append=len(starts)),
    )


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions with at least ``min_bytes`` remaining in their text."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - min_bytes + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([window_counts, lengths - window_counts]).ravel(),
    )


def _locate_runs(
    texts: TextBuffer, runs: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each text's runs into start and end positions in the text buffer."""
    packed_runs = runs.flatten().to_numpy()
    starts = (
        np.repeat(texts.offsets[:-1], runs.value_lengths().fill_null(0).to_numpy())
        + packed_runs // _RUN
    )
    return starts, starts + packed_runs % _RUN


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any range. No two ranges may have the same start or the same end."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_first_occurrence_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. The input segments must be sorted by anchor."""
    for batch in _rebatch_by_anchor(batches):
        data, offsets = as_text_buffer(batch["segment"])
        rank, text_hash, start = (
            batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
        )
        doc_order = np.lexsort((text_hash, rank))
        doc_ordinals = np.empty(len(batch), np.int64)
        doc_ordinals[doc_order] = np.cumsum(
            run_start_mask(rank[doc_order], text_hash[doc_order])
        )

        window_counts = np.diff(offsets) - min_bytes + 1
        positions = concat_ranges(doc_ordinals * _RUN + start, window_counts)
        order, is_group_start = sort_suffixes(
            data,
            concat_ranges(offsets[:-1], window_counts),
            min_bytes,
            _trigger_width(min_bytes),
        )
        ordered_positions = positions[order]
        group_starts = np.flatnonzero(is_group_start)
        is_first = np.empty(len(order), bool)
        is_first[order] = ordered_positions == np.repeat(
            np.minimum.reduceat(ordered_positions, group_starts),
            np.diff(group_starts, append=len(order)),
        )

        runs = find_runs(is_first, lengths_to_offsets(window_counts))
        segment_indices = offsets_to_parent_indices(runs.offsets)
        packed_runs = positions[runs.starts] % _RUN * _RUN + runs.ends - runs.starts
        yield pa.record_batch(
            {
                "rank": rank[segment_indices],
                "text_hash": text_hash[segment_indices],
                "run": packed_runs,
            }
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into batches of about one slice, splitting only at anchor boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice, _ in slices(batch["segment"]):
            combined = pa.concat_batches([*pending, batch[row_slice]])
            last_anchor_start = int(
                np.flatnonzero(run_start_mask(combined["anchor"].to_numpy()))[-1]
            )
            pending = [combined[last_anchor_start:]]
            if last_anchor_start:
                yield combined[:last_anchor_start]
    yield from pending


def _remove_duplicate_ranges(
    min_bytes: int, texts: TextBuffer, first_runs: pa.ListArray
) -> pa.Array:
    """Return the ranges covered by duplicate windows and the remaining bytes for each text."""
    data, offsets = texts
    is_first = _coverage_mask(len(data), *_locate_runs(texts, first_runs))
    duplicate_runs = find_runs(
        _window_start_mask(offsets, min_bytes) & ~is_first, offsets
    )
    is_removed = _coverage_mask(
        len(data), duplicate_runs.starts, duplicate_runs.ends + min_bytes - 1
    )

    starts, ends, range_offsets = find_runs(is_removed, offsets)
    text_starts = offsets[offsets_to_parent_indices(range_offsets)]
    removed_ranges = list_column(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        range_offsets,
    )
    remaining_bytes = binary_column(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[range_offsets]
    )
    return pa.StructArray.from_arrays(
        [removed_ranges, remaining_bytes], ["removed", "kept"]
    )
