"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit of text is normalised and hashed. The digests are grouped across the corpus, with partial aggregation in
each task, and every occurrence but the earliest is removed from its document.

Nearly every word starts a sliding window, so windows are first grouped as whole segments. If all segments with the
same anchor are equal, they are compared in place of their windows. The remaining segments are expanded and grouped
window by window. The result is equivalent to grouping every window.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column, alias_expressions
from dealhouse.llm.batches import TextBuffer, slices, text_udf
from dealhouse.llm.documents import DOCUMENT_KEY, RANK, TEXT_HASH, UTF8
from dealhouse.llm.word_windows import (
    HashedSpans,
    find_segments,
    find_windows,
    normalize_and_casefold,
)
from dealhouse.llm.workspace import Workspace, workspace
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

# Unit separators. A separator belongs to the preceding unit and is removed with it.
LINE = re.compile(r"\n")
PARAGRAPH = re.compile(r"\n\s*\n")
_SENTENCE_END = re.compile(r"[.!?] +|[。！？]")

# Spark sorts fastest when the leading column has high cardinality. Priorities are mostly equal, so they go last.
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "priority"]
_OCCURRENCE_KEY = [*DOCUMENT_KEY, "start"]
_CONTENT_KEY = ["anchor", "digest"]
_UNIT_SCHEMA = (
    "doc_id bigint, rank bigint, text_hash bigint, priority double, "
    "start bigint, end bigint, anchor bigint, digest bigint"
)
_SPAN_FIELDS = ("start", "end", "kept_doc_id", "kept_start")


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into deduplication units at each ``separator``, :data:`LINE` or :data:`PARAGRAPH`.

    Units are compared after Unicode compatibility normalisation, case folding and collapsing whitespace. Normalised
    units shorter than ``min_chars`` are never matched on their own, since short lines recur without being copied.

    However, a copied passage is often pasted into the middle of a line, or is a list of short lines. So unless
    ``passage_chars`` is None, each minimal run of whole sentences with at least that many characters is also a unit.
    A separator ends a sentence, but not a run. In that case every window of ``passage_words`` whitespace-delimited
    words is a unit too, so a long passage is matched in full even if it starts and ends mid-sentence.
    """

    separator: re.Pattern = LINE
    min_chars: int = 30
    passage_chars: int | None = 80
    passage_words: int = 50

    def of(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield the start, end and normalised text of each line, paragraph or run of sentences."""
        # Sentences that have not yet started a passage: their normalised text and (sentence, line) start offsets.
        pending = deque()
        pending_starts = deque()
        pending_chars = 0
        for start, end in _split_spans(self.separator, text, 0, len(text)):
            content_end = start + len(text[start:end].rstrip())
            if content_end == start:
                continue
            sentences = []
            for sentence_start, sentence_end in _split_spans(
                _SENTENCE_END, text, start, content_end
            ):
                sentences.append(
                    normalized := normalize_unit(text[sentence_start:sentence_end])
                )
                if not self.passage_chars:
                    continue
                pending.append(normalized)
                pending_starts.append((sentence_start, start))
                pending_chars += len(normalized) + 1
                while pending_chars > self.passage_chars:
                    passage_start, line_start = pending_starts.popleft()
                    if passage_start > line_start or sentence_end < content_end:
                        yield passage_start, sentence_end, " ".join(pending)
                    elif line_start < start or pending_chars <= self.min_chars:
                        # Whole lines include their trailing separator. A single line of min_chars is yielded below.
                        yield passage_start, end, " ".join(pending)
                    pending_chars -= len(pending.popleft()) + 1
            if len(line := " ".join(sentences)) >= self.min_chars:
                yield start, end, line


def deduplicate_units(
    documents: DataFrame, units: UnitConfig = UnitConfig(), priority: ColumnLike = "0"
) -> DataFrame:
    """Keep only the earliest occurrence of each unit of text, as defined by ``units``.

    Occurrences are ordered by the numeric ``priority`` (ascending, nulls last), then by ``doc_id``, then by position.
    Each output row has ``doc_id``, the remaining ``text`` (empty for null input), and the ``removed`` spans. A span has
    a ``start`` and ``end`` in code points of the original text, and the ``kept_doc_id`` and ``kept_start`` of the
    retained occurrence of its first unit. Duplicate rows of a document all get the same result.
    """
    if units.passage_words < 1:
        raise ValueError("passage_words must be positive")
    ranked = documents.select(
        *alias_expressions(
            doc_id="CAST(doc_id AS bigint)", priority=as_column(priority).cast("double")
        ),
        *alias_expressions(rank=RANK, text_hash=TEXT_HASH, utf8=UTF8),
    ).fillna({"priority": float("inf")})

    with workspace(documents.sparkSession, "units") as work:
        candidates = _filter_shared_anchors(
            ranked.mapInArrow(partial(_digest_units, units), _UNIT_SCHEMA), work
        )
        varying_anchors = (
            candidates.filter("varies")
            .groupBy(*_DOCUMENT_COLUMNS)
            .agg(*alias_expressions(anchors="collect_set(anchor)"))
        )
        windows = work.store(
            ranked.join(varying_anchors, _DOCUMENT_COLUMNS).mapInArrow(
                partial(_digest_windows, units), _UNIT_SCHEMA
            )
        )
        occurrences = (
            candidates.filter("NOT varies").drop("varies").unionByName(windows)
        )
        sort_key = "struct(priority, rank, text_hash, start, doc_id)"
        earliest = occurrences.groupBy(*_CONTENT_KEY).agg(
            *alias_expressions(kept=f"min({sort_key})", times="count(*)")
        )
        duplicate_groups = work.store(earliest.filter("times > 1").drop("times"))
        duplicates = join_skew_aware(
            occurrences, duplicate_groups, _CONTENT_KEY, _OCCURRENCE_KEY, "inner"
        ).filter(f"{sort_key} != kept")
        spans = duplicates.select(
            *_DOCUMENT_COLUMNS,
            "start",
            "end",
            *alias_expressions(kept_doc_id="kept.doc_id", kept_start="kept.start"),
        )
        merged_spans = materialize(_merge_overlaps(spans), "cuts")

    span_type = ", ".join(f"{name}: bigint" for name in _SPAN_FIELDS)
    remove_spans_udf = text_udf(
        _remove_spans, f"struct<text: string, removed: array<struct<{span_type}>>>"
    )
    joined = ranked.join(merged_spans, _DOCUMENT_COLUMNS, "left")
    return joined.select(
        "doc_id", remove_spans_udf("utf8", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def normalize_unit(unit: str) -> str:
    return " ".join(normalize_and_casefold(unit).split())


def _split_spans(
    separator: re.Pattern, text: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    bounds = [start, *map(re.Match.end, separator.finditer(text, start, end))]
    return pairwise(bounds if bounds[-1] == end else [*bounds, end])


def _filter_shared_anchors(occurrences: DataFrame, work: Workspace) -> DataFrame:
    """Return rows whose anchor occurs more than once, with ``varies`` flagging anchors that have different digests."""
    with workspace(occurrences.sparkSession, "anchors") as anchor_work:
        occurrences = anchor_work.store(occurrences)
        anchor_stats = occurrences.groupBy("anchor").agg(
            *alias_expressions(times="count(*)", varies="min(digest) != max(digest)")
        )
        shared_anchors = anchor_work.store(
            anchor_stats.filter("times > 1").drop("times")
        )
        return work.store(
            join_skew_aware(
                occurrences, shared_anchors, "anchor", _OCCURRENCE_KEY, "inner"
            )
        )


def _digest_units(
    units: UnitConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _decoded_slices(batches):
        hashed_units = [
            (row_index, start, end, hashlib.sha256(normalized.encode()).digest()[:16])
            for row_index, text in enumerate(texts)
            for start, end, normalized in units.of(text)
        ]
        if hashed_units:
            # These units only ever match in full, so half of their hash serves as the anchor.
            *position_columns, hashes = zip(*hashed_units)
            hash_halves = np.frombuffer(b"".join(hashes), "<i8")
            yield _build_unit_batch(
                batch,
                HashedSpans(
                    *map(np.array, position_columns),
                    hash_halves[::2],
                    hash_halves[1::2],
                ),
            )
        if units.passage_chars:
            yield _build_unit_batch(batch, find_segments(texts, units.passage_words))


def _digest_windows(
    units: UnitConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _decoded_slices(batches):
        yield _build_unit_batch(
            batch,
            find_windows(
                texts, units.passage_words, batch["anchors"].flatten().to_numpy()
            ),
        )


def _decoded_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for row_slice, texts in slices(batch["utf8"]):
            yield batch[row_slice], [
                text.decode(errors="replace") for text in texts.to_list()
            ]


def _build_unit_batch(batch: pa.RecordBatch, spans: HashedSpans) -> pa.RecordBatch:
    keys = {
        name: batch[name].take(spans.text) for name in ("doc_id", *_DOCUMENT_COLUMNS)
    }
    return pa.record_batch(
        {
            **keys,
            **{name: getattr(spans, name) for name in ("start", "end", *_CONTENT_KEY)},
        }
    )


def _remove_spans(texts: TextBuffer, spans: pa.Array) -> pa.Array:
    remaining_texts = []
    removed_spans = [doc_spans or [] for doc_spans in spans.to_pylist()]
    for data, doc_spans in zip(texts.to_list(), removed_spans):
        text = data.decode(errors="replace")
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            len(text),
        ]
        remaining_texts.append(
            "".join(text[start:end] for start, end in zip(starts, ends))
        )
    span_list_type = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
    return pa.StructArray.from_arrays(
        [pa.array(remaining_texts), pa.array(removed_spans, span_list_type)],
        ["text", "removed"],
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a sorted array, merging overlapping spans into the first of them."""
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "start", F.desc("end"), "kept_doc_id", "kept_start"
    )
    preceding_frame = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_ends = alias_expressions(
        reached=F.max("end").over(preceding_frame),
        last_end=F.max("end").over(full_frame),
    )
    first_spans = spans.select("*", *max_ends).filter(
        "reached IS NULL OR start >= reached"
    )
    merged = first_spans.withColumn(
        "joined_end", F.coalesce(F.lead("reached").over(doc_window), "last_end")
    )
    span_sql = "struct(start, joined_end AS end, kept_doc_id, kept_start)"
    return merged.groupBy(*_DOCUMENT_COLUMNS).agg(
        *alias_expressions(spans=f"sort_array(collect_list({span_sql}))")
    )
