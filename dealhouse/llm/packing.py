"""Bin packing of pieces into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, whose size depends on the
capacity rather than the corpus. Spark then numbers the pieces by length and assigns them to the planned slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.llm.documents import pack_row, unpack_with_results
from dealhouse.llm.workspace import workspace
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.ordering import assign_row_numbers

_SLOT_SCHEMA = "length bigint, first_number bigint, end_number bigint, first_bin bigint, per_bin bigint, first_offset bigint"


class PackingPattern(NamedTuple):
    """A bin layout with ``pieces[length]`` pieces of each length, repeated ``bins`` times."""

    pieces: Mapping[int, int]
    bins: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Every row gets its own slot, including duplicates. Each sequence is filled contiguously from offset 0, up to
    ``capacity``. Pieces of equal length are assigned in hash order, which randomises the corpus order. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    sort_columns = alias_expressions(
        length="CAST(length AS bigint)",
        draw="xxhash64(doc_id, piece)",
        serial="monotonically_increasing_id()",
    )
    with workspace(spark, "packing") as work:
        rows = work.store(pieces.select(pack_row(), *sort_columns))
        counts = dict(
            rows.groupBy(F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"))
            .count()
            .collect()
        )
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces have no length from 1 to {capacity}"
            )
        numbered, _ = assign_row_numbers(rows, ["length", "draw", "serial"], "number")

    slots = create_small_dataframe(
        spark, _generate_slots(plan_bins(counts, capacity), counts), _SLOT_SCHEMA
    )
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        "number >= first_number AND number < end_number"
    )
    position_columns = alias_expressions(
        sequence_id="first_bin + (number - first_number) DIV per_bin",
        offset="first_offset + (number - first_number) % per_bin * length",
    )
    return unpack_with_results(
        assigned.select("row", *position_columns), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        *alias_expressions(
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))"
        )
    )
    ids_sql = "aggregate(parts.ids, X'', (before, own) -> concat(before, own))"
    return grouped.select(
        "sequence_id",
        *alias_expressions(ids=ids_sql, doc_ids="parts.doc_id", offsets="parts.offset"),
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> Iterator[PackingPattern]:
    """Yield patterns that combine the longest remaining piece with the subset of pieces that minimises slack.

    Each pattern is repeated as often as possible, which at least halves the remaining count of one of its lengths.
    There are therefore only a few patterns per length, however many pieces there are.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pieces = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(pieces, num_bins)


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the pieces from ``counts`` with the largest total length up to ``capacity``. Ties favour earlier lengths.

    This is the subset-sum recurrence on a bitset: bit ``total`` is set once some combination reaches that total.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in _binary_split_counts(counts, capacity):
        next_reachable = (reachable | reachable << length * count) & capacity_mask
        if next_reachable != reachable:
            steps.append((length, count, reachable))
            reachable = next_reachable
            if reachable >> capacity:
                break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, count, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def _binary_split_counts(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Split each length's usable count into groups of 1, 2, 4 and so on, which can sum to any count up to it."""
    for length, count in counts.items():
        remaining = min(count, capacity // length)
        max_group_size = 1
        while remaining:
            group_size = min(max_group_size, remaining)
            yield length, group_size
            remaining = remaining - group_size
            max_group_size = 2 * max_group_size


def _generate_slots(
    patterns: Iterable[PackingPattern], counts: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece numbers to bins and offsets."""
    lengths = sorted(counts)
    next_number = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=1))
    )
    first_bin = 0
    for pieces, num_bins in patterns:
        offset = 0
        for length, per_bin in sorted(pieces.items(), reverse=True):
            yield length, next_number[length], next_number[
                length
            ] + per_bin * num_bins, first_bin, per_bin, offset
            next_number[length] += per_bin * num_bins
            offset += per_bin * length
        first_bin += num_bins
