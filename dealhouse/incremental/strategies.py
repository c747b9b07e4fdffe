"""Incremental write strategies, with support for initial loads, schema evolution and microbatches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnNames, as_column_names
from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.operators import merging
from dealhouse.operators.ordering import get_latest_per_key
from dealhouse.operators.schemas import (
    compare_schemas,
    conform_to_schema,
    reconcile_schemas,
)
from dealhouse.sources.scratch import materialized
from dealhouse.sources.tables import Table


class IncrementalStrategy(ABC):
    """Base class for applying a batch to a table. ``target`` holds the table's rows, in the batch's schema."""

    @abstractmethod
    def combine(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        """Return the table's rows after applying the batch."""

    def apply_in_place(self, table: Table, batch: DataFrame) -> bool:
        """Apply the batch without a full table rewrite if possible, and return whether it was applied."""
        return False

    def without(self, columns: Sequence[str]) -> IncrementalStrategy:
        """Return this strategy adjusted for a batch in which ``columns`` were missing and have been null-filled."""
        return self


@dataclass(frozen=True)
class Append(IncrementalStrategy):
    """Insert every batch row."""

    def combine(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return target.unionByName(batch)

    def apply_in_place(self, table: Table, batch: DataFrame) -> bool:
        table.append(batch)
        return True


@dataclass(frozen=True)
class DeleteInsert(IncrementalStrategy):
    """Delete rows whose keys appear in the batch, then insert the batch; see :func:`merging.delete_insert`."""

    keys: ColumnNames
    condition: str = "true"

    def combine(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return merging.delete_insert(target, batch, **asdict(self))

    def apply_in_place(self, table: Table, batch: DataFrame) -> bool:
        return _rewrite_partitions_by_key(self, table, batch, self.keys, self.condition)


@dataclass(frozen=True)
class Merge(IncrementalStrategy):
    """Update selected columns of matched rows and insert unmatched rows; see :func:`merging.merge`."""

    keys: ColumnNames
    update: Sequence[str] | None = None
    exclude: Sequence[str] | None = None
    condition: str | None = None

    def combine(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return merging.merge(target, batch, **asdict(self))

    def apply_in_place(self, table: Table, batch: DataFrame) -> bool:
        return _rewrite_partitions_by_key(self, table, batch, self.keys)

    def without(self, columns: Sequence[str]) -> IncrementalStrategy:
        if self.update is None:
            return replace(self, exclude=[*(self.exclude or ()), *columns])
        return replace(
            self, update=[name for name in self.update if name not in columns]
        )


@dataclass(frozen=True)
class InsertOverwrite(IncrementalStrategy):
    """Delete the rows matching ``condition`` (all rows by default), then insert the batch."""

    condition: str = "true"

    def combine(self, target: DataFrame, batch: DataFrame) -> DataFrame:
        return merging.insert_overwrite(target, batch, self.condition)


@dataclass(frozen=True)
class OverwritePartitions(InsertOverwrite):
    """:class:`InsertOverwrite` with a predicate on the partition column. Other partitions are not read."""

    def apply_in_place(self, table: Table, batch: DataFrame) -> bool:
        table.append(batch, replacing=self.condition)
        return True


def default_strategy(keys: ColumnNames = ()) -> IncrementalStrategy:
    """Return :class:`DeleteInsert` if ``keys`` are given, otherwise :class:`Append`."""
    return DeleteInsert(keys) if keys else Append()


def apply_batch(
    table: Table,
    batch: DataFrame,
    strategy: IncrementalStrategy | ColumnNames = (),
    on_schema_change: str = "ignore",
    full_refresh: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Apply a batch in a single commit and return the table's rows.

    On the first run or a full refresh, the batch replaces the table, partitioned by ``partition_by``.
    ``on_schema_change`` is the policy passed to :func:`reconcile_schemas`. Pass the table's key columns as
    ``strategy`` to use the :func:`default_strategy`.
    """
    if full_refresh or not table.exists():
        return table.replace(batch, partition_by)
    version = table.version()
    strategy = (
        strategy
        if isinstance(strategy, IncrementalStrategy)
        else default_strategy(strategy)
    )
    schema = reconcile_schemas(version.columns, batch.schema, on_schema_change)
    strategy = strategy.without(compare_schemas(schema, batch.schema).removed)
    schema_diff = compare_schemas(version.columns, schema)
    batch = conform_to_schema(batch, schema)
    is_backward_compatible = not (schema_diff.removed or schema_diff.retyped)
    if is_backward_compatible and strategy.apply_in_place(table, batch):
        return table.read()
    return table.replace(
        strategy.combine(conform_to_schema(table.read(), schema), batch),
        version.partition_by,
    )


def append_new_rows(
    table: Table, source: DataFrame, watermark_column: str, full_refresh: bool = False
) -> DataFrame:
    """Append source rows loaded after the table's high watermark and return the table's rows.

    The watermark is collected first so it can be pushed down to the source scan as a literal, skipping old files.
    """
    if table.exists() and not full_refresh:
        high_watermark = table.read().select(F.max(watermark_column)).first()[0]
        if high_watermark is not None:
            source = source.filter(
                F.col(watermark_column) > timestamp_ntz_literal(high_watermark)
            )
    return apply_batch(table, source, Append(), full_refresh=full_refresh)


def merge_microbatches(
    table: Table,
    changes: DataFrame,
    keys: ColumnNames,
    batch_column: str,
    order: ColumnNames,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Upsert ``changes`` in chronological microbatches, one commit each, and return the table's rows.

    ``batch_column`` is a date column on both sides that identifies a row's microbatch. Each microbatch is deduplicated
    by key, keeping the greatest ``order``, and never overwrites rows from a later one. ``first`` and ``last`` can thus
    rerun a single microbatch or resume after a failure. The ``merged_slice`` bookmark records the last one merged.
    """
    keys = as_column_names(keys)
    if not keys:
        raise ValueError("merging by time slice needs a key")
    changes_in_range = changes.filter(
        f"`{batch_column}` BETWEEN DATE '{first}' AND DATE '{last}'"
    )
    deduplicated = conform_to_schema(
        get_latest_per_key(changes_in_range, [batch_column, *keys], order),
        table.version().columns,
    )
    # Partition all microbatches in one pass so each merge reads only its own partition.
    with materialized(
        deduplicated, "slices", partition_by=batch_column
    ) as microbatches:
        for (batch_date,) in sorted(
            microbatches.select(batch_column).distinct().collect()
        ):
            batch = microbatches.filter(F.col(batch_column) == batch_date)
            table.upsert(
                batch,
                keys,
                order=batch_column,
                bookmarks={"merged_slice": batch_date.isoformat()},
            )
    return table.read()


def _rewrite_partitions_by_key(
    strategy: IncrementalStrategy,
    table: Table,
    batch: DataFrame,
    keys: ColumnNames,
    condition: str = "true",
) -> bool:
    """Apply a keyed strategy to the partitions containing the batch's keys, unless the batch adds new columns."""
    if not keys or batch.columns != table.version().columns.names:
        return False
    table.rewrite(
        batch.select(*as_column_names(keys)).dropna(),
        partial(strategy.combine, batch=batch),
        condition,
    )
    return True
