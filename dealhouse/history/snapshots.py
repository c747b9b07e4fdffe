"""Snapshot-based SCD Type 2 history tables. Each run compares the source with the current version of every key."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnNames, as_column_names, alias_expressions
from dealhouse.functions.dates import utc_now, timestamp_ntz_literal
from dealhouse.functions.hashing import row_checksum
from dealhouse.loading.states import PendingLoad
from dealhouse.operators.merging import require_unique_keys
from dealhouse.sources.tables import Table

HARD_DELETE_MODES = ("ignore", "invalidate", "new_record")
SCD_METADATA_COLUMNS = (
    "valid_from",
    "valid_to",
    "scd_updated_at",
    "scd_id",
    "is_tombstone",
    "is_current",
)


class StaleSnapshotError(ValueError):
    """Raised when changes must take effect at the snapshot time, but it is not later than the previous snapshot."""


@dataclass(frozen=True)
class Snapshot:
    """Snapshot definition for a history table with the source columns plus :data:`SCD_METADATA_COLUMNS`.

    With only ``updated_at``, a row has changed when that column is later than its current version's ``valid_from``.
    With ``check``, it has changed when a listed column (any column for ``"all"``) differs under null-safe comparison.
    A new version starts at ``updated_at`` if configured, otherwise at the snapshot time.

    A key deleted from the source stays current with ``hard_deletes="ignore"``, is closed with ``"invalidate"``, and
    also gets a current tombstone row with ``"new_record"``. Current versions end at ``open_end``, null by default.
    """

    keys: ColumnNames
    updated_at: str | None = None
    check: Sequence[str] | Literal["all"] | None = None
    hard_deletes: str = "ignore"
    open_end: datetime | None = None

    def __post_init__(self) -> None:
        if not (self.updated_at or self.check):
            raise ValueError("a snapshot needs a modification time or columns to check")
        if self.hard_deletes not in HARD_DELETE_MODES:
            raise ValueError(
                f"hard_deletes must be one of {', '.join(HARD_DELETE_MODES)}"
            )

    def take(
        self, table: Table, source: DataFrame, snapshot_time: datetime | None = None
    ) -> None:
        """Update the history table from ``source``, creating it on the first run.

        Closed versions are immutable and stored in an append-only partition, so a run rewrites only current versions.
        Runs are idempotent. Raises ``KeyViolationError`` if the source has null or duplicate keys, and
        :class:`StaleSnapshotError` if a change would otherwise be lost or recorded out of order.
        """
        snapshot_time = snapshot_time or utc_now()
        require_unique_keys(source, self.keys)
        previous_time = get_last_snapshot_time(table)
        if previous_time is None:
            table.replace(
                self.first_versions(source, snapshot_time),
                "is_current",
                {"taken_at": snapshot_time.isoformat()},
            )
            return
        if snapshot_time <= previous_time:
            changed = self._compare(table.read(), source, snapshot_time).filter(
                "outcome != 'same'"
            )
            change_count, undated_count = changed.selectExpr(
                "count(*)", "count_if(NOT has_own_time)"
            ).first()
            if undated_count:
                raise StaleSnapshotError(
                    f"{undated_count} changes for {table.path} need a run later than {previous_time}, not {snapshot_time}"
                )
            if not change_count:
                return
        bookmarks = {"taken_at": max(snapshot_time, previous_time).isoformat()}
        table.append(
            self.next_versions(table.read(), source, snapshot_time),
            replacing="is_current",
            bookmarks=bookmarks,
        )

    def catch_up(
        self,
        table: Table,
        load: PendingLoad,
        snapshot_times: Sequence[datetime],
        condition: str = "true",
    ) -> DataFrame:
        """Snapshot the rows matching ``condition`` at each of ``snapshot_times`` and return the history.

        The last snapshot includes all deliveries and always runs. Earlier ones run only once: the first reads only
        the stored rows, and each subsequent one also includes deliveries before its timestamp.
        """
        previous_time = get_last_snapshot_time(table) or datetime.min
        for snapshot_time in snapshot_times[:-1]:
            if snapshot_time > previous_time:
                source = load.outcome(snapshot_time) if table.exists() else load.stored
                self.take(table, source.filter(condition), snapshot_time)
        self.take(table, load.outcome().filter(condition), snapshot_times[-1])
        return table.read()

    def first_versions(self, source: DataFrame, snapshot_time: datetime) -> DataFrame:
        """Build the initial history, with one current version per source row."""
        initial_rows = source.select(
            *alias_expressions(
                new=_row_struct_sql(source, _source_types(source)),
                changed_at=self._source_time(snapshot_time),
            )
        )
        return self._as_history(initial_rows, [_version_sql("true", "new")])

    def next_versions(
        self, history: DataFrame, source: DataFrame, snapshot_time: datetime
    ) -> DataFrame:
        """Return the rows that replace the current versions: unchanged, newly closed and new versions.

        New source columns are added to the schema and are null in earlier versions.
        """
        version_exprs = [
            _version_sql(
                "outcome = 'same'",
                "old",
                start="valid_from",
                is_tombstone="is_tombstone",
            ),
            _version_sql(
                "outcome IN ('changed', 'vanished')",
                "old",
                "valid_from",
                "changed_at",
                "is_tombstone",
            ),
            _version_sql("outcome IN ('new', 'changed')", "new"),
        ]
        if self.hard_deletes == "new_record":
            version_exprs.append(
                _version_sql("outcome = 'vanished'", "old", is_tombstone="true")
            )
        return self._as_history(
            self._compare(history, source, snapshot_time), version_exprs
        )

    def changes(
        self, history: DataFrame, source: DataFrame, snapshot_time: datetime
    ) -> DataFrame:
        """Return the change set a run would apply: the source columns plus ``change_type`` and ``changed_at``.

        A new key produces an ``insert``. A changed key produces an ``update``, closing its version, and an ``insert``.
        A deleted key produces a ``delete`` with null non-key source columns, unless hard deletes are ignored.
        """
        keys = as_column_names(self.keys)
        change_types_sql = "map('new', array('insert'), 'changed', array('update', 'insert'), 'vanished', array('delete'))"
        return self._compare(history, source, snapshot_time).selectExpr(
            *(f"`{key}`" for key in keys),
            f"explode({change_types_sql}[outcome]) AS change_type",
            *(f"new.`{name}`" for name in source.columns if name not in keys),
            "changed_at",
        )

    def _compare(
        self, history: DataFrame, source: DataFrame, snapshot_time: datetime
    ) -> DataFrame:
        """Return one row per key with its ``old`` and ``new`` values, ``outcome`` and effective timestamp."""
        keys = as_column_names(self.keys)
        target = history.drop(*SCD_METADATA_COLUMNS)
        added_columns = {
            name: dtype
            for name, dtype in _source_types(source).items()
            if name not in target.columns
        }
        column_types = dict(target.dtypes) | added_columns
        current_versions = history.filter("is_current")
        old = current_versions.select(
            *keys,
            *alias_expressions(old=_row_struct_sql(target, column_types)),
            "valid_from",
            "is_tombstone",
        )
        new = source.select(
            *keys,
            *alias_expressions(
                new=_row_struct_sql(source, column_types),
                source_time=self._source_time(snapshot_time),
            ),
        )
        joined = old.join(new, keys, "full")
        new_key_condition = "old IS NULL"
        if self.updated_at and self.hard_deletes == "invalidate":
            # Without tombstones, closed versions are the only evidence that a key existed before.
            last_closed = (
                history.filter("NOT is_current")
                .groupBy(*keys)
                .agg(*alias_expressions(left_at="max(valid_to)"))
            )
            joined = joined.join(last_closed, keys, "left")
            new_key_condition = (
                "old IS NULL AND (left_at IS NULL OR source_time > left_at)"
            )

        delete_condition = (
            "false" if self.hard_deletes == "ignore" else "NOT is_tombstone"
        )
        outcome = f"""CASE WHEN old IS NULL THEN 'new'
                           WHEN new IS NULL THEN IF({delete_condition}, 'vanished', 'same')
                           WHEN is_tombstone OR {self._differs(target, source)} THEN 'changed' ELSE 'same' END"""
        # Use the source timestamp only if it advances the key's history, so validity intervals never overlap.
        use_source_time = F.expr(f"{new_key_condition} OR source_time > valid_from")
        changed_at = F.when(use_source_time, F.col("source_time")).otherwise(
            timestamp_ntz_literal(snapshot_time)
        )
        has_own_time = use_source_time.eqNullSafe(True) & F.lit(bool(self.updated_at))
        return joined.select(
            "*",
            *alias_expressions(
                outcome=outcome, changed_at=changed_at, has_own_time=has_own_time
            ),
        )

    def _differs(self, target: DataFrame, source: DataFrame) -> str:
        if not self.check:
            return "source_time > valid_from"
        check_columns = (
            source.columns if self.check == "all" else as_column_names(self.check)
        )
        if missing_columns := set(check_columns) - set(source.columns):
            raise ValueError(f"the source has no columns {sorted(missing_columns)}")
        if set(check_columns) - set(target.columns):
            return "true"
        return " OR ".join(
            f"NOT (old.`{name}` <=> new.`{name}`)" for name in check_columns
        )

    def _source_time(self, snapshot_time: datetime) -> Column:
        return (
            F.col(self.updated_at).cast("timestamp_ntz")
            if self.updated_at
            else timestamp_ntz_literal(snapshot_time)
        )

    def _as_history(self, df: DataFrame, version_exprs: list[str]) -> DataFrame:
        open_end = (
            timestamp_ntz_literal(self.open_end) if self.open_end else F.lit(None)
        )
        keys = (f"row.`{key}`" for key in as_column_names(self.keys))
        derived_columns = alias_expressions(
            valid_to=F.coalesce("valid_to", open_end),
            scd_updated_at="valid_from",
            scd_id=row_checksum(*keys, "left(string(valid_from), 19)"),
        )
        return (
            df.selectExpr(f"inline(array({', '.join(version_exprs)}))")
            .filter("row IS NOT NULL")
            .select(
                "row.*", "valid_from", *derived_columns, "is_tombstone", "is_current"
            )
        )


def get_last_snapshot_time(table: Table) -> datetime | None:
    """Return the time of the latest snapshot, or ``None`` if the history table does not exist."""
    return (
        datetime.fromisoformat(table.version().bookmarks["taken_at"])
        if table.exists()
        else None
    )


def _source_types(source: DataFrame) -> dict[str, str]:
    if conflicting_columns := set(source.columns) & set(SCD_METADATA_COLUMNS):
        raise ValueError(
            f"rename the source columns {sorted(conflicting_columns)}, which the history needs for itself"
        )
    return dict(source.dtypes)


def _row_struct_sql(df: DataFrame, column_types: dict[str, str]) -> str:
    """Build SQL that packs a row into a struct matching ``column_types``, with null for columns missing from ``df``."""
    values = {
        name: f"`{name}`" if name in df.columns else "NULL" for name in column_types
    }
    return f"struct({', '.join(f'CAST({values[name]} AS {dtype}) AS `{name}`' for name, dtype in column_types.items())})"


def _version_sql(
    condition: str,
    row: str,
    start: str = "changed_at",
    end: str = "NULL",
    is_tombstone: str = "false",
) -> str:
    """Build SQL for a version struct, null unless ``condition`` holds. The version is current if ``end`` is omitted."""
    return f"""IF({condition}, struct({row} AS row, {start} AS valid_from, CAST({end} AS timestamp_ntz) AS valid_to,
                                 {is_tombstone} AS is_tombstone, {end} IS NULL AS is_current), NULL)"""
