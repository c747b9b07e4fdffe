"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and Spark cannot overwrite a folder that it is reading. Every write therefore goes
to a new folder and, once it succeeds, is committed by a small version file that lists the table's current folders.
A failed job leaves the table unchanged, and readers keep the snapshot they started with. Nothing is ever deleted;
:meth:`Table.unused_folders` lists what a retention job may remove. A table supports one writer at a time.

Tables are copy-on-write regardless of size, so reading a table is a single plain Parquet scan.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from dealhouse.functions.columns import (
    ColumnLike,
    ColumnNames,
    as_column,
    as_column_names,
    alias_expressions,
    sql_identifier_list,
)
from dealhouse.operators import merging
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.ordering import get_latest_per_key
from dealhouse.operators.schemas import conform_to_schema, reconcile_schemas
from dealhouse.operators.skew import is_small, join_null_safe
from dealhouse.sources.files import FileSystem
from dealhouse.sources.parquet import write_parquet
from dealhouse.sources.scratch import materialized

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition column name used in folder paths when a table is partitioned by an expression.
_DERIVED_PARTITION = "partition_value"

Bookmarks = Mapping[str, str | int]


def hash_bucket_expr(keys: ColumnNames, buckets: int = 8) -> str:
    """Return a hash partition expression for tables without a time column, so updating few keys rewrites few buckets."""
    return f"pmod(xxhash64({sql_identifier_list(as_column_names(keys))}), {buckets})"


class TableNotFound(LookupError):
    """No table version has been committed at this path."""


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. ``bookmarks`` lets a job commit its progress atomically with the data.

    ``partition_by`` is a column, or a SQL expression such as ``trunc(loaded_at, 'month')``.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: Sequence[str] = ()
    partition_by: str | None = None
    view_of: str | None = None
    bookmarks: Bookmarks = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table stored at ``path``. Uses the session's Parquet codec unless ``compression`` is given."""

    def __init__(
        self, spark: SparkSession, path: str, compression: str | None = None
    ) -> None:
        self.spark = spark
        self.compression = compression
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)

    def exists(self) -> bool:
        return self._latest_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for version ``number``, defaulting to the current version."""
        number = number or self._latest_number()
        if not number:
            raise TableNotFound(f"there is no table at {self.path}")
        return Version(
            **json.loads(self._files.read_text(f"{self.path}/versions/{number}.json"))
        )

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes don't affect the returned DataFrame."""
        version = self.version(number)
        return (
            Table(self.spark, version.view_of).read()
            if version.view_of
            else self._scan(version, version.folders)
        )

    def changes_since(self, number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the partitions removed and added since version ``number``, as ``(removed, added)``.

        This includes every changed row, plus unchanged rows in the same partitions. No other partition is read.
        """
        previous = self.version(number)
        current = self.version()
        if previous.view_of or current.view_of:
            return self.read(number), self.read()
        removed = set(previous.folders) - set(current.folders)
        added = set(current.folders) - set(previous.folders)
        return self._scan(previous, sorted(removed)), self._scan(current, sorted(added))

    def create(
        self,
        schema: str | StructType,
        existing_files: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Create the table if it does not exist, either empty or referencing existing Parquet files in place.

        Existing files count as one partition, which is repartitioned by ``partition_by`` when any of its rows changes.
        """
        if not self.exists():
            struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            if existing_files and partition_by in struct.names:
                raise ValueError(
                    "a table on existing files can only be partitioned by an expression"
                )
            folders = (
                [FileSystem(self.spark, existing_files).absolute(existing_files)]
                if existing_files
                else []
            )
            self._commit(
                Version(
                    schema=struct.jsonValue(),
                    folders=folders,
                    partition_by=partition_by,
                )
            )

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        bookmarks: Bookmarks | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself. Return the stored rows."""
        number = self._latest_number()
        folders = self._write(rows, partition_by)
        self._commit(
            Version(number, rows.schema.jsonValue(), folders, partition_by), bookmarks
        )
        return self.read()

    def replace_with_view(self, source: Table) -> None:
        """Replace the table with a zero-copy view of ``source`` that is resolved at read time."""
        source_path = source.path
        while source_path:
            if source_path == self.path:
                raise ValueError(f"{self.path} cannot be a view of itself")
            source_path = Table(self.spark, source_path).version().view_of
        self._commit(
            Version(self._latest_number(), source.version().schema, view_of=source.path)
        )

    def append(
        self,
        rows: DataFrame,
        replacing: ColumnLike | None = None,
        bookmarks: Bookmarks | None = None,
    ) -> None:
        """Append rows by column name without rewriting existing data. New columns are null in existing rows.

        ``replacing`` is a predicate on the partition column; matching partitions are dropped from the table in the
        same commit.
        """
        version = self._own_version()
        schema = reconcile_schemas(version.columns, rows.schema, "append_new_columns")
        retained_folders = (
            version.folders
            if replacing is None
            else self._partitions_not_meeting(replacing, version)
        )
        new_folders = self._write(conform_to_schema(rows, schema), version.partition_by)
        self._commit(
            replace(
                version,
                schema=schema.jsonValue(),
                folders=[*retained_folders, *new_folders],
            ),
            bookmarks,
        )

    def rewrite(
        self,
        keys: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        condition: ColumnLike = "true",
        bookmarks: Bookmarks | None = None,
    ) -> None:
        """Rewrite the partitions containing a row that matches both ``keys`` and ``condition``.

        ``change`` receives the rows of those partitions and returns their replacement. Other partitions keep
        their files, and only their key columns are read.
        """
        version = self._own_version()
        affected_folders = self._partitions_holding(keys, condition, version)
        updated_df = change(self._scan(version, sorted(affected_folders)))
        new_folders = self._write(
            conform_to_schema(updated_df, version.columns), version.partition_by
        )
        retained_folders = [
            folder for folder in version.folders if folder not in affected_folders
        ]
        self._commit(
            replace(version, folders=[*retained_folders, *new_folders]), bookmarks
        )

    def upsert(
        self,
        batch: DataFrame,
        keys: ColumnNames,
        order: ColumnNames = (),
        bookmarks: Bookmarks | None = None,
    ) -> None:
        """Upsert one row per key, rewriting the partitions that contain replaced rows. The batch is read twice.

        With ``order``, the row with the highest value is kept for each key. Without it, batch keys must be unique.
        Partitioned tables are matched on the key and order columns only; retained rows are copied without rebalancing.
        """
        version = self._own_version()
        batch = conform_to_schema(batch, version.columns)
        keys = as_column_names(keys)
        order = as_column_names(order)
        if not (version.partition_by and version.folders):
            apply_upsert = partial(merging.upsert, batch=batch, keys=keys, order=order)
            return self.rewrite(batch.select(*keys), apply_upsert, bookmarks=bookmarks)
        if not order:
            merging.require_unique_keys(batch, keys, allow_null=True)

        matched_df = merging.find_matched_rows(
            self._placed(version, version.folders), batch, keys, order
        )
        with materialized(
            matched_df.select(*keys, *merging.PLACE, "_is_replaced"), "matches"
        ) as matched_keys_df:
            replaced_df, output_df = matched_keys_df.filter("_is_replaced"), batch
            if order:
                # Each retained row is represented by its key only and ranks above the batch rows with that key.
                retained_df = matched_keys_df.filter("NOT _is_replaced").select(
                    *keys, *alias_expressions(_stands="true")
                )
                candidates_df = batch.unionByName(retained_df, allowMissingColumns=True)
                output_df = (
                    get_latest_per_key(candidates_df, keys, ["_stands", *order])
                    .filter("_stands IS NULL")
                    .drop("_stands")
                )
            if affected_folders := self._partitions_of(replaced_df, version):
                remaining_df = merging.drop_rows_by_position(
                    self._placed(version, sorted(affected_folders)), replaced_df
                )
                output_df = remaining_df.drop(*merging.PLACE).unionByName(output_df)
            new_folders = self._write(output_df, version.partition_by, rebalance=False)
        retained_folders = [
            folder for folder in version.folders if folder not in affected_folders
        ]
        self._commit(
            replace(version, folders=[*retained_folders, *new_folders]), bookmarks
        )

    def mark(self, bookmarks: Bookmarks) -> None:
        """Commit ``bookmarks`` without changing any data."""
        self._commit(self._own_version(), bookmarks)

    def unused_folders(self) -> list[str]:
        """List data folders from earlier versions and failed writes that the current version does not reference.

        An in-progress write is indistinguishable from a failed one, so call this only while no writer is active.
        """
        referenced_folders = set(self.version().folders)
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }
        all_folders = []
        for name in self._files.names_in(f"{self.path}/data"):
            folder = f"{self.path}/data/{name}"
            all_folders += (
                self._partitions_in(folder)
                if folder in referenced_parents
                else [folder]
            )
        return [folder for folder in all_folders if folder not in referenced_folders]

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = version.columns
        reader = self.spark.read.schema(schema)
        if version.partition_by in schema.names and folders:
            return (
                reader.option("basePath", f"{self.path}/data")
                .parquet(*folders)
                .select(*schema.names)
            )
        return reader.parquet(*folders)

    def _placed(self, version: Version, folders: Sequence[str]) -> DataFrame:
        """Scan a partitioned table's ``folders`` and add the row position columns in :data:`merging.PLACE`."""
        partition_by = version.partition_by
        position_cols = alias_expressions(
            _partition=(
                sql_identifier_list([partition_by])
                if partition_by in version.columns.names
                else partition_by
            ),
            _file="_metadata.file_path",
            _row_index="_metadata.row_index",
        )
        return self._scan(version, folders).select("*", *position_cols)

    def _own_version(self) -> Version:
        """Return the current version, first materializing a copy of the source if the table is a view."""
        version = self.version()
        if not version.view_of:
            return version
        source_version = Table(self.spark, version.view_of).version()
        self.replace(self.read(), source_version.partition_by, source_version.bookmarks)
        return self.version()

    def _partitions_holding(
        self, keys: DataFrame, condition: ColumnLike, version: Version
    ) -> set[str]:
        """Find the partitions with rows matching ``keys`` and ``condition``, using a semi join on the key columns."""
        if not version.folders:
            return set()
        existing_df = self._scan(version, version.folders).filter(as_column(condition))
        key_files_df = existing_df.select(
            *keys.columns, F.col("_metadata.file_path").alias("_file")
        )
        return self._partitions_of(
            join_null_safe(key_files_df, keys.distinct(), keys.columns, "left_semi"),
            version,
        )

    def _partitions_of(self, holders: DataFrame, version: Version) -> set[str]:
        """Return the partitions containing any ``_file`` in ``holders``. Collects only one path per partition."""
        samples = (
            holders.groupBy(F.regexp_replace("_file", "/[^/]*$", ""))
            .agg(F.min("_file"))
            .collect()
        )
        folders = {_strip_scheme(folder): folder for folder in version.folders}
        files = (_strip_scheme(unquote(file)) for _, file in samples)
        return {
            next(folders[path] for path in (file, *file.parents) if path in folders)
            for file in files
        }

    def _partitions_not_meeting(
        self, condition: ColumnLike, version: Version
    ) -> list[str]:
        column = version.partition_by
        if column not in version.columns.names:
            raise ValueError(f"{self.path} is not partitioned by a column")
        raw_values = [
            (folder, unquote(folder.rpartition("=")[2])) for folder in version.folders
        ]
        typed_value = F.nullif(F.col(column), F.lit(_NULL_PARTITION)).cast(
            version.columns[column].dataType
        )
        partitions_df = create_small_dataframe(
            self.spark, raw_values, f"_folder string, `{column}` string"
        ).withColumn(column, typed_value)
        return [
            row["_folder"]
            for row in partitions_df.filter(
                ~as_column(condition).eqNullSafe(True)
            ).collect()
        ]

    def _write(
        self, rows: DataFrame, partition_by: str | None = None, rebalance: bool = True
    ) -> list[str]:
        # Use a Hive-style partition name so that a single scan can read partitions from multiple writes.
        folder = f"{self.path}/data/write=w{uuid.uuid4().hex}"
        if partition_by and partition_by not in rows.columns:
            rows = rows.withColumn(_DERIVED_PARTITION, F.expr(partition_by))
            partition_by = _DERIVED_PARTITION
        if (
            rebalance
            and partition_by
            and rows.schema[partition_by].dataType != BooleanType()
        ):
            # Write small partitions as one file and split large ones across tasks. Boolean partitions don't need this.
            rows = rows.hint("rebalance", partition_by)
        unsorted = not (rebalance or is_small(rows))
        write_parquet(rows, folder, partition_by, self.compression, unsorted)
        return self._partitions_in(folder) if partition_by else [folder]

    def _partitions_in(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._files.names_in(folder)]

    def _commit(self, base: Version, bookmarks: Bookmarks | None = None) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        version = replace(
            base,
            number=base.number + 1,
            bookmarks={**base.bookmarks, **(bookmarks or {})},
        )
        self._files.create_text(
            f"{self.path}/versions",
            f"{version.number}.json",
            json.dumps(asdict(version)),
        )

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on version numbers having no gaps."""
        number, step = 0, 1
        while step:
            if self._files.exists(f"{self.path}/versions/{number + step}.json"):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _strip_scheme(uri: str) -> PurePosixPath:
    return PurePosixPath(re.sub(r"^[^/]*:(//[^/]*)?", "", uri))
