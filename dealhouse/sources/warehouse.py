"""Manage warehouse tables, grouped into layers under one root folder, and session-scoped temporary views."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealhouse.session import run_concurrently
from dealhouse.sources.files import FileSystem
from dealhouse.sources.objects import OBJECTS, CrmObject
from dealhouse.sources.parquet import COMPACT_CODEC
from dealhouse.sources.readers import table_path
from dealhouse.sources.scratch import scratch_folder
from dealhouse.sources.tables import Table

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
HISTORY = "history"
AUDIT = "audit"
SCORING = "scoring"
STAR = "star"
KEY_MAPS = "key_maps"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse at ``root``. ``view_prefix`` prevents view name collisions between environments in one session."""

    spark: SparkSession
    root: str
    view_prefix: str = ""

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, defaulting to a temporary one for the lifetime of the application."""
        return cls(spark, root or scratch_folder(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            COMPACT_CODEC if layer in (RAW, MARTS) else None,
        )

    def raw(self, crm_object: CrmObject) -> Table:
        return self.table(RAW, crm_object.table_name)

    def stored_tables(self) -> list[tuple[str, str]]:
        """List the ``(layer, name)`` of every committed table."""
        list_dir = FileSystem(self.spark, self.root).names_in
        table_ids = (
            (layer, name)
            for layer in list_dir(self.root)
            for name in list_dir(f"{self.root}/{layer}")
        )
        return [table_id for table_id in table_ids if self.table(*table_id).exists()]

    def create_raw_layer(
        self, data_dir: str | None = None, objects: Iterable[CrmObject] = OBJECTS
    ) -> Warehouse:
        """Create any missing raw tables, backed by their Parquet files in ``data_dir`` if present, otherwise empty.

        Existing files are never copied or modified.
        """

        def create_raw_table(crm_object: CrmObject) -> None:
            path = table_path(data_dir, crm_object.table_name) if data_dir else None
            path_exists = path and FileSystem(self.spark, path).exists(path)
            self.raw(crm_object).create(
                crm_object.schema,
                path if path_exists else None,
                crm_object.partition_by,
            )

        run_concurrently(self.spark, create_raw_table, objects)
        return self

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as a temporary SQL view without materializing it, and return the view."""
        df.createOrReplaceTempView(self.view_prefix + name)
        return self.spark.table(self.view_prefix + name)

    def clone(
        self, source: Warehouse, layer: str, name: str, full_refresh: bool = False
    ) -> str:
        """Clone a table from another environment as a view. Return ``created``, ``kept`` or ``replaced``.

        An existing table in this environment is kept unless ``full_refresh`` is set. Writing to a clone materializes
        it as an independent table, so the source is never modified.
        """
        table = self.table(layer, name)
        action = (
            "created" if not table.exists() else "replaced" if full_refresh else "kept"
        )
        if action != "kept":
            table.replace_with_view(source.table(layer, name))
        self.publish_view(name, table.read())
        return action


@dataclass(frozen=True)
class MaterializedView:
    """A query whose result is stored in ``table`` for fast reads. The result can be stale until refreshed."""

    table: Table
    query: Callable[[], DataFrame]

    def read(self) -> DataFrame:
        """Return the stored result, computing it first if it does not exist."""
        return self.table.read() if self.table.exists() else self.refresh()

    def refresh(self) -> DataFrame:
        """Rerun the query and store its result. On failure, the previous result is preserved."""
        return self.table.replace(self.query())
