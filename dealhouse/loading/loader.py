"""Load delivered extracts into the raw tables.

A record replaces the stored row with the same id if it is later in load order: by delivery time, file and position in
the file. The load order is stored with each row, so loads are idempotent and order-independent: reloading a file,
loading files out of order, or restarting after an interruption all produce the same tables.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.loading.audit import VALIDATION_COLUMNS, quarantine
from dealhouse.operators.frames import union_all
from dealhouse.operators.skew import is_small, repartition_for_sort_merge_join
from dealhouse.session import run_concurrently
from dealhouse.sources.extracts import (
    FILE_ORDER,
    IS_ACCEPTED,
    IS_REJECTED,
    filter_files_by_object,
    inspect_files,
    cast_to_raw_schema,
)
from dealhouse.sources.files import FileSystem
from dealhouse.sources.objects import OBJECTS, OBJECTS_BY_NAME, CrmObject
from dealhouse.sources.parquet import COMPACT_CODEC, write_parquet
from dealhouse.sources.scratch import materialize, temporary_folder
from dealhouse.sources.warehouse import Warehouse

_NOT_LOADED = "not_loaded"

# Count a file's distinct duplicate ids by sorting the ids and comparing each with its predecessor.
_REPEATED_IDS = """transform(
    array(sort_array(transform(records, record -> record.texts[0]))),
    ids -> array_size(array_distinct(filter(ids, (id, place) -> id = get(ids, place - 1))))
)[0]"""


@dataclass(frozen=True)
class LoadRules:
    """Validation options: allow fractional seconds (``fractions``) and duplicate ids in a file (``repeated_ids``)."""

    fractions: bool = False
    repeated_ids: bool = True


@dataclass(frozen=True)
class RejectedFile:
    """The file that stopped a strict load; ``status`` is the rejection reason."""

    delivered_at: datetime
    file_name: str | None
    file_id: int
    object_name: str
    status: str

    def __str__(self) -> str:
        name = f" ({self.file_name})" if self.file_name else ""
        return f"{self.object_name} file {self.file_id}{name}, delivered {self.delivered_at.isoformat()}: {self.status}"


@dataclass(frozen=True)
class StrictLoadResult:
    """The result of a strict load: one summary row per object, and the file that stopped the load, if any."""

    summary: DataFrame
    failure: RejectedFile | None


@dataclass(frozen=True)
class ParsedFiles:
    """Per-file validation results (``verdicts``) and the ``records`` of accepted files, keyed by object name."""

    verdicts: DataFrame
    records: Mapping[str, DataFrame]
    not_loaded: DataFrame | None

    def store(self, warehouse: Warehouse) -> None:
        """Upsert the records, atomically per table, and quarantine the rejected files."""

        def write_destination(destination: str) -> None:
            if destination in self.records:
                _upsert_records(
                    warehouse, OBJECTS_BY_NAME[destination], self.records[destination]
                )
            elif self.not_loaded is not None:
                quarantine(warehouse, self.not_loaded.selectExpr(*VALIDATION_COLUMNS))

        run_concurrently(
            warehouse.spark, write_destination, [*self.records, _NOT_LOADED]
        )


@contextmanager
def parsed_files(
    files: DataFrame, objects: Sequence[CrmObject], rules: LoadRules
) -> Iterator[ParsedFiles]:
    """Parse and validate the files of all objects in one pass, and stage the results until the ``with`` block exits."""
    spark = files.sparkSession
    routed = _route_records(files, objects, rules)
    if is_small_input := is_small(files):
        # Rebalance so that tasks do not each write a small file for every destination.
        routed = routed.hint("rebalance", "destination")
    with temporary_folder(spark, "extracts") as folder:
        staging_dir = f"{folder}/routed"
        reader = spark.read.schema(routed.drop("destination").schema)
        write_parquet(
            routed,
            staging_dir,
            partition_by="destination",
            compression=COMPACT_CODEC,
            unsorted=not is_small_input,
        )
        partitions = {
            name.removeprefix("destination="): reader.parquet(f"{staging_dir}/{name}")
            for name in FileSystem(spark, staging_dir).names_in(staging_dir)
        }
        not_loaded = partitions.pop(_NOT_LOADED, None)
        yield ParsedFiles(
            reader.parquet(staging_dir).filter("position IS NULL OR position = 0"),
            partitions,
            not_loaded,
        )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    only: Sequence[CrmObject] | None = None,
    rules: LoadRules = LoadRules(),
) -> None:
    """Upsert the records of the accepted files into the raw tables and quarantine the rejected files.

    Tables with no incoming records are unchanged. If ``only`` is given, files of other objects are skipped.
    """
    warehouse.create_raw_layer(objects=only or OBJECTS)
    with parsed_files(
        filter_files_by_object(files, only) if only else files, only or OBJECTS, rules
    ) as parsed:
        parsed.store(warehouse)


def load_files_strict(
    warehouse: Warehouse,
    files: DataFrame,
    set_aside: Collection[int] = (),
    rules: LoadRules = LoadRules(),
) -> StrictLoadResult:
    """Load files in delivery order, stopping for all objects at the first rejected file.

    Files of unknown objects are ignored. To resume, rerun after repairing the file, or skip it by adding its id to
    ``set_aside``. Files delivered before it can be omitted, but are safe to reload.
    """
    warehouse.create_raw_layer()
    files = filter_files_by_object(files, OBJECTS).filter(
        ~F.col("file_id").isin(list(set_aside))
    )
    with parsed_files(files, OBJECTS, rules) as parsed:
        failure = _find_first_rejected_file(parsed.verdicts)
        if failure:
            records_before_failure = {
                name: _before(records, failure)
                for name, records in parsed.records.items()
            }
            parsed = ParsedFiles(
                _before(parsed.verdicts, failure), records_before_failure, None
            )
        parsed.store(warehouse)
        count_exprs = alias_expressions(
            files="count(*)", records="sum(record_count)", stored="0"
        )
        load_counts = materialize(
            parsed.verdicts.groupBy("object_name").agg(*count_exprs), "loaded"
        )

    row_counts = (
        warehouse.raw(crm_object)
        .read()
        .selectExpr(
            f"'{crm_object.name}' AS object_name",
            "0 AS files",
            "0 AS records",
            "count(*) AS stored",
        )
        for crm_object in OBJECTS
    )
    total_exprs = alias_expressions(
        files_loaded="sum(files)",
        records_loaded="sum(records)",
        row_count="sum(stored)",
        failed_file_id=F.lit(failure.file_id if failure else None).cast("bigint"),
    )
    return StrictLoadResult(
        union_all([load_counts, *row_counts]).groupBy("object_name").agg(*total_exprs),
        failure,
    )


def get_raw_row_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the key and load metadata of every row in the current snapshot of the raw layer."""
    columns = ["id", "loaded_at", "load_order"]
    return union_all(
        warehouse.raw(crm_object)
        .read()
        .selectExpr(f"'{crm_object.name}' AS object_name", *columns)
        for crm_object in OBJECTS
    )


def classify_load_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify rows as ``inserted``, ``updated`` or ``kept`` between two :func:`get_raw_row_lineage` snapshots."""
    join_keys = ["object_name", "id"]
    loaded = after.filter("load_order.file_id IS NOT NULL")
    existing = before.selectExpr(
        *join_keys, "load_order AS earlier_order", "true AS existed"
    )
    columns = [*join_keys, "loaded_at", "load_order.file_id AS source_file_id"]
    outcome_sql = "CASE WHEN existed IS NULL THEN 'inserted' WHEN load_order = earlier_order THEN 'kept' ELSE 'updated' END"
    never_loaded = after.filter("load_order.file_id IS NULL").selectExpr(
        *columns, "'kept' AS outcome"
    )
    loaded, existing = repartition_for_sort_merge_join([loaded, existing], join_keys)
    return never_loaded.union(
        loaded.join(existing, join_keys, "left").selectExpr(*columns, outcome_sql)
    )


def _upsert_records(
    warehouse: Warehouse, crm_object: CrmObject, records: DataFrame
) -> None:
    table = warehouse.raw(crm_object)
    typed_records = cast_to_raw_schema(
        records, crm_object, load_number=table.version().number + 1
    )
    # A reloaded record ties with its stored row on load_order; the load_number tiebreaker keeps the stored row.
    table.upsert(typed_records, "id", ["load_order", "-load_number"])


def _route_records(
    files: DataFrame, objects: Sequence[CrmObject], rules: LoadRules
) -> DataFrame:
    """Return one row per record for accepted files and one row per file otherwise, tagged with a ``destination``."""
    inspected = inspect_files(
        files, objects, keep_source=True, fractions=rules.fractions
    )
    duplicate_count_sql = f"IF({IS_ACCEPTED}, bigint({_REPEATED_IDS}), 0)"
    if not rules.repeated_ids:
        inspected = inspected.withColumn(
            "status", F.expr(f"IF({duplicate_count_sql} > 0, 'repeated_id', status)")
        )
    return (
        inspected.selectExpr(
            *VALIDATION_COLUMNS, f"{duplicate_count_sql} AS repeated_ids", "records"
        )
        .selectExpr(
            "* EXCEPT (records)",
            f"posexplode_outer(IF({IS_ACCEPTED}, records, NULL)) AS (position, record)",
        )
        .selectExpr(
            "* EXCEPT (record)",
            "record.*",
            f"IF({IS_ACCEPTED}, object_name, '{_NOT_LOADED}') AS destination",
        )
    )


def _find_first_rejected_file(validation_results: DataFrame) -> RejectedFile | None:
    rejected = validation_results.filter(IS_REJECTED).select(
        "delivered_at", "file_name", "file_id", "object_name", "status"
    )
    first_row = rejected.orderBy(F.expr(FILE_ORDER)).first()
    return RejectedFile(*first_row) if first_row else None


def _before(files: DataFrame, limit: RejectedFile) -> DataFrame:
    delivered_at = timestamp_ntz_literal(limit.delivered_at)
    cutoff_key = F.struct(
        delivered_at,
        F.lit(limit.file_name).cast("string"),
        F.lit(limit.file_id).cast("bigint"),
    )
    # The first predicate is implied by the second, but only the first can be pushed down to the scan.
    return files.filter(
        (F.col("delivered_at") <= delivered_at) & (F.expr(FILE_ORDER) < cutoff_key)
    )
