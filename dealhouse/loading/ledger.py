"""Nightly incremental load that processes each delivery once.

The ledger has one row per file. A file is processed if it is missing from the ledger, has been redelivered, or was
rejected and its content has changed. Delivery time is not used as a watermark, so late-arriving files are still loaded.

A run checkpoints the raw table versions, upserts the records, and writes its ledger rows last. After an interruption,
the next run reprocesses the same files idempotently and computes its counts against the checkpointed versions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.loading.loader import LoadRules, ParsedFiles, parsed_files
from dealhouse.operators.frames import union_all
from dealhouse.session import run_concurrently
from dealhouse.sources.extracts import FILE_COLUMNS, IS_ACCEPTED, IS_REJECTED
from dealhouse.sources.objects import OBJECTS, OBJECTS_BY_NAME
from dealhouse.sources.scratch import materialize
from dealhouse.sources.tables import Table
from dealhouse.sources.warehouse import AUDIT, Warehouse

_SCHEMA = """file_id bigint, file_name string, object_name string, delivered_at timestamp_ntz, run_number int,
             status string, inserted_rows bigint, updated_rows bigint, superseded_records bigint, repeated_ids bigint,
             rejected_content bigint"""
_CONTENT = "xxhash64(object_name, body)"


def ledger_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT, "ledger")


def load_new_files(
    warehouse: Warehouse, files: DataFrame, rules: LoadRules = LoadRules()
) -> DataFrame:
    """Load the ``files`` that no previous run has processed, and return the full ledger.

    A file's records that are in the raw table at the end of its run count as ``inserted_rows`` or ``updated_rows``.
    Its remaining records count as ``superseded_records``.
    """
    ledger = ledger_table(warehouse.create_raw_layer())
    ledger.create(_SCHEMA, partition_by="year(delivered_at)")
    checkpoint = ledger.version().bookmarks
    run_number = checkpoint.get("finished_run", 0) + 1
    if checkpoint.get("started_run") != run_number:
        checkpoint = {
            crm_object.name: warehouse.raw(crm_object).version().number
            for crm_object in OBJECTS
        }
        ledger.mark({**checkpoint, "started_run": run_number})

    new_files = (
        _find_unprocessed_files(files, ledger.read())
        if ledger.version().folders
        else files
    )
    if new_files is None:
        ledger.mark({"finished_run": run_number})
        return ledger.read()
    with parsed_files(new_files, OBJECTS, rules) as parsed:
        parsed.store(warehouse)
        entries = _entries(warehouse, parsed, checkpoint).withColumn(
            "run_number", F.lit(run_number)
        )
        processed_file_ids = parsed.verdicts.select("file_id")
        ledger.rewrite(
            processed_file_ids,
            lambda existing: existing.join(
                processed_file_ids, "file_id", "left_anti"
            ).unionByName(entries),
            bookmarks={"finished_run": run_number},
        )
    return ledger.read()


def _find_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """Return the files to process, or None if all of them are in the ledger and none was rejected."""
    join_keys = ["file_id", "delivered_at"]
    joined = files.select(*join_keys).join(ledger, join_keys, "left")
    candidates = materialize(
        joined.filter(f"status IS NULL OR {IS_REJECTED}").select(
            *join_keys, "rejected_content"
        ),
        "new",
    )
    min_delivered_at = candidates.select(F.min("delivered_at")).first()[0]
    if min_delivered_at is None:
        return None
    recent_files = files.filter(
        F.col("delivered_at") >= timestamp_ntz_literal(min_delivered_at)
    )
    return (
        recent_files.join(candidates, join_keys)
        .filter(f"NOT (rejected_content <=> {_CONTENT})")
        .select(*files.columns)
    )


def _entries(
    warehouse: Warehouse, parsed: ParsedFiles, start_versions: Mapping[str, int]
) -> DataFrame:
    """Build the ledger rows for the parsed files, counting raw table changes since ``start_versions``."""

    def read_changes(name: str) -> tuple[DataFrame, DataFrame]:
        # An update rewrites the row's partition, so an id missing from all replaced partitions is an insert.
        replaced, added = warehouse.raw(OBJECTS_BY_NAME[name]).changes_since(
            start_versions[name]
        )
        key_columns = [f"'{name}' AS object_name", "id"]
        written = added.filter(f"load_number > {start_versions[name]}").selectExpr(
            *key_columns, "load_order.file_id"
        )
        return written, replaced.selectExpr(*key_columns, "true AS existed")

    # If no file had records, fall back to an arbitrary table to provide the schema for the counts.
    object_names = list(parsed.records) or [OBJECTS[0].name]
    written, existing = map(
        union_all, zip(*run_concurrently(warehouse.spark, read_changes, object_names))
    )
    changes = written.join(existing, ["object_name", "id"], "left")
    counts = changes.groupBy("file_id").agg(
        *alias_expressions(rows="count(*)", updated="count(existed)")
    )
    return (
        parsed.verdicts.join(counts, "file_id", "left")
        .fillna(0, ["rows", "updated"])
        .select(
            *FILE_COLUMNS,
            "status",
            "repeated_ids",
            *alias_expressions(
                inserted_rows="rows - updated",
                updated_rows="updated",
                superseded_records=f"IF({IS_ACCEPTED}, record_count - rows, 0)",
                rejected_content=f"IF({IS_REJECTED}, {_CONTENT}, NULL)",
            ),
        )
    )
