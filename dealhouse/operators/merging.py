"""Incremental load strategies. Each applies a batch to a target DataFrame and returns the table's new contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import (
    ColumnLike,
    ColumnNames,
    all_of,
    as_column,
    as_column_names,
    alias_expressions,
    sql_identifier_list,
)
from dealhouse.functions.hashing import row_checksum
from dealhouse.operators.ordering import get_latest_per_key
from dealhouse.operators.skew import (
    join_null_safe,
    join_skew_aware,
    repartition_for_sort_merge_join,
)

# A stored row's target partition, current file and row index. Preserving this order gives the best compression.
PLACE = ("_partition", "_file", "_row_index")

# Maximum broadcast size of the row positions to delete from one table.
MAX_PLACE_BYTES = 2**25
_BLOCK_ROWS = 4096
_BYTES_PER_LIST = 128


class KeyViolationError(ValueError):
    """Raised when a key that should uniquely identify rows is null or duplicated."""


def require_unique_keys(
    rows: DataFrame, keys: ColumnNames, allow_null: bool = False
) -> None:
    """Raise :class:`KeyViolationError` with examples if any key is duplicated or, unless allowed, contains a null."""
    keys = as_column_names(keys)
    violation_conditions = [
        "_rows > 1",
        *(f"`{key}` IS NULL" for key in keys if not allow_null),
    ]
    invalid_keys = (
        rows.groupBy(*keys)
        .agg(*alias_expressions(_rows="count(*)"))
        .filter(" OR ".join(violation_conditions))
        .drop("_rows")
        .take(3)
    )
    if invalid_keys:
        raise KeyViolationError(
            f"null or repeated keys, such as {[row.asDict() for row in invalid_keys]}"
        )


def upsert(
    target: DataFrame, batch: DataFrame, keys: ColumnNames, order: ColumnNames = ()
) -> DataFrame:
    """Replace whole rows by key and insert new keys. ``target`` must have unique keys; matching is null-safe.

    With ``order``, the latest row per key across target and batch is kept, so batches may contain duplicate keys,
    be replayed or arrive out of order. Without it, a batch with duplicate keys is rejected.
    """
    order = as_column_names(order)
    batch_keys = batch.select(*as_column_names(keys)).distinct()
    unmatched_rows = join_null_safe(target, batch_keys, keys, "left_anti")
    if not order:
        require_unique_keys(batch, keys, allow_null=True)
        return unmatched_rows.unionByName(batch)
    matched_rows = join_null_safe(target, batch_keys, keys, "left_semi")
    candidates = matched_rows.selectExpr("*", "false AS _is_new").unionByName(
        batch.selectExpr("*", "true AS _is_new")
    )
    return unmatched_rows.unionByName(
        get_latest_per_key(candidates, keys, [*order, "_is_new"]).drop("_is_new")
    )


def find_matched_rows(
    target: DataFrame, batch: DataFrame, keys: ColumnNames, order: ColumnNames = ()
) -> DataFrame:
    """Return target rows whose key is in the batch. ``_is_replaced`` flags those :func:`upsert` would replace."""
    keys, order_expr = (
        as_column_names(keys),
        f"struct({', '.join(as_column_names(order)) or 0})",
    )
    batch_versions = batch.groupBy(*keys).agg(
        *alias_expressions(_offer=f"max({order_expr})")
    )
    # Nulls compare equal inside a struct. A null-safe join would shuffle both sides a second time.
    join_inputs = [
        df.withColumn("_keys", F.expr(f"struct({sql_identifier_list(keys)})")).drop(
            *keys
        )
        for df in (target, batch_versions)
    ]
    target_df, batch_versions = repartition_for_sort_merge_join(join_inputs, "_keys")
    # Force a sort-merge join: Spark underestimates a narrow projection of a wide batch and would broadcast its keys.
    matched_rows = (
        target_df.join(batch_versions.hint("merge"), "_keys")
        .select("_keys.*", "*")
        .drop("_keys")
    )
    return matched_rows.withColumn(
        "_is_replaced", F.expr(f"_offer >= {order_expr}")
    ).drop("_offer")


def drop_rows_by_position(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Drop the ``rows`` whose position (:data:`PLACE`) is in ``places``, preserving storage order.

    Positions are grouped by block as two-byte offsets and broadcast, which avoids shuffling ``rows``. Above
    :data:`MAX_PLACE_BYTES`, a single shuffle both matches the rows and groups them by partition.
    """
    block = alias_expressions(_block=f"_row_index DIV {_BLOCK_ROWS}")
    offset = f"smallint(_row_index % {_BLOCK_ROWS})"
    block_offsets = places.groupBy("_file", *block).agg(
        *alias_expressions(_offsets=f"collect_list({offset})")
    )
    size_bytes_expr = f"{_BYTES_PER_LIST} + 2 * (octet_length(_file) + size(_offsets))"
    if (
        block_offsets.selectExpr(f"coalesce(sum({size_bytes_expr}), 0)").first()[0]
        <= MAX_PLACE_BYTES
    ):
        joined = rows.select("*", *block).join(
            F.broadcast(block_offsets), ["_file", "_block"], "left"
        )
        return joined.filter(f"array_contains(_offsets, {offset}) IS NOT TRUE").drop(
            "_block", "_offsets"
        )

    rows_with_tombstones = rows.unionByName(
        places.selectExpr(*PLACE, "true AS _unwanted"), allowMissingColumns=True
    )
    is_deleted = F.max("_unwanted").over(Window.partitionBy(*PLACE))
    flagged_rows = rows_with_tombstones.repartitionByRange(*PLACE).withColumn(
        "_unwanted", is_deleted
    )
    return flagged_rows.filter("_unwanted IS NULL").drop("_unwanted")


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: ColumnNames,
    condition: ColumnLike = "true",
) -> DataFrame:
    """Delete the target rows that meet ``condition`` and whose key is in the batch, then insert the whole batch.

    Keys containing nulls never match. Duplicate keys are allowed on both sides.
    """
    keys = as_column_names(keys)
    batch_keys = batch.select(*keys).distinct().withColumn("_deletable", F.lit(True))
    flagged_rows = target.withColumn("_deletable", as_column(condition))
    retained_rows = join_skew_aware(
        flagged_rows,
        batch_keys,
        [*keys, "_deletable"],
        _get_hashable_columns(target),
        "left_anti",
    )
    return retained_rows.select(*target.columns).unionByName(batch)


def insert_overwrite(
    target: DataFrame, batch: DataFrame, condition: ColumnLike = "true"
) -> DataFrame:
    """Delete the target rows that meet ``condition``, then insert the whole batch. No keys are matched."""
    return target.filter(~as_column(condition).eqNullSafe(True)).unionByName(batch)


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: ColumnNames,
    update: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
    condition: ColumnLike | None = None,
) -> DataFrame:
    """Update matched target rows and insert unmatched batch rows.

    Rows match if their keys are equal and ``condition`` holds. The condition can reference ``target.<column>`` and
    ``batch.<column>``. Without keys, the batch is appended. Matched rows take the ``update`` columns from the batch,
    or all but the ``exclude`` columns. Raises :class:`KeyViolationError` if multiple batch rows match one target row.
    """
    update_cols = _resolve_update_columns(target.columns, update, exclude)
    keys = as_column_names(keys)
    if not keys:
        return target.unionByName(batch)

    match = all_of(F.expr(f"target.`{key}` = batch.`{key}`") for key in keys)
    if condition is not None:
        match &= as_column(condition)
    _require_unique_matches(target, batch, keys, None if condition is None else match)
    target_df = target.alias("target")
    batch_df = batch.withColumn("_matched", F.lit(True)).alias("batch")
    updated_target = target_df.join(batch_df, match, "left").selectExpr(
        *(
            (
                f"IF(_matched, batch.`{name}`, target.`{name}`) AS `{name}`"
                if name in update_cols
                else f"target.`{name}`"
            )
            for name in target.columns
        )
    )
    return updated_target.unionByName(
        batch_df.join(target_df, match, "left_anti").drop("_matched")
    )


def classify_changes(
    target: DataFrame, batch: DataFrame, keys: ColumnNames, columns: Sequence[str]
) -> DataFrame:
    """Classify each batch row as ``new``, ``changed`` or ``unchanged`` by comparing ``columns``.

    Only keys and checksums are shuffled.
    """
    keys = as_column_names(keys)
    checksum = row_checksum(*columns)
    target_checksums = target.select(*keys, checksum.alias("old_checksum"))
    batch_checksums = batch.select(*keys, checksum.alias("new_checksum"))
    change_type = """CASE WHEN old_checksum IS NULL THEN 'new'
                          WHEN old_checksum = new_checksum THEN 'unchanged' ELSE 'changed' END"""
    return batch_checksums.join(target_checksums, keys, "left").select(
        *keys,
        "old_checksum",
        "new_checksum",
        *alias_expressions(change_type=change_type),
    )


def _resolve_update_columns(
    columns: list[str], update: Sequence[str] | None, exclude: Sequence[str] | None
) -> set[str]:
    if update is not None and exclude is not None:
        raise ValueError(
            "give the columns to update or the columns to exclude, not both"
        )
    unknown_cols = set(update or exclude or ()) - set(columns)
    if unknown_cols:
        raise ValueError(f"the target has no columns {sorted(unknown_cols)}")
    return set(update) if update is not None else set(columns) - set(exclude or ())


def _require_unique_matches(
    target: DataFrame, batch: DataFrame, keys: list[str], match: Column | None
) -> None:
    """Raise :class:`KeyViolationError` if multiple batch rows match one target row.

    ``match`` is the full join condition, or ``None`` if rows match on key equality alone.
    """
    duplicate_keys = (
        batch.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*alias_expressions(_rows="count(*)"))
        .filter("_rows > 1")
    )
    if duplicate_keys.isEmpty():
        return
    ambiguous_rows = target.join(duplicate_keys, keys, "left_semi")
    if match is not None:
        rows_with_id = ambiguous_rows.withColumn(
            "_row", F.monotonically_increasing_id()
        ).alias("target")
        grouped_matches = rows_with_id.join(batch.alias("batch"), match).groupBy(
            "_row", *(f"target.`{key}`" for key in keys)
        )
        ambiguous_rows = grouped_matches.agg(
            *alias_expressions(_rows="count(*)")
        ).filter("_rows > 1")
    if ambiguous_keys := ambiguous_rows.select(*keys).take(3):
        raise KeyViolationError(
            f"several batch rows match one target row, such as {[row.asDict() for row in ambiguous_keys]}"
        )


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in rows.dtypes
        if "variant" not in data_type and "map<" not in data_type
    ]
