"""Data skew handling: size estimation, repartitioning, hot key detection and salted joins."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import (
    ColumnNames,
    all_of,
    as_column_names,
    alias_expressions,
)
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.sources.scratch import materialize

# Hot key detection samples one in ROWS_PER_SIGHTING rows and requires at least MIN_SIGHTINGS sampled rows per key.
# The estimate only determines the number of salt buckets, so sampling never drops rows from the result.
ROWS_PER_SIGHTING = 100
MIN_SIGHTINGS = 10
SPLITS_PER_TASK = 4

# Sorts hold rows uncompressed, at roughly 10x their on-disk size. This many file bytes fit in any task's memory.
FILE_BYTES_PER_SORT = 2**23
_MAX_SORT_TASKS = 10_000
# The optimizer's default size estimate for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_LOOKUP_JOINS = ("left", "inner", "left_semi", "left_anti")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, capped at the total input size. Does not trigger a Spark job.

    The cap is needed because the optimizer estimates a join's size as the product of its input sizes.
    """
    return min(
        _get_plan_size_bytes(_get_optimized_plan(rows)), sum(_get_input_sizes(rows))
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold, and so fits in a single task."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast ``rows`` in a join, based on its own size estimate."""
    return _get_plan_size_bytes(_get_optimized_plan(rows)) <= _get_broadcast_threshold(
        rows
    )


def repartition_for_parallelism(
    rows: DataFrame, key: str, bytes_per_core: int = 2**21
) -> DataFrame:
    """Repartition a table too small to be scanned by all cores, so expensive per-row work runs in parallel."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if estimate_size_bytes(rows) < num_cores * bytes_per_core
        else rows
    )


def repartition_for_sort_merge_join(
    dfs: list[DataFrame], keys: ColumnNames
) -> list[DataFrame]:
    """Repartition join inputs by ``keys``, deriving the partition count from file sizes to avoid sort spills.

    Spark sizes partitions by compressed shuffle bytes, which can assign millions of narrow rows to one task.
    """
    file_bytes = max(
        sum(size for size in _get_input_sizes(df) if size < _UNKNOWN_BYTES)
        for df in dfs
    )
    num_partitions = min(file_bytes // FILE_BYTES_PER_SORT, _MAX_SORT_TASKS)
    if num_partitions <= min(
        dfs[0].sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(dfs[0]),
    ):
        return dfs
    return [df.repartition(num_partitions, *as_column_names(keys)) for df in dfs]


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` if large, to avoid recomputation in steps that rescan large inputs (e.g. for hot keys)."""
    return rows if is_small(rows) else materialize(rows, label)


def find_hot_keys(
    rows: DataFrame, keys: ColumnNames, id_columns: ColumnNames
) -> DataFrame | None:
    """Return keys with more rows than an average shuffle partition, with a salt bucket count (``_splits``), or None.

    ``id_columns`` identify rows within a key. This eagerly scans the key columns. There are always fewer hot keys
    than shuffle partitions, which bounds the amount of data collected and broadcast.
    """
    if is_small(rows):
        return None
    keys = as_column_names(keys)
    is_sampled = F.xxhash64(*keys, *as_column_names(id_columns)).between(
        0, 2**64 // ROWS_PER_SIGHTING
    )
    counts_df = (
        rows.filter(is_sampled)
        .groupBy(*keys)
        .agg(*alias_expressions(_sightings="count(*)"))
    )
    skew_ratio = (
        F.col("_sightings")
        * get_shuffle_partitions(rows)
        / counts_df.selectExpr("sum(_sightings)").scalar()
    )
    hot_keys_df = (
        counts_df.withColumn("_load", skew_ratio)
        .filter(f"_load > 1 AND _sightings >= {MIN_SIGHTINGS}")
        .select(*keys, *alias_expressions(_splits=f"ceil(_load * {SPLITS_PER_TASK})"))
    )
    hot_key_rows = hot_keys_df.collect()
    return (
        F.broadcast(
            create_small_dataframe(rows.sparkSession, hot_key_rows, hot_keys_df.schema)
        )
        if hot_key_rows
        else None
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: ColumnNames, how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the key columns from ``left_df``."""
    right_key_aliases = {key: f"_right_{key}" for key in as_column_names(keys)}
    join_condition = all_of(
        F.expr(f"`{key}` <=> `{alias}`") for key, alias in right_key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def join_skew_aware(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: ColumnNames,
    id_columns: ColumnNames,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension, salting hot keys (including null) to spread them across tasks.

    A dimension that Spark will broadcast is joined directly. Otherwise, fact rows with a hot key are salted by
    hashing ``id_columns``, and only the dimension rows for those keys are replicated, once per salt value.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(
            f"a lookup is one of the joins {', '.join(_LOOKUP_JOINS)}, not {how!r}"
        )
    keys = as_column_names(on)
    hot_keys_df = (
        None if will_be_broadcast(dim_df) else find_hot_keys(fact_df, keys, id_columns)
    )
    if hot_keys_df is None:
        return fact_df.join(dim_df, keys, how)

    num_buckets = F.expr("coalesce(_splits, 1)")
    fact_salt = F.pmod(F.xxhash64(*as_column_names(id_columns)), num_buckets)
    dim_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    salted_fact_df = (
        join_null_safe(fact_df, hot_keys_df, keys, "left")
        .withColumn("_salt", fact_salt)
        .drop("_splits")
    )
    replicated_dim_df = (
        join_null_safe(dim_df, hot_keys_df, keys, "left")
        .withColumn("_salt", dim_salts)
        .drop("_splits")
    )
    return salted_fact_df.join(replicated_dim_df, [*keys, "_salt"], how).drop("_salt")


def _get_optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def _get_input_sizes(rows: DataFrame) -> list[int]:
    leaf_nodes = _get_optimized_plan(rows).collectLeaves()
    return [
        _get_plan_size_bytes(leaf_nodes.apply(index))
        for index in range(leaf_nodes.size())
    ]


def _get_plan_size_bytes(plan: JavaObject) -> int:
    return int(plan.stats().sizeInBytes())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
