"""Deduplication, top-N, ranking and lag/lead operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import (
    ColumnLike,
    ColumnNames,
    as_column,
    as_column_names,
    alias_expressions,
    sql_identifier_list,
)
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.skew import find_hot_keys, join_null_safe, materialize_if_large
from dealhouse.sources.scratch import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Return the row with the greatest ``order`` (columns or SQL expressions) for each key. Nulls sort lowest.

    Uses an aggregation, so each task reduces its input to one row per key before the shuffle.
    """
    keys = as_column_names(keys)
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_expr = f"max_by(struct({sql_identifier_list(non_key_cols)}), struct({', '.join(as_column_names(order))}))"
    select_exprs = (
        f"`{name}`" if name in keys else f"_latest.`{name}`" for name in df.columns
    )
    return (
        df.groupBy(*keys)
        .agg(*alias_expressions(_latest=latest_expr))
        .selectExpr(*select_exprs)
    )


def get_top_n_per_key(
    df: DataFrame, keys: ColumnNames, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position`` column.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so hot keys do not cause skew.
    """
    position = F.row_number().over(
        Window.partitionBy(*as_column_names(keys)).orderBy(*order)
    )
    return df.withColumn("position", position).filter(F.col("position") <= n)


def assign_row_numbers(
    df: DataFrame, order: Sequence[ColumnLike], output_col: str
) -> tuple[DataFrame, int]:
    """Assign global 1-based row numbers in the given order. Return the numbered DataFrame and its row count.

    The sort is distributed. Only one summary row per partition is collected, to compute that partition's offset.
    """
    position_cols = alias_expressions(
        _part="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    sorted_df = checkpoint(df.orderBy(*order).select("*", *position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part")
        .agg(*alias_expressions(first="min(_serial)", size="count(*)"))
        .collect()
    )
    partition_starts = list(
        accumulate((stats.size for stats in partition_stats), initial=1)
    )
    offsets = [
        (stats["_part"], start - stats.first)
        for stats, start in zip(partition_stats, partition_starts)
    ]
    joined = sorted_df.join(
        F.broadcast(
            create_small_dataframe(df.sparkSession, offsets, "_part int, _shift bigint")
        ),
        "_part",
    )
    return (
        joined.select(
            *df.columns, *alias_expressions(**{output_col: "_serial + _shift"})
        ),
        partition_starts[-1] - 1,
    )


def with_sequence_columns(
    df: DataFrame, keys: ColumnNames, order: ColumnNames, value: ColumnLike = "true"
) -> DataFrame:
    """Add three window columns, partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    ``position`` is the 1-based row number, ``previous`` is the last non-null ``value`` before the row, and
    ``following`` is the next row's ``value``. Non-skewed keys use a regular window. Hot keys are range-partitioned,
    windowed per range and then adjusted across range boundaries. A large input is scanned several times.
    """
    keys = as_column_names(keys)
    order = as_column_names(order)
    df = df.withColumn("_value", as_column(value))
    hot_keys = find_hot_keys(df, keys, order)
    if hot_keys is None:
        return _apply_sequence_window(df, keys, order).drop("_value")
    non_skewed_df = _apply_sequence_window(
        join_null_safe(df, hot_keys, keys, "left_anti"), keys, order
    )
    skewed_df = _apply_sequence_window_by_range(
        join_null_safe(df, hot_keys, keys, "left_semi"), keys, order
    )
    return non_skewed_df.unionByName(skewed_df).drop("_value")


def rank_per_key(
    df: DataFrame, keys: ColumnNames, score: ColumnLike, id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's rank within its key by ascending ``score``. Ties behave as in SQL ``RANK``."""
    scored_df = materialize_if_large(
        df.withColumn("_score", F.struct(as_column(score))), "scores"
    )
    order = ["_score", id_col]
    # The first row of each score uses its position as the rank; a second pass forward-fills that rank to tied rows.
    partially_ranked_df = with_sequence_columns(
        scored_df, keys, order, "_score"
    ).selectExpr(*scored_df.columns, "IF(previous <=> _score, NULL, position) AS _rank")
    ranked_df = with_sequence_columns(
        materialize_if_large(partially_ranked_df, "scores"), keys, order, "_rank"
    )
    return ranked_df.selectExpr(
        *df.columns, f"coalesce(_rank, previous) AS {output_col}"
    )


def _apply_sequence_window(
    df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.last("_value", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": F.lead("_value").over(window),
        }
    )


def _apply_sequence_window_by_range(
    df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    # Spark samples the range boundaries, so checkpoint to ensure both branches of the plan see the same ranges.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    order_expr = f"struct({sql_identifier_list(order)})"
    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per hot key and range: fewer than twice the number of shuffle partitions.
    range_boundaries = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(
            *alias_expressions(
                _size="count(*)",
                _first=f"min_by(_value, {order_expr})",
                _last=f"max_by(_value, {order_expr}) FILTER (WHERE _value IS NOT NULL)",
            )
        )
        .select(
            *keys,
            "_range",
            F.sum("_size").over(preceding_window).alias("_rows_before"),
            F.last("_last", ignorenulls=True).over(preceding_window).alias("_before"),
            F.lead("_first").over(range_window).alias("_after"),
            "_size",
        )
    )
    windowed_df = join_null_safe(
        _apply_sequence_window(partitioned_df, [*keys, "_range"], order),
        F.broadcast(range_boundaries),
        [*keys, "_range"],
        "inner",
    )
    return windowed_df.select(
        *df.columns,
        *alias_expressions(
            position="position + coalesce(_rows_before, 0)",
            previous="coalesce(previous, _before)",
            following="IF(position = _size, _after, following)",
        ),
    )
