"""Compare the skew-aware operators, which split hot keys, with their native Spark equivalents."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.lists import aggregate_ordered_list
from dealhouse.operators.ordering import (
    with_sequence_columns,
    get_latest_per_key,
    assign_row_numbers,
    rank_per_key,
    get_top_n_per_key,
)
from dealhouse.operators.skew import find_hot_keys, join_skew_aware
from dealhouse.operators.timelines import as_of_join, collapse_consecutive_states
from dealhouse.session import settings
from tests.support import rows_of

ROWS = 12_000


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return skewed rows: a third have key 0, a third have a null key, and the rest are spread over 500 keys."""
    return spark.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    return partition_counts_df.selectExpr("max(count) / sum(count)").first()[0]


def test_hot_keys_include_null(facts):
    assert rows_of(find_hot_keys(facts, "key", "id"), "key") == [(None,), (0,)]
    assert find_hot_keys(facts, "id", "key") is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join(spark, facts, how):
    dim_df = spark.range(400).selectExpr("id % 300 AS key", "id AS label")
    assert rows_of(join_skew_aware(facts, dim_df, "key", "id", how)) == rows_of(
        facts.join(dim_df, "key", how)
    )


def test_skew_aware_join_supports_mixed_type_composite_key(spark, facts):
    key_exprs = [
        "struct(key, 'x' AS kind) AS a",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS b",
        "1.50BD AS c",
    ]
    facts = facts.selectExpr("id", *key_exprs)
    dim_df = spark.range(400).toDF("key").selectExpr("key AS label", *key_exprs)
    expected_df = facts.join(dim_df, ["a", "b", "c"], "left")
    assert rows_of(
        join_skew_aware(facts, dim_df, ["a", "b", "c"], "id"), "id", "label"
    ) == rows_of(expected_df, "id", "label")


def test_hot_keys_are_distributed_across_partitions(spark, facts):
    dim_df = spark.range(500).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(facts.join(dim_df, "key", "left")) > 0.33
        assert largest_task_share(join_skew_aware(facts, dim_df, "key", "id")) < 0.1
        assert (
            largest_task_share(
                with_sequence_columns(facts, "key", "id").filter("position > 0")
            )
            < 0.15
        )


def test_sequence_columns_match_native_window_functions(facts):
    sparse_df = facts.selectExpr("*", "IF(id % 2500 < 3, id, NULL) AS value")
    window = Window.partitionBy("key").orderBy("id")
    expected_df = sparse_df.select(
        "*",
        F.row_number().over(window),
        F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("value").over(window),
    )
    assert rows_of(with_sequence_columns(sparse_df, "key", "id", "value")) == rows_of(
        expected_df
    )


def test_rank_per_key_matches_native_window_rank(facts):
    tied_df = facts.selectExpr("*", "nullif(id % 7, 0) AS score")
    expected_df = tied_df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("score"))
    )
    assert rows_of(rank_per_key(tied_df, "key", "score", "id", "rank")) == rows_of(
        expected_df
    )


def test_row_numbers_are_consecutive_across_partitions(facts):
    numbered_df, row_count = assign_row_numbers(
        facts.repartition(5), [F.desc("id")], "number"
    )
    assert row_count == ROWS
    assert numbered_df.filter(f"number = {ROWS} - id").count() == ROWS
    assert assign_row_numbers(facts.filter("false"), ["id"], "number")[1] == 0


def test_top_n_applies_partial_limit_before_shuffle(facts, capsys):
    top_n_df = get_top_n_per_key(facts, "key", [F.desc("id")], 2)
    top_n_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert rows_of(top_n_df.filter("key = 0"), "position", "id") == [
        (1, ROWS - 3),
        (2, ROWS - 6),
    ]


def test_latest_per_key_treats_null_time_as_oldest_and_preserves_null_values(spark):
    df = create_small_dataframe(
        spark,
        [("a", None, 1), ("a", 1, None), ("b", None, 3)],
        "key string, time int, value int",
    )
    assert rows_of(get_latest_per_key(df, "key", "time")) == [
        ("a", 1, None),
        ("b", None, 3),
    ]


def test_nulls_count_toward_ordered_list_limit(spark):
    rows = [("a", 1, "x"), ("a", 2, None), ("a", 3, "z"), ("b", 1, None)]
    df = create_small_dataframe(spark, rows, "key string, n int, v string")
    assert rows_of(
        aggregate_ordered_list(df, "key", "v", [F.col("n")], 2, "listed")
    ) == [("a", "x"), ("b", "")]


def test_collapses_consecutive_states_for_hot_key(spark):
    states_df = spark.range(ROWS).selectExpr(
        "'deal' AS key", "id AS time", "IF(id DIV 4 % 2 = 0, NULL, 'x') AS stage"
    )
    collapsed_df = collapse_consecutive_states(states_df, "key", "time", ["stage"])
    expected = [
        (n + 1, 4 * n, 4 * n + 4 if 4 * n + 4 < ROWS else None)
        for n in range(ROWS // 4)
    ]
    assert rows_of(collapsed_df, "run_number", "valid_from", "valid_to") == expected


def test_as_of_join_includes_exact_time_matches(spark, facts):
    rows = [(0, 3, "early"), (0, 9000, "late"), (None, 0, "no one's")]
    states_df = create_small_dataframe(spark, rows, "key long, time long, s string")
    joined_df = as_of_join(
        facts.withColumn("time", F.col("id")), states_df, "key", "time", "id"
    )
    expected_expr = "CASE WHEN key = 0 AND id >= 9000 THEN 'late' WHEN key = 0 AND id >= 3 THEN 'early' END"
    assert rows_of(joined_df, "id", "s") == rows_of(facts, "id", expected_expr)
