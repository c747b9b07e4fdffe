"""Tests for the star schema with integer surrogate keys. Rows not taken from the sample tables are synthetic."""

from datetime import date, datetime

from dealhouse.plans.expected_sql import KEYED_STAR_ROWS
from dealhouse.plans.queries import build_keyed_star
from dealhouse.session import settings
from dealhouse.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    build_extract_body,
    rows_of,
    write_data_dir,
)


def test_facts_join_point_in_time_dimension_rows(spark, data_dir):
    star_df = materialize(build_keyed_star(spark, data_dir), "star")
    assert_matches_sql(star_df.drop("row_key"), data_dir, KEYED_STAR_ROWS)
    assert star_df.selectExpr("count(DISTINCT table_name, row_key) = count(*)").first()[
        0
    ]


def test_rebuild_preserves_surrogate_keys(spark, warehouse, tmp_path):
    tables = {
        "accounts": [
            {"id": "b", "last_modified_date": datetime(2024, 6, 1, 23)},
            {"id": "undated"},
        ],
        "opportunities": [
            {"id": "d", "account_id": "b", "close_date": date(2024, 5, 31)}
        ],
    }
    late_extract = build_extract_body(
        {"Id": "b", "Industry": "Media", "LastModifiedDate": "2024-01-01T00:00:00"},
        {"Id": "a"},
    )
    files = [(1, "accounts", datetime(2025, 2, 1), late_extract)]
    columns = "record_id", "month(valid_from)", "row_key", "month(account_valid_from)"
    initial_rows = rows_of(
        build_keyed_star(
            spark, write_data_dir(tmp_path / "first", tables), warehouse.root
        ),
        *columns,
    )
    rebuilt_rows = rows_of(
        build_keyed_star(
            spark, write_data_dir(tmp_path / "later", tables, files), warehouse.root
        ),
        *columns,
    )
    assert initial_rows == [
        ("b", 6, 1, None),
        ("d", None, 1, 6),
        ("undated", None, 2, None),
    ]
    assert rebuilt_rows == [
        ("a", None, 3, None),
        ("b", 1, 4, None),
        initial_rows[0],
        ("d", None, 1, 1),
        initial_rows[2],
    ]


def test_facts_are_shuffled_once_for_all_surrogate_key_lookups(
    spark, tmp_path, shuffles
):
    record_ids = [f"person {number}" for number in range(2000)]
    tables = {
        "users": [{"id": "u"}],
        "accounts": [{"id": record_id} for record_id in record_ids],
        "contacts": [{"id": record_id} for record_id in record_ids],
        "tasks": [
            {
                "id": record_id,
                "who_id": record_id,
                "what_id": record_id,
                "owner_id": "u",
            }
            for record_id in record_ids
        ],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        activity_df = build_keyed_star(spark, write_data_dir(tmp_path, tables)).filter(
            "table_name = 'fct_activity'"
        )
    actual = rows_of(
        activity_df, "record_id", "account_id", "contact_id", "owner_user_id"
    )
    assert actual == [
        (record_id, record_id, record_id, "u") for record_id in sorted(record_ids)
    ]
    assert sum("subject" in columns for columns in shuffles["fct_activity"]) == 1
