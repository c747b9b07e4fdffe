from datetime import datetime, timedelta

import pytest

from dealhouse.operators.frames import create_small_dataframe
from dealhouse.quality import monitoring
from dealhouse.quality.checks import (
    AcceptedValues,
    ChecksFailed,
    Relationship,
    RowRule,
    Unique,
    not_null,
    require_checks_passed,
    run_checks,
)
from dealhouse.quality.model_contracts import ContractViolationError, ModelContract
from dealhouse.quality.thresholds import Threshold
from dealhouse.sources.warehouse import AUDIT, MARTS
from tests.support import rows_of

EXPECTED_VIOLATION_COUNTS = {
    not_null("children", "parent"): 2,
    Unique("children", "parent"): 1,
    Unique("children", "id"): 0,
    Relationship("children", "parent", parent="parents"): 3,
    Relationship(
        "children", "parent", parent="parents", required=True, name="has_parent"
    ): 5,
    AcceptedValues("children", "parent", ("a", "it's")): 1,
    RowRule("children", "id", "is_small", offends="id > 4 AND parent IS NOT NULL"): 2,
}


@pytest.fixture
def tables(spark):
    children = list(enumerate([None, None, "a", "A", "A", "A"], start=1))
    return {
        "children": create_small_dataframe(spark, children, "id int, parent string"),
        "parents": create_small_dataframe(
            spark, [("a",), ("a",), (None,)], "id string"
        ),
    }


def test_failure_counts_match_violation_rows(tables):
    report = rows_of(
        run_checks(list(EXPECTED_VIOLATION_COUNTS), tables),
        "column_name",
        "check_name",
        "failures",
        "passed",
    )
    assert report == sorted(
        (check.column, check.name, failures, failures == 0)
        for check, failures in EXPECTED_VIOLATION_COUNTS.items()
    )
    assert {
        check: check.violations(tables).count() for check in EXPECTED_VIOLATION_COUNTS
    } == EXPECTED_VIOLATION_COUNTS


def test_data_quality_error_is_raised_after_all_checks_run(tables):
    require_checks_passed(run_checks([Unique("children", "id")], tables))
    with pytest.raises(
        ChecksFailed, match=r"6 checks failed: .*children.parent unique \(1\)"
    ):
        require_checks_passed(run_checks(list(EXPECTED_VIOLATION_COUNTS), tables))


def test_threshold_overwrites_stored_violations_on_each_run(tables, warehouse):
    orphan_check = Relationship("children", "parent", parent="parents")
    limited_threshold = Threshold(
        "orphans", orphan_check, limit=2, warn_if="> 1", error_if="> 2"
    )
    assert rows_of(limited_threshold.evaluate(tables, warehouse)) == [
        ("orphans", 2, True, False)
    ]
    assert warehouse.table(AUDIT, "orphans").read().count() == 2

    scoped_threshold = Threshold(
        "orphans", orphan_check, scope="id < 4", measure="sum(id)"
    )
    assert rows_of(scoped_threshold.evaluate(tables, warehouse)) == [
        ("orphans", 0, False, False)
    ]
    assert warehouse.table(AUDIT, "orphans").read().isEmpty()


@pytest.mark.parametrize(
    ("contract", "reason"),
    [
        (
            ModelContract("id bigint, colour string"),
            "added: parent; removed: colour; retyped: id",
        ),
        (
            ModelContract(
                "parent string, id int", {"a": "parent = 'a'", "b": "id > 0"}
            ),
            "^a is broken by 3 rows$",
        ),
        (
            ModelContract("parent string, id int", key=["parent"]),
            "^key is broken by 5 rows$",
        ),
    ],
)
def test_contract_violation_leaves_existing_table_unchanged(
    tables, warehouse, contract, reason
):
    table = warehouse.table(MARTS, "children")
    ModelContract("parent string, id int", key=["id"]).publish(
        tables["children"].limit(1), table
    )
    with pytest.raises(ContractViolationError, match=reason):
        contract.publish(tables["children"], table)
    assert rows_of(table.read()) == [(None, 1)]


def test_freshness_check_supports_custom_column_and_filter(spark):
    now = datetime(2025, 1, 2, 12)
    ages = [timedelta(days=1), timedelta(days=1, microseconds=1), timedelta(seconds=-5)]
    source_tables = {
        "t": create_small_dataframe(
            spark,
            [(n, now - age) for n, age in enumerate(ages)],
            "n int, at timestamp_ntz",
        )
    }
    reports = (
        monitoring.check_freshness(source_tables, now, "at", f"n = {n}")
        for n in range(4)
    )
    actual = [rows_of(report_df, "age_seconds", "is_stale")[0] for report_df in reports]
    assert actual == [(86_400, False), (86_401, True), (-5, False), (None, True)]


def test_volume_exactly_at_threshold_is_normal(spark):
    def get_latest_verdict(latest_count: int) -> str:
        rows = [
            (datetime(2025, 1, day),)
            for day, row_count in enumerate([9, 10, 11, latest_count], start=1)
            for _ in range(row_count)
        ]
        df = create_small_dataframe(spark, rows, "loaded_at timestamp_ntz")
        report_df = monitoring.detect_volume_anomalies({"t": df}, baseline_days=3)
        return rows_of(report_df, "load_date", "verdict")[-1][1]

    assert [get_latest_verdict(count) for count in (6, 7, 13, 14)] == [
        "low",
        "normal",
        "normal",
        "high",
    ]


def test_computes_null_rates_for_entire_table(tables):
    null_rates_df = monitoring.compute_null_rates(tables["children"], ["id", "parent"])
    actual = rows_of(null_rates_df, "column_name", "null_count", "string(null_pct)")
    assert actual == [("id", 0, "0.00"), ("parent", 2, "33.33")]


def test_compare_tables_counts_duplicate_rows(tables):
    actual_df = tables["children"].selectExpr("parent AS id", "id AS ignored")
    expected_differences = [
        ("actual", None, 1),
        ("actual", "A", 3),
        ("expected", "a", 1),
    ]
    assert (
        rows_of(monitoring.compare_tables(actual_df, tables["parents"]))
        == expected_differences
    )
