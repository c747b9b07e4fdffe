import hashlib
from datetime import datetime

import pytest

from dealhouse.history import queries
from dealhouse.history.snapshots import Snapshot, StaleSnapshotError
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.merging import KeyViolationError
from dealhouse.sources.warehouse import HISTORY
from tests.support import build_extract_body, rows_of, write_data_dir

JAN, FEB, MAR, APR, MAY = (datetime(2025, month, 1) for month in range(1, 6))


@pytest.fixture
def table(warehouse):
    return warehouse.table(HISTORY, "things")


@pytest.fixture
def source(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id string, value string, modified timestamp_ntz"
    )


def spans(table, *extra_columns: str) -> list[tuple]:
    return rows_of(
        table.read(), "id", "valid_from", "valid_to", "value", *extra_columns
    )


def test_timestamp_strategy_creates_version_only_for_newer_timestamp(table, source):
    snapshot = Snapshot("id", updated_at="modified")
    snapshot.take(
        table,
        source(
            ("later", "x", FEB),
            ("same", "x", FEB),
            ("stale", "x", FEB),
            ("undated", "x", None),
        ),
    )
    snapshot.take(
        table,
        source(
            ("later", "x", MAR),
            ("same", "y", FEB),
            ("stale", "y", JAN),
            ("undated", "y", MAR),
        ),
    )
    assert spans(table) == [
        ("later", FEB, MAR, "x"),
        ("later", MAR, None, "x"),
        ("same", FEB, None, "x"),
        ("stale", FEB, None, "x"),
        ("undated", None, None, "x"),
    ]
    assert (
        table.read().filter("id = 'same'").first().scd_id
        == hashlib.md5(b"same|2025-02-01 00:00:00").hexdigest()
    )


@pytest.mark.parametrize(("check", "versions"), [(["value"], 3), ("all", 4)])
def test_check_strategy_uses_null_safe_comparison(table, source, check, versions):
    snapshot = Snapshot("id", check=check, open_end=MAY)
    snapshot.take(table, source(("a", None, None), ("b", None, None)), JAN)
    for snapshot_time in (FEB, FEB, MAR):
        snapshot.take(
            table, source(("a", "filled", None), ("b", None, FEB)), snapshot_time
        )
    assert spans(table)[:2] == [("a", JAN, FEB, None), ("a", FEB, MAY, "filled")]
    assert table.read().count() == versions


@pytest.mark.parametrize(
    ("hard_deletes", "expected"),
    [
        ("ignore", [(JAN, None, False)]),
        ("invalidate", [(JAN, MAR, False), (MAY, None, False)]),
        ("new_record", [(JAN, MAR, False), (MAR, MAY, True), (MAY, None, False)]),
    ],
)
def test_hard_delete_modes_handle_key_deleted_then_reinserted_unchanged(
    table, source, hard_deletes, expected
):
    snapshot = Snapshot("id", updated_at="modified", hard_deletes=hard_deletes)
    source_rows = [("a", "x", JAN)]
    for snapshot_time, rows in [
        (FEB, source_rows),
        (MAR, []),
        (APR, []),
        (MAY, source_rows),
    ]:
        snapshot.take(table, source(*rows), snapshot_time)
    assert rows_of(table.read(), "valid_from", "valid_to", "is_tombstone") == expected
    assert table.read().select("scd_id").distinct().count() == len(expected)


def test_schema_evolution_adds_new_source_columns(table, source):
    snapshot = Snapshot(["id", "value"], updated_at="modified")
    snapshot.take(table, source(("a", "x", JAN), ("a", "y", JAN)))
    snapshot.take(
        table,
        source(("a", "x", FEB), ("a", "y", JAN)).selectExpr("'gold' AS tier", "*"),
    )
    assert spans(table, "tier") == [
        ("a", JAN, None, "y", None),
        ("a", JAN, FEB, "x", None),
        ("a", FEB, None, "x", "gold"),
    ]


def test_new_check_column_marks_every_row_as_changed(source):
    initial_df = source(("a", "x", None))
    snapshot = Snapshot("id", check="all")
    changes_df = snapshot.changes(
        snapshot.first_versions(initial_df, JAN),
        initial_df.selectExpr("*", "int(NULL) AS n"),
        FEB,
    )
    assert rows_of(changes_df, "change_type", "changed_at") == [
        ("insert", FEB),
        ("update", FEB),
    ]


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_rejects_null_and_duplicate_keys(table, source, keys):
    with pytest.raises(KeyViolationError):
        Snapshot("id", check="all").take(
            table, source(*((key, "x", JAN) for key in keys))
        )
    assert not table.exists()


def test_stale_snapshot_applies_timestamped_changes_but_rejects_hard_deletes(
    table, source
):
    snapshot = Snapshot("id", updated_at="modified", hard_deletes="invalidate")
    snapshot.take(table, source(("a", "x", JAN)), MAY)
    snapshot.take(table, source(("a", "y", FEB), ("new", "z", JAN)), MAY)
    with pytest.raises(StaleSnapshotError, match="1 changes"):
        snapshot.take(table, source(("a", "y", FEB)), APR)
    assert spans(table) == [
        ("a", JAN, FEB, "x"),
        ("a", FEB, None, "y"),
        ("new", JAN, None, "z"),
    ]


def test_persisted_history_is_updated_from_later_deliveries(spark, warehouse, tmp_path):
    raw_rows = {
        "accounts": [{"id": "a", "last_modified_date": JAN}],
        "contacts": [{"id": "c"}],
    }
    extract_files = [
        (
            1,
            "accounts",
            MAY,
            build_extract_body({"Id": "a", "LastModifiedDate": "2025-05-01T00:00:00"}),
        ),
        (2, "contacts", MAY, build_extract_body({"Id": "c", "Title": "Buyer"})),
    ]
    before_dir = write_data_dir(tmp_path / "before", raw_rows)
    after_dir = write_data_dir(tmp_path / "after", raw_rows, extract_files)
    account_histories = [
        queries.snapshot_accounts_by_timestamp(spark, input_dir, warehouse.root)
        for input_dir in (before_dir, after_dir)
    ]
    assert [history_df.count() for history_df in account_histories] == [1, 2]

    assert (
        queries.snapshot_contacts_by_check(spark, before_dir, warehouse.root).count()
        == 1
    )
    with pytest.raises(StaleSnapshotError):
        queries.snapshot_contacts_by_check(spark, after_dir, warehouse.root)
    for month in (8, 8, 9):
        contacts_df = queries.snapshot_contacts_by_check(
            spark, after_dir, warehouse.root, stamps=[datetime(2025, month, 1)]
        )
        assert rows_of(contacts_df, "month(valid_from)", "title") == [
            (1, None),
            (8, "Buyer"),
        ]
