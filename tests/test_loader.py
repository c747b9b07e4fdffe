"""Tests for loading into the raw layer. The extracts are synthetic, and some are intentionally malformed."""

import os
from datetime import datetime

import pytest

from dealhouse.loading import ledger, loader, queries
from dealhouse.loading.audit import quarantine_table
from dealhouse.loading.loader import LoadRules, load_files, load_files_strict
from dealhouse.operators import skew
from dealhouse.sources.objects import ACCOUNTS, USERS
from dealhouse.sources.readers import read_extracts
from tests.support import (
    build_extract_body,
    create_files_df,
    rows_of,
    write_data_dir,
    write_delivery_file,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 2, day, 2) for day in (3, 4, 5))

FILES = [
    (
        9,
        "accounts",
        MONDAY,
        build_extract_body(
            {"Id": "a", "Name": "first", "Industry": "Media"},
            {"Id": "A", "Name": "twin"},
        ),
    ),
    (8, "cases", MONDAY, build_extract_body({"Id": "c"})),
    (
        1,
        "accounts",
        TUESDAY,
        build_extract_body(
            {"Id": "a", "Name": "second"}, {"Id": "a", "Name": "third", "Industry": ""}
        ),
    ),
    (2, "accounts", TUESDAY, build_extract_body({"Id": "spoiled"}, {"Name": "no id"})),
    (3, "users", TUESDAY, build_extract_body()),
    (4, "accounts", WEDNESDAY, build_extract_body({"Id": "b", "Name": "late"})),
]
EXPECTED_ACCOUNTS = [
    ("A", "twin", None, MONDAY),
    ("a", "third", None, TUESDAY),
    ("b", "late", None, WEDNESDAY),
]


def read_stored_accounts(warehouse) -> list[tuple]:
    return rows_of(
        warehouse.raw(ACCOUNTS).read(), "id", "name", "industry", "loaded_at"
    )


def test_load_keeps_latest_record_and_quarantines_invalid_files(spark, warehouse):
    load_files(warehouse, create_files_df(spark, FILES))

    assert read_stored_accounts(warehouse) == EXPECTED_ACCOUNTS
    assert rows_of(warehouse.raw(ACCOUNTS).read().filter("id = 'a'"), "raw_data") == [
        ('{"Id":"a","Name":"third","Industry":""}',)
    ]
    assert rows_of(quarantine_table(warehouse).read(), "file_id", "status", "body") == [
        (2, "missing_id", FILES[3][3]),
        (8, "unknown_object", FILES[1][3]),
    ]
    assert warehouse.raw(USERS).version().number == 1
    assert warehouse.raw(USERS).read().isEmpty()


@pytest.mark.parametrize("size", ["small", "large"])
def test_loads_are_idempotent_and_order_independent(spark, warehouse, request, size):
    if size == "large":
        request.getfixturevalue("as_if_large")
    for files in (FILES[2:], FILES[:2]):
        load_files(warehouse, create_files_df(spark, files), only=[ACCOUNTS])
    rows_before_reload = rows_of(warehouse.raw(ACCOUNTS).read().drop("raw_data"))
    load_files(warehouse, create_files_df(spark, FILES), only=[ACCOUNTS])

    assert read_stored_accounts(warehouse) == EXPECTED_ACCOUNTS
    assert (
        rows_of(warehouse.raw(ACCOUNTS).read().drop("raw_data")) == rows_before_reload
    )
    assert quarantine_table(warehouse).read().count() == 1


def test_strict_load_stops_on_failure_and_resumes(spark, warehouse):
    failed_result = load_files_strict(warehouse, create_files_df(spark, FILES))
    assert (failed_result.failure.file_id, failed_result.failure.status) == (
        2,
        "missing_id",
    )
    assert read_stored_accounts(warehouse) == EXPECTED_ACCOUNTS[:2]
    assert rows_of(failed_result.summary.filter("files_loaded > 0")) == [
        ("accounts", 2, 4, 2, 2)
    ]

    resumed_result = load_files_strict(
        warehouse, create_files_df(spark, FILES), set_aside=[2]
    )
    assert resumed_result.failure is None
    assert read_stored_accounts(warehouse) == EXPECTED_ACCOUNTS


def test_json_directory_loads_by_modification_time_then_name(
    spark, warehouse, tmp_path, pacific_time
):
    landing_dir = tmp_path / "in box"
    files = {
        "accounts.json": (200, build_extract_body({"Id": "a", "Name": "newest"})),
        "accounts-1.json": (
            100,
            build_extract_body(
                {"Id": "a", "Name": "old"}, {"Id": "b", "Name": "page 1"}
            ),
        ),
        "accounts-2.json": (100, build_extract_body({"Id": "b", "Name": "page 2"})),
        "users/export.json": (100, build_extract_body({"Id": "u"})),
        "accounts.txt": (300, build_extract_body({"Id": "not an extract"})),
    }
    for name, (mtime, body) in files.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text(body)
        os.utime(landing_dir / name, (mtime, mtime))

    load_files(warehouse, read_extracts(spark, str(landing_dir)))
    assert read_stored_accounts(warehouse) == [
        ("a", "newest", None, datetime(1970, 1, 1, 0, 3, 20)),
        ("b", "page 2", None, datetime(1970, 1, 1, 0, 1, 40)),
    ]
    assert rows_of(warehouse.raw(USERS).read(), "id") == [("u",)]
    assert (
        read_extracts(
            spark, str(landing_dir), since=datetime(1970, 1, 1, 0, 3, 20)
        ).count()
        == 1
    )


def test_since_filter_skips_earlier_files(spark, tmp_path):
    write_delivery_file(tmp_path / "files.parquet", FILES)
    recent_df = read_extracts(spark, str(tmp_path / "files.parquet"), since=TUESDAY)
    assert rows_of(recent_df, "file_id") == [(1,), (2,), (3,), (4,)]


def test_zero_byte_file_is_quarantined_and_stops_strict_load(
    spark, warehouse, tmp_path
):
    accounts_dir = tmp_path / "in box" / "accounts"
    accounts_dir.mkdir(parents=True)
    for mtime, body in enumerate(
        [build_extract_body({"Id": "a"}), "", build_extract_body({"Id": "b"})]
    ):
        (accounts_dir / f"{mtime}.json").write_text(body)
        os.utime(accounts_dir / f"{mtime}.json", (mtime, mtime))
    failure = load_files_strict(
        warehouse, read_extracts(spark, str(accounts_dir.parent))
    ).failure
    assert (failure.file_name.rpartition("/")[2], failure.status) == (
        "1.json",
        "unreadable",
    )
    assert rows_of(warehouse.raw(ACCOUNTS).read(), "id") == [("a",)]

    load_files(warehouse, read_extracts(spark, str(accounts_dir.parent)))
    assert rows_of(quarantine_table(warehouse).read(), "file_id", "body") == [
        (failure.file_id, "")
    ]
    (accounts_dir / "1.json").write_text(build_extract_body())
    assert (failure.file_id,) in rows_of(
        read_extracts(spark, str(accounts_dir.parent)), "file_id"
    )


def test_file_is_parsed_once_unless_repaired(spark, warehouse, monkeypatch):
    parsed_file_ids = []
    original_inspect_files = loader.inspect_files

    def inspect_files_spy(files, *args, **kwargs):
        parsed_file_ids.append([file_id for (file_id,) in rows_of(files, "file_id")])
        return original_inspect_files(files, *args, **kwargs)

    monkeypatch.setattr(loader, "inspect_files", inspect_files_spy)
    repaired_files = [
        *FILES[:3],
        (2, "accounts", TUESDAY, build_extract_body({"Id": "mended"})),
        *FILES[4:],
    ]
    for available_files in (FILES[1:], FILES, repaired_files, repaired_files):
        ledger_df = ledger.load_new_files(
            warehouse, create_files_df(spark, available_files)
        )
    assert parsed_file_ids == [[1, 2, 3, 4, 8], [9], [2], []]
    count_columns = [
        "inserted_rows",
        "updated_rows",
        "superseded_records",
        "repeated_ids",
    ]
    assert rows_of(ledger_df, "file_id", "run_number", "status", *count_columns) == [
        (1, 1, "accepted", 1, 0, 1, 1),
        (2, 3, "accepted", 1, 0, 0, 0),
        (3, 1, "empty", 0, 0, 0, 0),
        (4, 1, "accepted", 1, 0, 0, 0),
        (8, 1, "unknown_object", 0, 0, 0, 0),
        (9, 2, "accepted", 1, 0, 1, 0),
    ]
    load_files_strict(warehouse, create_files_df(spark, FILES))
    assert len(parsed_file_ids) == 5


def test_failure_before_ledger_write_does_not_affect_retry_counts(
    spark, warehouse, monkeypatch
):
    files_df = create_files_df(spark, [FILES[0], FILES[2]])
    rules = LoadRules(repeated_ids=False)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ledger, "_entries", lambda *_: 1 / 0)
        ledger.load_new_files(warehouse, files_df, rules)
    ledger_df = ledger.load_new_files(warehouse, files_df, rules)
    assert rows_of(ledger_df, "run_number", "status", "inserted_rows") == [
        (1, "accepted", 2),
        (1, "repeated_id", 0),
    ]


@pytest.fixture
def stored_and_delivered(tmp_path) -> str:
    accounts = [{"id": "a", "name": "stored"}, {"id": "at rest", "name": "stored"}]
    return write_data_dir(tmp_path / "data", {"accounts": accounts}, FILES)


def assert_stored_accounts_not_shuffled(shuffles) -> None:
    """Incoming records are shuffled inside an aggregate, so only stored rows would expose their columns in a shuffle."""
    assert shuffles["raw_accounts"]
    assert not any("industry" in columns for columns in shuffles["raw_accounts"])


def test_load_does_not_shuffle_stored_rows(
    spark, stored_and_delivered, as_if_large, shuffles
):
    outcomes = rows_of(
        queries.load_extracts(spark, stored_and_delivered), "id", "outcome"
    )
    assert outcomes == [
        ("A", "inserted"),
        ("a", "updated"),
        ("at rest", "kept"),
        ("b", "inserted"),
    ]
    assert_stored_accounts_not_shuffled(shuffles)


def test_late_arriving_file_does_not_shuffle_stored_rows(
    spark, stored_and_delivered, as_if_large, shuffles
):
    ledger_df = queries.load_new_deliveries(
        spark, stored_and_delivered, runs=["file_id = 1", "file_id IN (1, 9)"]
    )
    counts = rows_of(
        ledger_df, "file_id", "inserted_rows", "updated_rows", "superseded_records"
    )
    assert counts == [(1, 0, 1, 1), (9, 1, 0, 1)]
    assert_stored_accounts_not_shuffled(shuffles)


def test_strict_load_does_not_shuffle_stored_rows(
    spark, stored_and_delivered, as_if_large, shuffles
):
    summary_df = queries.load_until_failure(spark, stored_and_delivered)
    assert rows_of(summary_df.filter("files_loaded > 0")) == [("accounts", 2, 4, 3, 2)]
    assert_stored_accounts_not_shuffled(shuffles)


def test_large_load_does_not_sort_on_write_and_increases_join_partitions(
    spark, stored_and_delivered, as_if_large, write_sorts, monkeypatch
):
    monkeypatch.setattr(skew, "FILE_BYTES_PER_SORT", 400, raising=False)
    outcomes_df = queries.load_extracts(spark, stored_and_delivered).select(
        "id", "outcome"
    )
    assert rows_of(outcomes_df) == [
        ("A", "inserted"),
        ("a", "updated"),
        ("at rest", "kept"),
        ("b", "inserted"),
    ]
    assert write_sorts == {"destination": {False}, "partition_value": {False}}
    assert outcomes_df.rdd.getNumPartitions() > 2 * skew.get_shuffle_partitions(
        outcomes_df
    )


def test_large_strict_load_does_not_sort_on_write(
    spark, stored_and_delivered, as_if_large, write_sorts
):
    summary_df = queries.load_until_failure(spark, stored_and_delivered)
    assert rows_of(summary_df.filter("files_loaded > 0")) == [("accounts", 2, 4, 3, 2)]
    assert write_sorts == {"destination": {False}, "partition_value": {False}}
