"""Test stream restarts, failure recovery and out-of-order input using synthetic extracts."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dealhouse.loading.audit import quarantine_table
from dealhouse.sources.objects import ACCOUNTS, OPPORTUNITIES, TASKS
from dealhouse.sources.tables import Table
from dealhouse.streaming import queries
from dealhouse.streaming.ingest import ingest
from tests.support import (
    build_extract_body,
    rows_of,
    write_delivery_file,
    write_raw_file,
)

EARLY = datetime(2025, 2, 1)
LATE = datetime(2025, 3, 1)


def crash_after_writing(monkeypatch, table_name: str, run_stream) -> None:
    """Run a stream and inject a failure after an upsert to the named table, before Spark commits the micro-batch."""
    original_upsert = Table.upsert

    def upsert_then_fail(table: Table, *args, **kwargs) -> None:
        original_upsert(table, *args, **kwargs)
        if Path(table.path).name == table_name:
            raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "upsert", upsert_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream()


def test_late_arriving_tasks_update_daily_counts_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_tasks(name: str, *timestamps: datetime) -> None:
        rows = [
            {"id": f"{name}{n}", "created_date": created_at}
            for n, created_at in enumerate(timestamps)
        ]
        write_raw_file(tmp_path / "raw_tasks.parquet" / f"{name}.parquet", TASKS, rows)

    def run_stream():
        return queries.stream_daily_activity(spark, str(tmp_path), warehouse.root)

    write_tasks("first", datetime(2020, 5, 5), datetime(2025, 1, 1))
    run_stream()
    write_tasks("late", datetime(2020, 5, 5, 23, 59), None)
    crash_after_writing(monkeypatch, "live_daily_activity", run_stream)
    assert rows_of(
        run_stream(), "created_day", "task_type", "task_count", "late_tasks"
    ) == [
        (date(2020, 5, 5), None, 2, 2),
        (date(2025, 1, 1), None, 1, 0),
    ]


@pytest.mark.parametrize("crash_at", ["live_open_deals", "live_deal_states"])
def test_open_deal_totals_reflect_stage_changes_and_ignore_stale_updates(
    spark, warehouse, tmp_path, monkeypatch, crash_at
):
    def build_change(
        deal_id: str, day: int, stage: str, is_closed: bool = False
    ) -> dict:
        modified_at = f"2025-01-{day:02}T00:00:00"
        return {
            "Id": deal_id,
            "StageName": stage,
            "Amount": 10,
            "IsClosed": is_closed,
            "LastModifiedDate": modified_at,
        }

    def write_extract(file_id: int, *records: dict) -> None:
        path = tmp_path / "extract_files.parquet" / f"{file_id}.parquet"
        write_delivery_file(
            path, [(file_id, "opportunities", LATE, build_extract_body(*records))]
        )

    def run_stream():
        return queries.stream_open_deal_totals(spark, str(tmp_path), warehouse.root)

    initial_state = {"stage_name": "first", "amount": Decimal(1), "is_closed": False}
    deals = [{"id": "moves", **initial_state}, {"id": "closes", **initial_state}]
    write_raw_file(tmp_path / "raw_opportunities.parquet", OPPORTUNITIES, deals)
    write_extract(
        1,
        build_change("moves", 20, "second"),
        build_change("closes", 20, "won", is_closed=True),
    )
    crash_after_writing(monkeypatch, crash_at, run_stream)
    write_extract(
        2, build_change("moves", 10, "stale"), build_change("new", 1, "second")
    )
    assert rows_of(run_stream()) == [(None, "second", 2, 20)]


def test_ingest_handles_out_of_order_extracts(spark, warehouse, tmp_path):
    source_dir = tmp_path / "extract_files.parquet"
    write_delivery_file(
        source_dir / "a.parquet",
        [(1, "accounts", LATE, build_extract_body({"Id": "a", "Name": "newer"}))],
    )
    write_delivery_file(source_dir / "b.parquet", [(2, "accounts", LATE, "cut off {")])
    late_arriving_body = build_extract_body({"Id": "a", "Name": "older"}, {"Id": "b"})
    write_delivery_file(
        source_dir / "c.parquet", [(3, "accounts", EARLY, late_arriving_body)]
    )

    stream = ingest(warehouse, str(source_dir), ACCOUNTS, files_per_batch=1)
    stream.awaitTermination()
    assert len(stream.recentProgress) == 3
    assert rows_of(warehouse.raw(ACCOUNTS).read(), "id", "name") == [
        ("a", "newer"),
        ("b", None),
    ]
    assert rows_of(quarantine_table(warehouse).read(), "file_id", "status") == [
        (2, "unreadable")
    ]


def test_json_files_are_ingested_incrementally(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for file_number in (1, 2):
        (landing_dir / f"accounts-{file_number}.json").write_text(
            build_extract_body({"Id": "a", "Name": str(file_number)})
        )
        stream = ingest(warehouse, str(landing_dir), ACCOUNTS)
        stream.awaitTermination()
        assert stream.lastProgress.numInputRows == 1
    assert rows_of(warehouse.raw(ACCOUNTS).read(), "id", "name") == [("a", "2")]


def test_empty_file_is_quarantined_once(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "users.json").touch()
    for file_number, body in enumerate(["", build_extract_body({"Id": "a"})]):
        (landing_dir / f"accounts-{file_number}.json").write_text(body)
        ingest(warehouse, str(landing_dir), ACCOUNTS).awaitTermination()
        assert rows_of(quarantine_table(warehouse).read(), "object_name", "status") == [
            ("accounts", "unreadable")
        ]
    assert rows_of(warehouse.raw(ACCOUNTS).read(), "id") == [("a",)]
