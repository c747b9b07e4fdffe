"""Tests for the CSV, JSON export and JDBC connectors."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from dealhouse.loading.queries import export_extract_files
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.sources.csv_files import load_csv, read_csv, write_csv
from dealhouse.sources.exports import write_extracts
from dealhouse.sources.extracts import parse_accepted_records, inspect_files
from dealhouse.sources.jdbc import Database, IncompleteTransferError
from dealhouse.sources.objects import OPPORTUNITIES
from dealhouse.sources.readers import read_extracts
from dealhouse.sources.warehouse import MARTS
from tests.awkward_data import TEXTS
from tests.support import create_raw_df, rows_of, write_data_dir


def test_csv_types_are_inferred_unless_declared(warehouse, tmp_path, pacific_time):
    path = tmp_path / "regions.csv"
    table = warehouse.table(MARTS, "regions")
    path.write_bytes(
        b"code,size,since,seen,price\r\n007,3,2024-02-29,2024-03-10 02:30:00,1.10\r\n010,,,,\r\n"
    )
    for _ in range(2):
        load_csv(table, str(path), {"code": "string", "price": "decimal(5,2)"})
    assert rows_of(table.read()) == [
        ("007", 3, date(2024, 2, 29), datetime(2024, 3, 10, 2, 30), Decimal("1.10")),
        ("010", None, None, None, None),
    ]
    with pytest.raises(ValueError, match="colour"):
        load_csv(table, str(path), {"colour": "string"})


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [*TEXTS, "lone\rreturn", '"', '""', "#comment", "tab\t", "ends in \\", None]
    df = create_small_dataframe(
        spark, [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    write_csv(df, str(tmp_path / "csv"))
    assert rows_of(
        read_csv(spark, str(tmp_path / "csv"), {"text": "string"}), "n", "text"
    ) == [(n, text or None) for n, text in enumerate(texts)]


def test_json_export_is_paginated_and_round_trips(spark, tmp_path):
    values = {
        "amount": Decimal("0.10"),
        "is_won": True,
        "created_date": datetime(2024, 3, 10, 2, 30),
    }
    deals_df = create_raw_df(
        spark,
        OPPORTUNITIES,
        [{"id": f"deal{n}", "name": 'a "b"\nc', **values} for n in range(47)],
    )
    write_extracts(deals_df, OPPORTUNITIES, str(tmp_path), page_size=5)

    pages = [
        json.loads(path.read_text())
        for path in (tmp_path / "opportunities").glob("*.json")
    ]
    assert all(
        page["done"] and 0 < page["totalSize"] == len(page["records"]) <= 5
        for page in pages
    )
    record = pages[0]["records"][0]
    assert list(record) == list(OPPORTUNITIES.fields)
    assert record == record | {
        "Amount": 0.1,
        "IsWon": True,
        "CreatedDate": "2024-03-10T02:30:00",
        "Type": None,
    }
    loaded_df = parse_accepted_records(
        read_extracts(spark, str(tmp_path)), OPPORTUNITIES
    )
    assert rows_of(loaded_df, *OPPORTUNITIES.columns) == rows_of(
        deals_df, *OPPORTUNITIES.columns
    )


@pytest.mark.parametrize(
    ("fractions", "spelled"), [(False, "02:30:00"), (True, "02:30:00.250000")]
)
def test_fractional_seconds_are_exported_and_loaded_when_enabled(
    spark, tmp_path, fractions, spelled
):
    deals_df = create_raw_df(
        spark,
        OPPORTUNITIES,
        [{"id": "d", "created_date": datetime(2024, 3, 10, 2, 30, 0, 250_000)}],
    )
    write_extracts(deals_df, OPPORTUNITIES, str(tmp_path), fractions=fractions)
    (file,) = inspect_files(
        read_extracts(spark, str(tmp_path)), fractions=fractions
    ).collect()
    assert file.status == "accepted" and f'"2024-03-10T{spelled}"' in file.body


def test_export_read_back_fails_on_rejected_file(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, {"leads": [{"id": "null"}]})
    with pytest.raises(PySparkException, match="is rejected: missing_id"):
        export_extract_files(spark, data_dir).collect()


def test_jdbc_write_is_idempotent(spark):
    df = create_small_dataframe(
        spark, [("a", "x  ", 1), ("A", None, None)], "id string, text string, n int"
    )
    database = Database.from_session(spark)
    for _ in range(2):
        database.write(df, "things", key="id")
    assert rows_of(database.read(spark, "things", key="id")) == rows_of(df)
    assert rows_of(database.read(spark, "things", key="n")) == rows_of(df)
    assert spark.read.jdbc(database.url, "things").columns == df.columns


def test_jdbc_round_trip_preserves_timestamps_when_jvm_observes_dst(spark):
    hours_df = spark.range(366 * 24).selectExpr(
        "id", "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-01-01 00:30:00.5') AS t"
    )
    timezone_class = spark._jvm.java.util.TimeZone
    database = Database.from_session(spark)
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    try:
        database.write(hours_df, "hours", key="id")
        assert rows_of(database.read(spark, "hours", key="id")) == rows_of(hours_df)
    finally:
        timezone_class.setDefault(original_timezone)


def test_jdbc_write_retries_on_row_count_mismatch_then_fails(spark, monkeypatch):
    row_counts = iter([4, 3, 4, 4])
    monkeypatch.setattr(Database, "_row_count", lambda *_: next(row_counts))
    database = Database.from_session(spark)
    database.write(spark.range(3), "things", key="id", attempts=2)
    with pytest.raises(IncompleteTransferError):
        database.write(spark.range(5), "things", key="id", attempts=2)
    monkeypatch.undo()
    assert rows_of(database.read(spark, "things", key="id")) == [(0,), (1,), (2,)]


def test_jdbc_url_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(spark)
