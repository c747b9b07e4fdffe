"""Tests for extract parsing and validation. All file bodies are synthetic, and many are intentionally malformed."""

import json
import re
import time
from datetime import date, datetime
from decimal import Decimal

from dealhouse.loading.audit import parse_source_records
from dealhouse.session import settings
from dealhouse.sources.extracts import (
    parse_accepted_records,
    inspect_files,
    extract_source_field,
)
from dealhouse.sources.objects import OPPORTUNITIES
from dealhouse.sources.readers import read_deliveries
from tests.support import build_extract_body, create_files_df, rows_of

NOON = datetime(2025, 2, 1, 12)

VALIDATION_CASES = [
    ("cases", build_extract_body({"Id": "a"}), ("unknown_object", None, None)),
    ("accounts", None, ("unreadable", None, None)),
    ("accounts", build_extract_body({"Id": "a"})[:-9], ("unreadable", None, None)),
    ("accounts", build_extract_body({"Id": "a"}) * 2, ("unreadable", None, None)),
    (
        "accounts",
        build_extract_body({"Id": "a"}) + "} trailing",
        ("unreadable", None, None),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a"}) + ',"x":1',
        ("unreadable", None, None),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a"})
        + ',"document":'
        + build_extract_body({"Id": "evil"}),
        ("unreadable", None, None),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a"}) + ',"is_whole":true}]',
        ("unreadable", None, None),
    ),
    ("accounts", build_extract_body({"Id": "a"}) + "]", ("unreadable", None, None)),
    ("accounts", '{"records": [{"Id": 01}]}', ("unreadable", None, None)),
    ("accounts", '{"records": [{"Id": "a", 7: "b"}]}', ("unreadable", None, None)),
    (
        "accounts",
        '{"records": [{"Id": "a", "AnnualRevenue": 1e3}]}',
        ("bad_value", 1, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "CreatedDate": "2025-01-01T00:00:00.500000"}),
        ("bad_value", 1, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "Name": ["["], "Type": "{"}),
        ("bad_value", 1, 1),
    ),
    ("accounts", f"[{build_extract_body({'Id': 'a'})}]", ("unreadable", None, None)),
    ("accounts", "{'records': []}", ("unreadable", None, None)),
    ("accounts", '{"records": [{"Id": "a", "Name": NaN}]}', ("unreadable", None, None)),
    ("accounts", '{"records": [{"Id": "a"}, 7]}', ("unreadable", None, None)),
    ("accounts", '{"records": [[]]}', ("unreadable", None, None)),
    ("accounts", '{"records": ""}', ("unreadable", None, None)),
    ("accounts", ' {"Records": [{"Id": "a"}], "totalSize": 1}\n', ("empty", 0, 0)),
    (
        "accounts",
        build_extract_body(
            {"id": "a"}, {"Id": "null"}, {"Id": "b", "AnnualRevenue": "x"}
        ),
        ("missing_id", 3, 3),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "NumberOfEmployees": 2**31}, {"Id": "b"}),
        ("bad_value", 2, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "NumberOfEmployees": 20.0}),
        ("bad_value", 1, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "AnnualRevenue": "9999999999999.995"}),
        ("bad_value", 1, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "CreatedDate": "2025-01-01T24:00:00"}),
        ("bad_value", 1, 1),
    ),
    (
        "accounts",
        build_extract_body({"Id": "a", "CreatedDate": "0000-01-01T00:00:00"}),
        ("bad_value", 1, 1),
    ),
    ("accounts", build_extract_body({"Id": "a", "Name": {}}), ("bad_value", 1, 1)),
    (
        "accounts",
        build_extract_body(
            {"Id": "a", "Name": "{}", "Other": {}}, {"Id": " ", "Name": 5}
        ),
        ("accepted", 2, 0),
    ),
    (
        "accounts",
        '{"totalSize": "many", "done": false, "records": [{"Id": "a", "Id": "b"}]}',
        ("accepted", 1, 0),
    ),
    (
        "campaign_members",
        build_extract_body({"Id": "a", "LeadId": "l", "ContactId": "c"}, {"Id": "b"}),
        ("member_rule", 2, 2),
    ),
    (
        "campaign_members",
        build_extract_body({"Id": "a", "LeadId": "l", "ContactId": ""}),
        ("accepted", 1, 0),
    ),
]


def test_inspect_files_reports_validation_results(spark):
    files_df = create_files_df(
        spark,
        [
            (file_id, name, NOON, body)
            for file_id, (name, body, _) in enumerate(VALIDATION_CASES)
        ],
    )
    actual = rows_of(
        inspect_files(files_df), "file_id", "status", "record_count", "bad_records"
    )
    assert actual == [
        (file_id, *expected)
        for file_id, (_, _, expected) in enumerate(VALIDATION_CASES)
    ]


def test_values_are_cast_to_column_types(spark):
    body = """{"records": [
        {"Id": "a", "Name": "NULL", "Type": " ", "Amount": 1234567890123.455, "Probability": "-07", "IsWon": "true",
         "CloseDate": "2024-02-29", "Tier__c": "gold"},
        {"Id": "b", "Name": "null", "Type": "", "Amount": "-0.005", "Probability": null, "iswon": true},
        {"Id": "c", "Name": 12, "Type": false, "Amount": 0.0049999999999999999999}]}"""
    parsed_df = parse_accepted_records(
        create_files_df(spark, [(1, "opportunities", NOON, body)]),
        OPPORTUNITIES,
        keep_source=True,
    )
    parsed_df = parsed_df.withColumn("tier", extract_source_field("Tier__c"))
    assert rows_of(
        parsed_df,
        "id",
        "name",
        "type",
        "amount",
        "probability",
        "is_won",
        "close_date",
        "tier",
    ) == [
        (
            "a",
            "NULL",
            " ",
            Decimal("1234567890123.46"),
            -7,
            True,
            date(2024, 2, 29),
            "gold",
        ),
        ("b", None, None, Decimal("-0.01"), None, None, None, None),
        ("c", "12", "false", Decimal("0.00"), None, None, None, None),
    ]


def test_numeric_literals_preserve_source_text(spark):
    body = r"""{"records": [{"Id": 1.10, "Name": 12345678.90, "Type": "\\"},
                            {"Id": 1.1, "Name": "\" 5", "Type": -0}]}"""
    files_df = create_files_df(spark, [(1, "opportunities", NOON, body)])
    expected = [("1.1", '" 5', "-0"), ("1.10", "12345678.90", "\\")]
    assert (
        rows_of(parse_accepted_records(files_df, OPPORTUNITIES), "id", "name", "type")
        == expected
    )
    assert rows_of(parse_source_records(files_df), "record_id") == [("1.1",), ("1.10",)]


def test_source_records_preserve_full_payload(spark):
    record = '{"Id": "", "A": "null", "B": null, "C": 0.12345678901234567890123, "D": {"e": [1e999]}, "A": "again"}'
    (row,) = parse_source_records(
        create_files_df(spark, [(1, "anything", NOON, f'{{"records": [{record}]}}')])
    ).collect()
    assert (row.record_id, row.field_count) == (None, 5)
    assert json.loads(row.record_json, parse_float=Decimal) == json.loads(
        record, parse_float=Decimal
    )


def test_file_is_parsed_once_regardless_of_downstream_filters(
    spark, awkward_tables, capsys
):
    filtered_df = parse_accepted_records(
        read_deliveries(spark, awkward_tables), OPPORTUNITIES
    ).filter("amount > 0 AND id IS NOT NULL")
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        filtered_df.explain()
    plan = capsys.readouterr().out
    # The second from_json call extracts the source JSON, only for files with a value that looks like an object or array.
    # The third parses just the record containing that value.
    assert plan.count("from_json(") == 3
    assert (
        len(
            re.findall(
                r"if \(exists\(flatten\(texts.*?\) transform\(.*?from_json\(", plan
            )
        )
        == 1
    )


def test_validating_bracketed_strings_does_not_reparse_file_per_record(spark):
    body = build_extract_body(
        *({"Id": str(record_id), "Name": "[draft]"} for record_id in range(20_000))
    )
    start = time.monotonic()
    parsed_df = parse_accepted_records(
        create_files_df(spark, [(1, "opportunities", NOON, body)]).repartition(2),
        OPPORTUNITIES,
    )
    assert parsed_df.count() == 20_000
    assert time.monotonic() - start < 60
