from datetime import date, datetime

import pytest

from dealhouse.incremental import deal_facts
from dealhouse.incremental.strategies import (
    Append,
    DeleteInsert,
    InsertOverwrite,
    Merge,
    OverwritePartitions,
    append_new_rows,
    apply_batch,
    merge_microbatches,
)
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.merging import KeyViolationError, upsert
from dealhouse.operators.schemas import SchemaChangeError
from dealhouse.sources.tables import Table
from dealhouse.sources.warehouse import MARTS
from tests.support import build_extract_body, create_files_df, rows_of, write_data_dir

EXISTING_ROWS = [(None, 0, "old"), ("a", 1, "old"), ("b", 2, "old")]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "key string, n int, note string"
    )


@pytest.fixture
def table(warehouse, frame) -> Table:
    table = warehouse.table(MARTS, "things")
    apply_batch(table, frame(*EXISTING_ROWS), Append(), partition_by="n")
    return table


@pytest.mark.parametrize(
    ("strategy", "surviving"),
    [
        ((), EXISTING_ROWS),
        ("key", EXISTING_ROWS[:1]),
        (DeleteInsert("key", condition="n > 1"), EXISTING_ROWS[:2]),
        (Merge(()), EXISTING_ROWS),
        (InsertOverwrite(), []),
        (InsertOverwrite("key > 'a'"), EXISTING_ROWS[:2]),
        (OverwritePartitions("n >= 1"), EXISTING_ROWS[:1]),
    ],
    ids=repr,
)
def test_strategies_that_insert_all_batch_rows(table, frame, strategy, surviving):
    batch = [(None, 7, "new"), ("a", 7, "new"), ("a", 7, "new"), ("b", 8, "new")]
    assert rows_of(apply_batch(table, frame(*batch), strategy)) == rows_of(
        frame(*surviving, *batch)
    )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (Merge("key"), [("a", 0, None), ("b", 9, "new")]),
        (Merge("key", update=["note"]), [("a", 1, None), ("b", 2, "new")]),
        (Merge("key", exclude=["note"]), [("a", 0, "old"), ("b", 9, "old")]),
        (
            Merge("key", condition="batch.n > target.n"),
            [("a", 0, None), ("a", 1, "old"), ("b", 9, "new")],
        ),
    ],
    ids=repr,
)
def test_merge(table, frame, strategy, expected):
    merged_df = apply_batch(
        table, frame(("a", 0, None), ("b", 9, "new"), ("c", 3, "new")), strategy
    )
    assert rows_of(merged_df) == [EXISTING_ROWS[0], *expected, ("c", 3, "new")]


@pytest.mark.parametrize(
    ("strategy", "untouched"),
    [(Merge("key"), 1), (DeleteInsert("key"), 1), (DeleteInsert("key", "n > 1"), 2)],
    ids=repr,
)
def test_keyed_strategies_do_not_rewrite_unaffected_partitions(
    table, frame, strategy, untouched
):
    apply_batch(
        table, frame((None, 7, "new"), ("a", 7, "new"), ("b", 7, "new")), strategy
    )
    assert set(table.version(1).folders) & set(table.version().folders) == set(
        table.version(1).folders[:untouched]
    )


def test_merge_rejects_conflicting_options_and_ambiguous_matches(table, frame):
    with pytest.raises(ValueError, match="not both"):
        apply_batch(table, frame(), Merge("key", update=["n"], exclude=["note"]))
    with pytest.raises(KeyViolationError, match="'key': 'a'"):
        apply_batch(table, frame(("a", 5, "x"), ("a", 6, "y")), Merge("key"))
    assert rows_of(table.read()) == EXISTING_ROWS
    unambiguous_merge = Merge("key", condition="batch.n = target.n")
    assert (
        apply_batch(
            table, frame(("a", 1, "x"), ("a", 6, "y")), unambiguous_merge
        ).count()
        == 4
    )


def test_merge_preserves_columns_missing_from_batch(table, frame):
    merged_df = apply_batch(
        table, frame(("a", 5, "x"), ("c", 6, "y")).drop("note"), Merge("key")
    )
    assert rows_of(merged_df.filter("n >= 5")) == [("a", 5, "old"), ("c", 6, None)]


def test_upsert_without_ordering_rejects_duplicate_keys(frame):
    updated_row = ("a", None, "new")
    assert rows_of(upsert(frame(*EXISTING_ROWS), frame(updated_row), "key")) == [
        EXISTING_ROWS[0],
        updated_row,
        EXISTING_ROWS[2],
    ]
    with pytest.raises(KeyViolationError):
        upsert(frame(*EXISTING_ROWS), frame(("a", 1, "x"), ("a", 2, "y")), "key")


@pytest.mark.parametrize(
    ("policy", "columns", "old_row", "new_row"),
    [
        ("ignore", "n:int,note:string", ("a", 1, "old"), ("c", 3, None)),
        (
            "append_new_columns",
            "n:int,note:string,tier:string",
            ("a", 1, "old", None),
            ("c", 3, None, "gold"),
        ),
        ("sync_all_columns", "n:bigint,tier:string", ("a", 1, None), ("c", 3, "gold")),
    ],
)
def test_schema_change_policies(spark, table, policy, columns, old_row, new_row):
    batch_df = create_small_dataframe(
        spark, [("gold", 3, "c")], "tier string, n bigint, key string"
    )
    result_df = apply_batch(table, batch_df, Append(), on_schema_change=policy)
    assert result_df.schema.simpleString() == f"struct<key:string,{columns}>"
    assert rows_of(result_df.filter("key IN ('a', 'c')")) == [old_row, new_row]


def test_fail_policy_reports_schema_diff_and_leaves_table_unchanged(
    spark, table, frame
):
    with pytest.raises(
        SchemaChangeError, match="added: tier; removed: note; retyped: n"
    ):
        apply_batch(
            table,
            create_small_dataframe(spark, [], "tier string, n bigint, key string"),
            Append(),
            "fail",
        )
    assert (
        rows_of(
            apply_batch(table, frame().select("note", "key", "n"), Append(), "fail")
        )
        == EXISTING_ROWS
    )


def test_appending_by_high_water_mark(spark, warehouse):
    table = warehouse.table(MARTS, "log")
    source_df = create_small_dataframe(
        spark,
        [(day, datetime(2025, 1, day)) for day in (1, 2, 3)],
        "n int, at timestamp_ntz",
    )
    row_counts = [
        append_new_rows(table, source_df.filter(f"n <= {max_day}"), "at").count()
        for max_day in (0, 2, 3, 3)
    ]
    assert row_counts == [0, 2, 3, 3]
    assert set(table.version(2).folders) < set(table.version().folders)
    assert (
        append_new_rows(
            table, source_df.filter("n = 1"), "at", full_refresh=True
        ).count()
        == 1
    )


def test_microbatches_resume_after_failure_and_rerun_idempotently(
    spark, warehouse, monkeypatch
):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    changes = [
        ("a", january, 1),
        ("a", march, 2),
        ("a", march, 3),
        ("b", january, 9),
        ("b", february, 4),
    ]
    changes = create_small_dataframe(
        spark, [*changes, ("c", None, 5)], "key string, month date, n int"
    )
    table = warehouse.table(MARTS, "sliced")
    table.create(changes.schema)
    original_upsert = table.upsert

    def fail_in_february(batch, keys, order, bookmarks):
        if bookmarks["merged_slice"] == february.isoformat():
            raise OSError("disk full")
        original_upsert(batch, keys, order, bookmarks)

    monkeypatch.setattr(table, "upsert", fail_in_february)
    with pytest.raises(OSError, match="disk full"):
        merge_microbatches(table, changes, "key", "month", "n")
    assert table.version().bookmarks == {"merged_slice": january.isoformat()}
    monkeypatch.undo()

    expected = [("a", march, 3), ("b", february, 4)]
    assert (
        rows_of(merge_microbatches(table, changes, "key", "month", "n", first=february))
        == expected
    )
    assert (
        rows_of(merge_microbatches(table, changes, "key", "month", "n", last=january))
        == expected
    )
    with pytest.raises(ValueError, match="needs a key"):
        merge_microbatches(table, changes, (), "month", "n")


def test_only_affected_deals_are_recomputed(spark, warehouse, tmp_path, monkeypatch):
    deals = [
        {"id": "by account", "account_id": "arrives later"},
        {"id": "by owner", "owner_id": "rep"},
        {"id": "by itself"},
        {"id": "untouched", "account_id": "steady"},
    ]
    tables = {
        "opportunities": deals,
        "accounts": [{"id": "steady", "name": "Steady"}],
        "users": [{"id": "rep"}],
    }
    warehouse.create_raw_layer(
        write_data_dir(tmp_path / "data", tables), deal_facts.SOURCES
    )
    deal_facts.update_deal_facts(warehouse)

    old_timestamp = datetime(2020, 1, 1)
    files_df = create_files_df(
        spark,
        [
            (
                1,
                "accounts",
                old_timestamp,
                build_extract_body({"Id": "arrives later", "Name": "Newcomer"}),
            ),
            (
                2,
                "users",
                old_timestamp,
                build_extract_body({"Id": "rep", "Department": "Sales"}),
            ),
            (
                3,
                "opportunities",
                old_timestamp,
                build_extract_body({"Id": "by itself", "StageName": "Prospecting"}),
            ),
        ],
    )
    recomputed_ids = []
    original_enhance = deal_facts.enhance_opportunities

    def enhance_spy(deals, *args):
        recomputed_ids.append(rows_of(deals, "opportunity_id"))
        return original_enhance(deals, *args)

    monkeypatch.setattr(deal_facts, "enhance_opportunities", enhance_spy)
    for _ in range(2):
        facts_df = deal_facts.load_and_update(warehouse, files_df)
        assert rows_of(
            facts_df,
            "opportunity_id",
            "coalesce(account_name, owner_department, stage_name)",
        ) == [
            ("by account", "Newcomer"),
            ("by itself", "Prospecting"),
            ("by owner", "Sales"),
            ("untouched", "Steady"),
        ]
    assert recomputed_ids == [[("by account",), ("by itself",), ("by owner",)], []]
