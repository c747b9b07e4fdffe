from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dealhouse.operators import merging, skew
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.sources import scratch, tables
from dealhouse.sources.tables import Table, TableNotFound
from dealhouse.sources.warehouse import MARTS, MaterializedView, Warehouse
from tests.support import get_operator_input_columns, rows_of, get_parquet_scans


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table(MARTS, "things")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, n int")


def test_reading_unpublished_table_raises_table_not_found(table):
    assert not table.exists()
    with pytest.raises(TableNotFound):
        table.read()


def test_create_on_existing_table_preserves_rows(table, frame):
    table.create("key string, n int")
    assert table.read().dtypes == [("key", "string"), ("n", "int")]
    table.append(frame(("a", 1)))
    table.create("other string")
    assert rows_of(table.read()) == [("a", 1)]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, table, frame, write):
    table.replace(frame(("a", 1)))
    failing_df = spark.range(100).selectExpr(
        "string(id) AS key", "IF(id < 99, 0, raise_error('lost')) AS n"
    )
    with pytest.raises(PySparkException, match="lost"):
        getattr(table, write)(failing_df)
    assert rows_of(table.read()) == [("a", 1)]


def test_reads_are_snapshot_isolated_and_old_folders_are_listed_as_unused(table, frame):
    v1_df = table.replace(frame(("a", 1)))
    table.replace(v1_df.selectExpr("key", "n + 1 AS n"))
    assert (rows_of(v1_df), rows_of(table.read(1)), rows_of(table.read())) == (
        [("a", 1)],
        [("a", 1)],
        [("a", 2)],
    )
    assert table.unused_folders() == table.version(1).folders


def test_concurrent_write_conflict_fails_second_commit(
    spark, table, frame, monkeypatch
):
    table.replace(frame(("a", 1)))
    original_write = tables.write_parquet

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        Table(spark, table.path).append(frame(("rival", 2)))
        original_write(*args)

    monkeypatch.setattr(tables, "write_parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(frame(("slow", 3)))
    assert rows_of(table.read()) == [("a", 1), ("rival", 2)]


def test_partition_overwrite_preserves_files_in_other_partitions(table, frame):
    table.replace(
        frame(("a=b/c", 1), ("m", 2), ("z", 3), (None, 4)), partition_by="key"
    )
    original_folders = set(table.version().folders)
    table.append(frame(("z", 30)), replacing="key > 'a=b/c'")
    assert rows_of(table.read()) == [(None, 4), ("a=b/c", 1), ("z", 30)]
    assert len(original_folders & set(table.version().folders)) == 2


@pytest.mark.parametrize("partition_by", ["n", "concat('a b/%#', n)"])
def test_upsert_rewrites_only_partitions_with_matching_keys(table, frame, partition_by):
    table.replace(frame(("a", 1), ("neighbour", 1), ("b", 2), (None, 3)), partition_by)
    table.upsert(frame(("a", 4), (None, 4)), "key")
    table.upsert(frame(("a", None), ("c", 2)), "key", bookmarks={"batch": 2})
    table.upsert(frame(), "key")
    assert rows_of(table.read()) == [
        (None, 4),
        ("a", None),
        ("b", 2),
        ("c", 2),
        ("neighbour", 1),
    ]
    assert set(table.version(1).folders) & set(table.version().folders) == {
        table.version(1).folders[1]
    }
    assert set(table.version(1).folders) - set(table.unused_folders()) == {
        table.version(1).folders[1]
    }
    assert table.version().bookmarks == {"batch": 2}


def test_read_after_upsert_uses_single_column_pruned_scan(
    spark, table, tmp_path, as_if_large
):
    df = spark.range(100).selectExpr("id", "id AS amount", "'wide' AS source")
    df.write.parquet(f"{tmp_path}/existing")
    table.create(df.schema, f"{tmp_path}/existing", "amount DIV 50")
    table.upsert(spark.range(99, 102).selectExpr("id", "0 AS amount"), "id")
    projected_df = table.read().select("id", "amount")
    assert [scan.columns for scan in get_parquet_scans(projected_df)] == [
        ["id", "amount"]
    ]
    assert rows_of(projected_df.filter("id > 97")) == [
        (98, 98),
        (99, 0),
        (100, 0),
        (101, 0),
    ]


def test_zero_copy_clone_tracks_source_until_first_write(
    spark, warehouse, table, frame, tmp_path
):
    table.replace(frame(("a", 1)))
    dev_warehouse = Warehouse(spark, str(tmp_path / "development"), view_prefix="dev_")
    clone = dev_warehouse.table(MARTS, "things")
    assert dev_warehouse.clone(warehouse, MARTS, "things") == "created"
    assert not list(Path(dev_warehouse.root).rglob("*.parquet"))

    table.append(frame(("b", 2)))
    clone.append(frame(("own", 3)))
    assert dev_warehouse.clone(warehouse, MARTS, "things") == "kept"
    assert rows_of(spark.table("dev_things"), "key") == [("a",), ("b",), ("own",)]
    assert (
        dev_warehouse.clone(warehouse, MARTS, "things", full_refresh=True) == "replaced"
    )
    assert (
        rows_of(spark.table("dev_things"))
        == rows_of(table.read())
        == [("a", 1), ("b", 2)]
    )


def test_clone_rejects_circular_reference(spark, warehouse, table, frame, tmp_path):
    table.replace(frame(("a", 1)))
    dev_warehouse = Warehouse(spark, str(tmp_path / "development"))
    dev_warehouse.clone(warehouse, MARTS, "things")
    with pytest.raises(ValueError, match="view of itself"):
        warehouse.clone(dev_warehouse, MARTS, "things", full_refresh=True)


def test_materialized_view_is_stale_until_refreshed(table, frame):
    source_rows = [("a", 1)]
    view = MaterializedView(table, lambda: frame(*source_rows))
    assert view.read().count() == 1
    source_rows.append(("b", 2))
    assert (view.read().count(), view.refresh().count(), view.read().count()) == (
        1,
        2,
        2,
    )


def test_temporary_folder_is_under_shared_folder_and_cleaned_up(spark):
    shared_dir = scratch.shared_folder(spark)
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(f"{shared_dir}/test-")
    assert not Path(temp_dir.removeprefix("file:")).exists()
    assert Path(shared_dir.removeprefix("file:")).exists()


def test_shared_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.dealhouse.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.shared_folder(spark)


def test_changes_since_excludes_unchanged_partitions(spark, warehouse):
    table = warehouse.table("raw", "months")
    table.replace(
        spark.sql("VALUES ('a', 1), ('b', 1), ('c', 2) AS rows(id, month)"),
        partition_by="month + 0",
    )
    table.upsert(spark.sql("VALUES ('a', 3), ('d', 3) AS rows(id, month)"), "id")
    assert list(map(rows_of, table.changes_since(1))) == [
        [("a", 1), ("b", 1)],
        [("a", 3), ("b", 1), ("d", 3)],
    ]
    assert list(map(rows_of, table.changes_since(2))) == [[], []]


@pytest.mark.parametrize(("place_bytes", "row_shuffles"), [(2**20, 0), (0, 1)])
def test_upsert_shuffles_target_rows_only_when_updates_exceed_threshold(
    spark, table, as_if_large, shuffles, monkeypatch, place_bytes, row_shuffles
):
    monkeypatch.setattr(merging, "MAX_PLACE_BYTES", place_bytes, raising=False)
    target_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "nullif(id % 4, 0) AS time", "'old' AS note"
    )
    batch_df = spark.range(0, 42_000, 7).selectExpr(
        "nullif(id % 21000, 0) AS key", "1 + id DIV 21000 AS time", "'new' AS note"
    )
    table.replace(target_df, "key % 3")
    shuffles.clear()
    table.upsert(batch_df, "key", "time")
    assert rows_of(table.read()) == rows_of(
        merging.upsert(target_df, batch_df, "key", "time")
    )
    assert sum("note" in columns for columns in shuffles["things"]) == row_shuffles


def test_upsert_of_stale_batch_rewrites_no_partitions(table, frame):
    table.replace(frame(("a", 2), ("b", 2)), "n + 0")
    table.upsert(frame(("a", 1)), "key", "n")
    assert table.version().folders == table.version(1).folders


def test_key_matching_scales_partition_count_with_table_size(spark, table, monkeypatch):
    target_df = table.replace(
        spark.range(2_000).selectExpr(
            "nullif(id, 0) AS key", "1 AS time", "'old' AS note"
        )
    )
    batch_df = spark.createDataFrame(
        [(None, 2), (1, 0), (2, 0), (2, 1), (-1, 2)], "key bigint, time int"
    )
    monkeypatch.setattr(
        skew,
        "FILE_BYTES_PER_SORT",
        skew.estimate_size_bytes(target_df) // 20,
        raising=False,
    )
    matched_df = merging.find_matched_rows(target_df, batch_df, "key", "time")
    assert (
        sum(
            "note" in columns
            for columns in get_operator_input_columns("Exchange", matched_df)
        )
        == 1
    )
    assert matched_df.rdd.getNumPartitions() == 20
    assert rows_of(matched_df, "key", "_is_replaced") == [
        (None, True),
        (1, False),
        (2, True),
    ]


def test_large_upsert_uses_session_config_without_modifying_session(
    spark, table, as_if_large, pacific_time, write_sorts
):
    df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "timestamp_seconds(id % 50 * 86400) AS time"
    )
    table.replace(df.filter("id = 0"), "to_date(time)")
    write_sorts.clear()
    original_conf = spark.conf.getAll
    table.upsert(df, "id")
    assert write_sorts == {"partition_value": {False}}
    assert rows_of(table.read()) == rows_of(df)
    partition_dates = sorted(
        folder.rpartition("=")[2] for folder in table.version().folders
    )
    assert (partition_dates[0], len(partition_dates)) == ("1969-12-31", 50)
    assert spark.conf.getAll == original_conf
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )
