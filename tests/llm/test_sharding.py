"""Tests for document sharding. Texts outside the sample tables are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from dealhouse.llm.queries import SHARD_BYTES, document_shards, read_documents
from dealhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
)
from tests.support import rows_of, sample_data_dir


def split_oversized_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) < 2 or sum(size for _, _, size in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, _, _ in rows}
    left_shards, right_shards = (
        split_oversized_shards(
            [row for row in rows if row[1].startswith(prefix + bit)],
            max_bytes,
            prefix + bit,
        )
        for bit in "01"
    )
    return left_shards | right_shards


def test_buckets_split_if_and_only_if_oversized(spark):
    corpus = read_documents(spark, sample_data_dir("sf0.01"))
    rows = rows_of(
        corpus,
        "doc_id",
        "lpad(bin(xxhash64(doc_id, text)), 64, '0')",
        "octet_length(text)",
    )
    sharded_df = assign_shards(corpus, 30_000)
    assert dict(rows_of(sharded_df, "doc_id", "shard")) == split_oversized_shards(
        rows, 30_000
    )
    assert sharded_df.filter("depth != length(shard) - 1").isEmpty()
    assert document_shards(spark, sample_data_dir("sf0.01")).count() == len(rows)


def test_reported_shards_match_written_documents(spark):
    corpus = read_documents(spark, sample_data_dir("sf0.1"))
    report_df = document_shards(spark, sample_data_dir("sf0.1"))
    assert rows_of(report_df) == rows_of(
        assign_shards(corpus, SHARD_BYTES), *report_df.columns
    )
    files = [path for path in report_df.inputFiles() if "/shard=" in path]
    assert len(files) == report_df.select("shard").distinct().count() > 1
    written_df = spark.read.option("basePath", files[0].split("/shard=")[0]).parquet(
        *files
    )
    assert rows_of(written_df, "doc_id", "shard") == rows_of(
        report_df, "doc_id", "shard"
    )
    assert rows_of(written_df, "doc_id", "md5(text)") == rows_of(
        corpus, "doc_id", "md5(text)"
    )


def test_corpus_growth_only_splits_shards_and_files_round_trip(
    spark, tmp_path, as_if_large
):
    corpus = spark.range(600).selectExpr("id AS doc_id", "'one text for all' AS text")
    before_df = assign_shards(corpus.filter("doc_id < 400"), 1200)
    after_df = assign_shards(corpus, 1200)
    new_shards = dict(rows_of(after_df, "doc_id", "shard"))
    assert all(
        new_shards[doc_id].startswith(shard)
        for doc_id, shard in rows_of(before_df, "doc_id", "shard")
    )

    write_shards(after_df, f"{tmp_path}/shards")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/shards").select(*after_df.columns)
    ) == rows_of(after_df)
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(
        set(new_shards.values())
    )


def test_duplicate_rows_use_overflow_shards(spark):
    corpus = spark.range(300).selectExpr(
        "IF(id < 100, NULL, id) AS doc_id", "'0123456789' AS text"
    )
    row_counts = Counter(row.shard for row in assign_shards(corpus, 75).collect())
    assert (row_counts.total(), max(row_counts.values())) == (300, 7)
    assert sum("-" in shard for shard in row_counts) == 14


def test_handles_edge_case_rows(spark):
    sharded_df = assign_shards(create_edge_case_documents(spark), 500)
    totals = sharded_df.groupBy("shard").agg(F.count("*"), F.sum("n_bytes")).collect()
    assert sum(row_count for _, row_count, _ in totals) == len(EDGE_CASE_ROWS)
    assert [(row_count, size) for _, row_count, size in totals if size > 500] == [
        (1, len(LONG_TEXT.encode()))
    ]
    assert (
        sharded_df.columns.count("shard") == 1 and sharded_df.first()["path"] == "extra"
    )
    assert assign_shards(documents(spark, []), 500).collect() == []
