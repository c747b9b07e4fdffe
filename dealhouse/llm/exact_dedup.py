"""Incremental exact deduplication of a corpus against immutable snapshots of previous batches.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Each batch is
first deduplicated internally by SHA-256. Its distinct digests are then checked against the binary fuse filters of each
previous snapshot (about one byte per text), and only the hits are joined to that snapshot's buckets and compared byte
by byte. Texts are shuffled only once, after map-side aggregation, so even very large duplicate groups are cheap.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions, sql_literal_list
from dealhouse.llm.batches import as_text_buffer
from dealhouse.llm.documents import RANK, TEXT_HASH, select_documents
from dealhouse.llm.fuse_filter import FuseFilter, build_filter
from dealhouse.llm.workspace import workspace
from dealhouse.operators.frames import union_all
from dealhouse.operators.skew import join_skew_aware, get_shuffle_partitions
from dealhouse.sources.files import FileSystem
from dealhouse.sources.parquet import write_parquet
from dealhouse.sources.scratch import materialize

KEYS_PER_FILTER = 2**20

# The pattern skips single spaces, which avoids nearly all replacements.
_NORMALIZED = r"regexp_replace(coalesce(text, ''), '[ \\t-\\r]{2,}|[\\t-\\r]', ' ')"
_MANIFEST = "snapshot.json"
_TEXTS = "digest binary, text string, keep_id bigint, copies bigint"
_FILTERS = "shard int, seed bigint, segment_length bigint, fingerprints binary"
_KEEPERS = "digest binary, keep_id bigint, copies bigint, is_new boolean"


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts of one batch, bucketed by digest, with one fuse filter per shard of the digests."""

    spark: SparkSession
    folder: str
    buckets: int
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Open a completed snapshot that :func:`ingest` wrote to ``folder``."""
        return cls(
            spark,
            folder,
            **json.loads(FileSystem(spark, folder).read_text(f"{folder}/{_MANIFEST}")),
        )

    def texts(self) -> DataFrame:
        """Read each distinct ``text`` and its ``digest`` as a bucketed table, so joins on the digest don't shuffle it."""
        with _temporary_table_name(self.spark) as table_name:
            bucket_spec = f"CLUSTERED BY (digest) INTO {self.buckets} BUCKETS"
            location = sql_literal_list(
                [FileSystem(self.spark, self.folder).absolute(f"{self.folder}/texts")]
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_TEXTS}) USING parquet {bucket_spec} LOCATION {location}"
            )
            return self.spark.table(table_name)

    def filters(self) -> DataFrame:
        return self.spark.read.schema(_FILTERS).parquet(f"{self.folder}/filters")

    def keepers(self) -> DataFrame:
        """Read each ``digest`` with its retained ``keep_id``, row count in the batch (``copies``) and ``is_new`` flag."""
        return self.spark.read.schema(_KEEPERS).parquet(f"{self.folder}/keepers")


def ingest(
    batch: DataFrame, folder: str, previous_snapshots: Sequence[Snapshot] = ()
) -> Snapshot:
    """Write a snapshot of ``batch`` to a new ``folder``, flagging texts that exist in ``previous_snapshots``.

    An existing text retains its previous ``keep_id``; a new text gets its smallest ``doc_id``. The manifest is written
    last, so any snapshot that can be opened is complete. Different texts with the same digest are never merged: a
    collision suggests corrupt files and fails the job.
    """
    spark = batch.sparkSession
    buckets = get_shuffle_partitions(batch)
    _write_texts(batch, f"{folder}/texts", buckets)
    distinct_texts = spark.read.schema(_TEXTS).parquet(f"{folder}/texts")
    snapshot = Snapshot(
        spark,
        folder,
        buckets,
        max(buckets, math.ceil(distinct_texts.count() / KEYS_PER_FILTER)),
    )
    sharded_digests = distinct_texts.select(_shard(snapshot), "digest")
    write_parquet(
        sharded_digests.groupBy("shard").applyInArrow(_build_filter, _FILTERS),
        f"{folder}/filters",
    )

    keepers = distinct_texts.selectExpr("digest", "keep_id", "copies", "true AS is_new")
    if previous_snapshots:
        existing = union_all(
            _find_existing_texts(snapshot, previous) for previous in previous_snapshots
        )
        keepers = (
            keepers.unionByName(existing)
            .groupBy("digest")
            .agg(
                *alias_expressions(
                    keep_id="min_by(keep_id, is_new)",
                    copies="sum(copies)",
                    is_new="min(is_new)",
                )
            )
        )
    write_parquet(keepers, f"{folder}/keepers")
    FileSystem(spark, folder).create_text(
        folder, _MANIFEST, json.dumps({"buckets": buckets, "shards": snapshot.shards})
    )
    return snapshot


def decisions(documents: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return a keep/drop decision for each row of ``documents``, the batches that ``snapshots`` were built from.

    The columns are ``doc_id``, ``keep_id``, ``group_size`` (rows with the same text in these batches), ``kept``,
    ``text_sha256`` (of the normalised text) and ``text_hash``. If rows tie for the smallest id, only one is kept.
    """
    group_aggs = alias_expressions(
        keep_id="min(keep_id)", group_size="sum(copies)", is_new="max(is_new)"
    )
    groups = (
        union_all(snapshot.keepers() for snapshot in snapshots)
        .groupBy("digest")
        .agg(*group_aggs)
    )
    id_cols = alias_expressions(
        rank=RANK, text_hash=TEXT_HASH, serial="monotonically_increasing_id()"
    )
    with workspace(documents.sparkSession, "decisions") as ws:
        keyed_rows = ws.store(
            documents.select(
                "doc_id", *id_cols, *alias_expressions(digest=_digest(_NORMALIZED))
            )
        )
        first_rows = keyed_rows.groupBy("digest").agg(
            *alias_expressions(first="min(struct(rank, text_hash, serial)).serial")
        )
        joined = join_skew_aware(
            keyed_rows, groups.join(first_rows, "digest"), "digest", "serial"
        )
        result_cols = alias_expressions(
            kept="is_new AND serial = first", text_sha256="lower(hex(digest))"
        )
        return materialize(
            joined.select("doc_id", "keep_id", "group_size", *result_cols, "text_hash"),
            "decisions",
        )


def find_exact_duplicates(documents: DataFrame, batches: int = 2) -> DataFrame:
    """Ingest a whole table as ``batches`` id ranges and return its :func:`decisions`, keeping the smallest id per text."""
    quantiles = [F.lit(index / batches) for index in range(1, batches + 1)]
    bounds = (
        documents.select(F.percentile_approx("doc_id", F.array(*quantiles))).first()[0]
        or []
    )
    splits, remaining = [], documents
    for bound in sorted(set(bounds[:-1])):
        splits.append(remaining.filter(F.col("doc_id") <= bound))
        remaining = documents.filter(
            (F.col("doc_id") > bound) | F.col("doc_id").isNull()
        )

    with workspace(documents.sparkSession, "snapshots") as ws:
        snapshots = []
        for index, batch in enumerate([*splits, remaining]):
            snapshots.append(ingest(batch, f"{ws.folder}/{index}", snapshots))
        return decisions(documents, snapshots)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by normalised text, keeping the row with the smallest ``doc_id`` unchanged."""
    return select_documents(documents, find_exact_duplicates(documents).filter("kept"))


def _digest(text: str) -> str:
    return f"unhex(sha2({text}, 256))"


def _collision_guard_sql(texts_equal: str, value: str) -> str:
    return f"IF({texts_equal}, {value}, raise_error(concat('different texts have the digest ', hex(digest))))"


def _shard(snapshot: Snapshot) -> Column:
    return F.pmod(F.hash("digest"), F.lit(snapshot.shards)).alias("shard")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit. Spark only supports bucketing via its catalog."""
    table_name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_texts(batch: DataFrame, folder: str, buckets: int) -> None:
    normalized = batch.select(
        *alias_expressions(doc_id="CAST(doc_id AS bigint)", text=_NORMALIZED)
    )
    groups = normalized.groupBy(*alias_expressions(digest=_digest("text"))).agg(
        *alias_expressions(
            texts="collect_set(text)", keep_id="min(doc_id)", copies="count(*)"
        )
    )
    texts = groups.select(
        "digest",
        *alias_expressions(text=_collision_guard_sql("size(texts) = 1", "texts[0]")),
        "keep_id",
        "copies",
    )
    with _temporary_table_name(batch.sparkSession) as table_name:
        path = FileSystem(batch.sparkSession, folder).absolute(folder)
        texts.write.bucketBy(buckets, "digest").sortBy("digest").saveAsTable(
            table_name, "parquet", path=path
        )


def _find_existing_texts(incoming: Snapshot, previous: Snapshot) -> DataFrame:
    """Return ``keepers`` rows for the texts in ``incoming`` that were first seen in ``previous``."""
    # Salt the digests and replicate a small snapshot's filters so that a large batch is probed in parallel.
    num_salts = math.ceil(incoming.shards / previous.shards)
    digests = incoming.texts().select(
        _shard(previous),
        *alias_expressions(lane=f"pmod(xxhash64(digest), {num_salts})"),
        "digest",
    )
    filters = previous.filters().select(
        "*", *alias_expressions(lane=f"explode(sequence(0L, {num_salts - 1}L))")
    )
    cogrouped = digests.groupBy("shard", "lane").cogroup(
        filters.groupBy("shard", "lane")
    )
    candidates = incoming.texts().join(
        cogrouped.applyInArrow(_probe_filter, "digest binary"), "digest", "left_semi"
    )

    stored_texts = previous.texts().selectExpr(
        "digest", "text AS stored_text", "keep_id AS stored_id"
    )
    matches = candidates.join(stored_texts, "digest").select(
        "digest",
        *alias_expressions(
            keep_id=_collision_guard_sql("text = stored_text", "stored_id"),
            copies="0L",
            is_new="false",
        ),
    )
    return matches.join(previous.keepers().filter("NOT is_new"), "digest", "left_anti")


def _filter_keys(digests: pa.Table) -> np.ndarray:
    """Return the first 8 bytes of each 32-byte digest as a uint64 filter key."""
    return as_text_buffer(digests["digest"].combine_chunks()).data.view("<u8")[::4]


def _build_filter(digests: pa.Table) -> pa.Table:
    fields = build_filter(_filter_keys(digests))._asdict()
    return pa.table(
        {
            "shard": digests["shard"][:1],
            **{name: [value] for name, value in fields.items()},
        }
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(digests) or not len(filters):
        return pa.table({"digest": pa.array([], pa.binary())})
    (fields,) = filters.select(FuseFilter._fields).to_pylist()
    return digests.select(["digest"]).filter(
        FuseFilter(**fields).may_contain(_filter_keys(digests))
    )
