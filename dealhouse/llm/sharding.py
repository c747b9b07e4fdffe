"""Assign documents to size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents that share a hash prefix, and splits on the next bit only if it exceeds the size limit.
A document's shard therefore depends only on its hash, and growing the corpus changes only the shards that overflow. A
bucket id is a 1 bit followed by the prefix bits: the root is bucket 1, and ``n`` splits into ``2n`` and ``2n + 1``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnLike, as_column, alias_expressions
from dealhouse.llm.documents import pack_row, unpack_with_results
from dealhouse.llm.workspace import workspace
from dealhouse.operators.ordering import with_sequence_columns
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.scratch import materialize

_HASH_BITS = 62
# A document's bucket id at maximum depth. Hashing doc_id spreads duplicate texts across buckets.
_HASH_PATH_SQL = f"{2**_HASH_BITS} + shiftrightunsigned(xxhash64(CAST(doc_id AS bigint), coalesce(text, '')), {64 - _HASH_BITS})"

# The first directory page is this many bits deeper than the average bucket; each later page adds _PAGE_BITS.
_SPARE_BITS = 2
_PAGE_BITS = 6


class DirectoryPage(NamedTuple):
    """One page of the hash directory, mapping each ``slot`` (a prefix of ``depth`` bits) to its ``bucket``.

    Oversized slots are deferred to the next page, so a single deep bucket does not double the directory size.
    """

    depth: int
    slots: DataFrame


def assign_shards(
    documents: DataFrame, max_bytes: int, size: ColumnLike = "octet_length(text)"
) -> DataFrame:
    """Add ``shard``, the bucket's ``depth`` in bits, and ``n_bytes`` (the row's ``size``, or 0 if null).

    Shards are named ``h<bits>`` and hold at most ``max_bytes``, unless a single row exceeds that limit. Duplicate rows
    share a hash; if they do not fit in one shard, they overflow into ``h<bits>-1`` and so on. Sizes are pre-aggregated
    by prefix before any shuffle, and texts are not shuffled as long as the directory can be broadcast.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(as_column(size).cast("bigint"), F.lit(0))
    rows = documents.select(
        pack_row(), *alias_expressions(path=_HASH_PATH_SQL, n_bytes=n_bytes)
    )
    pages = build_directory(rows.select("path", "n_bytes"), max_bytes)

    for index, page in enumerate(pages):
        slots = page.slots.select(
            "slot", F.struct("bucket", "rows_per_shard").alias(f"page_{index}")
        )
        rows = join_skew_aware(
            rows.withColumn("slot", F.shiftright("path", _HASH_BITS - page.depth)),
            slots,
            "slot",
            "path",
        )
    directory_entry = F.coalesce(*(f"page_{index}" for index in range(len(pages))))
    assigned = rows.select("row", "n_bytes", directory_entry.alias("found")).selectExpr(
        "row", "n_bytes", "found.*", "0L AS part"
    )
    if any(
        not page.slots.filter("rows_per_shard IS NOT NULL").isEmpty() for page in pages
    ):
        assigned = _assign_overflow_parts(assigned)

    shard_sql = (
        "concat('h', substring(bin(bucket), 2), IF(part > 0, concat('-', part), ''))"
    )
    result = assigned.select(
        "row",
        *alias_expressions(shard=shard_sql, depth="length(bin(bucket)) - 1"),
        "n_bytes",
    )
    return unpack_with_results(result, "shard", "depth", "n_bytes")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` to a new ``output_dir``, one Parquet file per ``shard=<name>`` partition."""
    assigned.repartition("shard").write.partitionBy("shard").parquet(output_dir)


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryPage]:
    """Split buckets until all fit, given each row's ``path`` and ``n_bytes``. One page is almost always enough."""
    with workspace(sizes.sparkSession, "sharding") as scratch:
        pending = scratch.store(sizes)
        total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
        pages, min_depth, depth = (
            [],
            0,
            (total_bytes // max_bytes).bit_length() + _SPARE_BITS,
        )
        while not pages or not pending.isEmpty():
            slotted_rows = pending.withColumn(
                "slot", F.shiftright("path", _HASH_BITS - depth)
            )
            pages.append(
                DirectoryPage(
                    depth,
                    materialize(
                        _find_leaf_slots(slotted_rows, min_depth, depth, max_bytes),
                        "directory",
                    ),
                )
            )
            pending = scratch.store(
                join_skew_aware(
                    slotted_rows, pages[-1].slots, "slot", "path", "left_anti"
                )
            )
            min_depth, depth = depth + 1, min(depth + _PAGE_BITS, _HASH_BITS)
    return pages


def _find_leaf_slots(
    slotted_rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the slots of the leaf buckets in the depth range: buckets that need no split although their parent did."""
    slot_stats = slotted_rows.groupBy("slot").agg(
        *alias_expressions(
            total="sum(n_bytes)",
            largest="max(n_bytes)",
            low="min(path)",
            high="max(path)",
        )
    )
    slot_levels = slot_stats.select(
        "*",
        *alias_expressions(free_bits=f"explode(sequence(0, {max_depth - min_depth}))"),
    )
    bucket_stats = slot_levels.groupBy(
        *alias_expressions(bucket="shiftright(slot, free_bits)"), "free_bits"
    ).agg(
        *alias_expressions(
            total="sum(total)", largest="max(largest)", low="min(low)", high="max(high)"
        )
    )
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = (F.sum("total").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    leaf_buckets = bucket_stats.withColumn("parent_splits", parent_splits).filter(
        f"(total <= {max_bytes} OR low = high) AND (parent_splits OR bucket = 1)"
    )
    overflow_condition = f"total > greatest({max_bytes}, largest)"
    return leaf_buckets.select(
        *alias_expressions(
            slot="explode(sequence(shiftleft(bucket, free_bits), shiftleft(bucket + 1, free_bits) - 1))"
        ),
        "bucket",
        *alias_expressions(
            rows_per_shard=f"IF({overflow_condition}, greatest({max_bytes} DIV largest, 1), NULL)"
        ),
    )


def _assign_overflow_parts(assigned: DataFrame) -> DataFrame:
    """Assign a ``part`` by row number within each oversized bucket that cannot be split by hash."""
    overflow_rows = assigned.filter("rows_per_shard IS NOT NULL").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered = with_sequence_columns(
        materialize(overflow_rows, "overflow"), "bucket", "serial"
    )
    overflow_parts = numbered.withColumn(
        "part", F.expr("(position - 1) DIV rows_per_shard")
    ).select(*assigned.columns)
    return assigned.filter("rows_per_shard IS NULL").unionByName(overflow_parts)
