"""Streaming sinks that write to warehouse tables.

Spark replays a micro-batch if the query stopped before committing it. Every sink here is idempotent, which gives
effectively exactly-once semantics.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealhouse.functions.columns import ColumnNames, as_column_names
from dealhouse.sources.scratch import materialized
from dealhouse.sources.tables import Table, hash_bucket_expr


def start_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    The query runs at ``trigger_interval`` (e.g. ``"5 minutes"``), or processes all available data and stops if no
    interval is given. The checkpoint is stored in the target table's directory so that the two always stay together.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{table.path}/checkpoint")


def upsert_aggregates(
    aggregates: DataFrame,
    table: Table,
    keys: ColumnNames,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each micro-batch rewrites the partitions with updated groups."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize first: an upsert reads its input more than once, which would recompute the stateful aggregation.
        with materialized(batch_df, "totals") as updates:
            table.upsert(updates, keys)

    table.create(
        aggregates.schema, partition_by=hash_bucket_expr(as_column_names(keys)[0])
    )
    return start_stream(aggregates, table, upsert_batch, trigger_interval)
