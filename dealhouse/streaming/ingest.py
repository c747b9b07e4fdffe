"""Streaming ingestion of extract files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dealhouse.loading.loader import LoadRules, load_files
from dealhouse.operators.skew import repartition_for_parallelism
from dealhouse.sources.extracts import filter_files_by_object
from dealhouse.sources.objects import CrmObject
from dealhouse.sources.readers import stream_extracts, with_empty_files
from dealhouse.sources.warehouse import Warehouse
from dealhouse.streaming.sinks import start_stream


def ingest(
    warehouse: Warehouse,
    source: str,
    crm_object: CrmObject,
    trigger_interval: str | None = None,
    rules: LoadRules = LoadRules(),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert one object's extracts into its raw table as they arrive at ``source``, quarantining rejected files.

    Micro-batches use the same loader as the nightly job, so batching, arrival order and replays do not affect results.
    Each micro-batch rewrites only the monthly partitions in which its ids were last loaded.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_files(
            warehouse,
            with_empty_files(repartition_for_parallelism(batch_df, "file_id"), source),
            [crm_object],
            rules,
        )

    warehouse.create_raw_layer(objects=[crm_object])
    files_df = filter_files_by_object(
        stream_extracts(warehouse.spark, source, files_per_batch), [crm_object]
    )
    return start_stream(
        files_df, warehouse.raw(crm_object), load_batch, trigger_interval
    )
