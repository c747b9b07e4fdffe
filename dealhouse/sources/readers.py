"""Batch and streaming readers for raw tables and extract files, always with an explicit schema."""

import math
import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.operators.skew import repartition_for_parallelism
from dealhouse.sources.files import FileSystem
from dealhouse.sources.objects import OBJECTS_BY_NAME, CrmObject

EXTRACT_TABLE = "extract_files"
EXTRACT_TABLE_SCHEMA = "file_id bigint, file_name string, object_name string, delivered_at timestamp_ntz, body string"

_WHOLE_JSON_FILE_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}
_FILE_WITH_METADATA_SCHEMA = "value string, path string, modified bigint"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``data_dir``. It may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, crm_object: CrmObject) -> DataFrame:
    """Read the object's raw Parquet table from ``data_dir``."""
    return spark.read.schema(crm_object.schema).parquet(
        table_path(data_dir, crm_object.table_name)
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet table of delivered extracts from ``data_dir``."""
    return read_extracts(spark, table_path(data_dir, EXTRACT_TABLE))


def read_extracts(
    spark: SparkSession, source: str, since: datetime | None = None
) -> DataFrame:
    """Read extracts as one row per file, with the schema :data:`EXTRACT_TABLE_SCHEMA`.

    A source ending in ``.parquet`` is a table with that schema, where ``file_name`` is optional. Any other source
    is a folder of JSON files named like ``accounts.json``, ``accounts-2.json`` or ``accounts/anything.json``, with
    the modification time used as the delivery time. Files delivered before ``since`` are skipped without being read.
    """
    if _is_table(source):
        files_df = spark.read.schema(EXTRACT_TABLE_SCHEMA).parquet(source)
        return repartition_for_parallelism(
            (
                files_df.filter(F.col("delivered_at") >= timestamp_ntz_literal(since))
                if since
                else files_df
            ),
            "file_id",
        )
    text_df = spark.read.text(source, **_WHOLE_JSON_FILE_OPTIONS)
    if since:
        text_df = text_df.filter(
            F.col("_metadata.file_modification_time") >= _ensure_timezone(since)
        )
    return with_empty_files(
        _to_extract_schema(_with_file_metadata(text_df)), source, since
    )


def with_empty_files(
    files_df: DataFrame, source: str, since: datetime | None = None
) -> DataFrame:
    """Add the source's zero-byte files. Spark's readers skip them, but failed deliveries must still be validated."""
    spark = files_df.sparkSession
    since_ms = _ensure_timezone(since).timestamp() * 1000 if since else -math.inf
    empty_files = (
        () if _is_table(source) else FileSystem(spark, source).empty_files(source)
    )
    rows = [
        ("", path, 1000 * millis)
        for path, millis in empty_files
        if path.endswith(".json") and millis >= since_ms
    ]
    return (
        files_df.unionByName(
            _to_extract_schema(
                create_small_dataframe(spark, rows, _FILE_WITH_METADATA_SCHEMA)
            )
        )
        if rows
        else files_df
    )


def stream_extracts(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream extracts like :func:`read_extracts`. Each path is processed once, so every delivery needs a new name."""
    if _is_table(source):
        return stream_table(spark, source, EXTRACT_TABLE_SCHEMA, files_per_batch)
    text_df = spark.readStream.options(**_rate_limit_options(files_per_batch)).text(
        source, **_WHOLE_JSON_FILE_OPTIONS
    )
    return _to_extract_schema(_with_file_metadata(text_df))


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly arriving files."""
    if not FileSystem(spark, path).is_folder(path):
        # The file stream source requires a folder or a glob, so convert a single file's path to a glob.
        path = re.sub(r"(\w)$", r"[\1]", path)
    return (
        spark.readStream.schema(schema)
        .options(**_rate_limit_options(files_per_batch))
        .parquet(path)
    )


def _is_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _ensure_timezone(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _rate_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata = alias_expressions(
        path="_metadata.file_path",
        modified="unix_micros(_metadata.file_modification_time)",
    )
    return text_df.select("value", *metadata)


def _to_extract_schema(text_df: DataFrame) -> DataFrame:
    parent_folder = F.expr("split_part(path, '/', -2)")
    file_prefix = F.regexp_extract(
        F.expr("split_part(path, '/', -1)"), "^[A-Za-z_]*[A-Za-z]", 0
    )
    return text_df.select(
        *alias_expressions(
            file_id="xxhash64(path)",
            file_name="path",
            object_name=F.when(
                parent_folder.isin(*OBJECTS_BY_NAME), parent_folder
            ).otherwise(file_prefix),
            delivered_at="timestampadd(MICROSECOND, modified, TIMESTAMP_NTZ '1970-01-01 00:00:00')",
            body="value",
        )
    )
