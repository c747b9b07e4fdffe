"""Shared Parquet writer and write options."""

from pyspark.sql import DataFrame

from dealhouse.session import with_own_settings

# Folders are only read after their write has returned, so no _SUCCESS marker is needed.
_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Codec for bulky data, such as source JSON, which is much larger with Spark's default codec.
COMPACT_CODEC = "zstd"

# Limits for unsorted writes: the number of open files per task and the in-memory buffer sizes per file.
MAX_OPEN_FILES = 40
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.dictionary.page.size": str(2**17),
}


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
    unsorted: bool = False,
    **options: str,
) -> None:
    """Write ``rows`` as Parquet to a folder that must not exist yet, passing ``options`` to Spark's writer.

    Spark sorts each task's rows by partition, so a large task spills about twice its output size. An ``unsorted``
    write keeps one file open per partition instead, and sorts only the rows left on reaching :data:`MAX_OPEN_FILES`.
    """
    if unsorted:
        with with_own_settings(
            rows, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        ) as scoped_df:
            return write_parquet(
                scoped_df,
                folder,
                partition_by,
                compression,
                **_SMALL_BUFFER_OPTIONS | options,
            )
    rows.write.options(**_OPTIONS, **options).parquet(
        folder, partitionBy=partition_by, compression=compression
    )
