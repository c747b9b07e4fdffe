"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from dealhouse.sources.files import FileSystem
from dealhouse.sources.parquet import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dealhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage for the lifetime of the application."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).create_application_folder(parent, label)


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create an empty folder in shared storage that is deleted when the ``with`` block exits."""
    parent = shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``. Use this for results that are reread in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet, giving later steps column pruning and accurate size statistics."""
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up when the ``with`` block exits so long-running jobs do not leak files."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _write_and_read(rows, folder, partition_by)


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    write_parquet(rows, f"{folder}/rows", partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
