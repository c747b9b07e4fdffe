"""Temporary storage for an operator's intermediate tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealhouse.session import settings
from dealhouse.sources.parquet import write_parquet
from dealhouse.sources.scratch import temporary_folder

_SETTINGS = {
    # Each step materializes its output, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small slices, so larger Arrow batches would only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class Workspace:
    """A folder that all executors share. Losing an executor costs at most the step that is running."""

    folder: str

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Eagerly materialize ``rows`` to Parquet. The result is readable until the workspace closes."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        write_parquet(rows, path, **options)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Create a :class:`Workspace` under ``spark.checkpoint.dir`` for the duration of a ``with`` block."""
    with temporary_folder(spark, label) as folder, settings(spark, _SETTINGS):
        yield Workspace(folder)
