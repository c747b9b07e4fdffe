"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and resource tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark retains past query plans in memory even when the UI is disabled.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Tables in a nightly run share most of their generated code, so cache it to compile and warm it up only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str = "dealhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


@contextmanager
def with_own_settings(
    rows: DataFrame, values: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session with overrides. Unlike :func:`settings`, this affects no other thread."""
    spark = rows.sparkSession
    view_name = f"dealhouse_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **values,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 12,
) -> list[Result]:
    """Run ``job`` for every item in a thread pool, so that small tables don't leave the cluster idle.

    On failure, pending jobs are cancelled and the exception is raised once the running jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
