from collections import defaultdict
from pathlib import PurePosixPath
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from dealhouse.session import create_session, settings
from dealhouse.sources import tables
from dealhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_data
from tests.support import get_operator_input_columns, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that small inputs exercise the same code paths as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[set[str]]]:
    """Record the input columns of each shuffle in subsequent table writes, keyed by table name."""
    shuffles_by_table = defaultdict(list)
    lock = Lock()
    original_write = tables.write_parquet

    def write_spy(df, path, *args):
        with lock:
            shuffles_by_table[
                PurePosixPath(path).parents[1].name
            ] += get_operator_input_columns("Exchange", df)
        original_write(df, path, *args)

    monkeypatch.setattr(tables, "write_parquet", write_spy)
    return shuffles_by_table


@pytest.fixture
def write_sorts(monkeypatch) -> dict[str, set[bool]]:
    """Record whether each subsequent partitioned write uses Spark's sort-based writer, keyed by partition column."""
    sorts_by_column = defaultdict(set)
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        if partition_column := options.get("partitionBy"):
            sorts_by_column[partition_column].add(
                writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
                == "0"
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return sorts_by_column


@pytest.fixture
def pacific_time(spark):
    """Use a session time zone with daylight saving time, in which 2024-03-10 02:30 does not exist."""
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        yield


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide sample data with default settings, then edge-case data with auto-broadcast off and a DST time zone."""
    if request.param == "sample":
        return sample_data_dir("sf0.01")
    request.getfixturevalue("as_if_large")
    request.getfixturevalue("pacific_time")
    return request.getfixturevalue("awkward_tables")
