"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.dealhouse.jdbc."

# Minimum VARCHAR length for string keys. By default Spark may map them to a LOB type, which cannot be compared.
_KEY_LENGTH = 255

# JDBC converts timestamps through the JVM time zone, which shifts values that fall in the daylight saving gap.
# Unless that zone is UTC, each timestamp is also written as a string, in a column with this suffix.
_STRING_COLUMN_SUFFIX = "_as_text"


class IncompleteTransferError(RuntimeError):
    """The database table's row count does not match the source row count."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds additional Spark JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 1000

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Build from the config keys ``spark.dealhouse.jdbc.url``, ``.user``, ``.password`` and ``.connections``.

        A local session without a URL falls back to an in-memory Derby database for experimentation. It needs no
        server and is visible only to this process.
        """
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        url = settings.pop("url")
        if url:
            credentials = {
                name: value for name, value in settings.items() if value is not None
            }
            return cls(
                url,
                credentials,
                int(
                    spark.conf.get(f"{SETTING_PREFIX}connections", str(cls.connections))
                ),
            )
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that all executors can reach"
            )
        return cls("jdbc:derby:memory:dealhouse_trial;create=true")

    def write(self, rows: DataFrame, table: str, key: str, attempts: int = 3) -> None:
        """Atomically replace the database table with ``rows`` by writing to a staging table and renaming it.

        Tasks commit independently, so a task that fails just after its commit inserts duplicates when retried.
        A row count check detects this, and the staging table is then rewritten.
        """
        spark = rows.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        expected_count, key_bytes = rows.selectExpr(
            "count(*)", f"max(octet_length(string(`{key}`)))"
        ).first()
        writer = rows.selectExpr("*", *_timestamp_to_string_exprs(rows)).write
        writer = writer.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        if dict(rows.dtypes)[key] == "string":
            writer = writer.options(
                createTableColumnTypes=f"`{key}` VARCHAR({max(key_bytes or 0, _KEY_LENGTH)})"
            )
        try:
            for _ in range(attempts):
                writer.jdbc(
                    self.url,
                    staging_table,
                    mode="overwrite",
                    properties=dict(self.options),
                )
                actual_count = self._row_count(spark, staging_table)
                if actual_count == expected_count:
                    return self._swap(spark, staging_table, table)
            raise IncompleteTransferError(
                f"{table} would hold {actual_count} rows instead of {expected_count}"
            )
        finally:
            with suppress(Py4JJavaError), self._transaction(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def read(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a table in parallel, one equally sized ``key`` range per connection, using the database's sort order."""
        reader = spark.read.options(fetchsize=self.batch_size, preferTimestampNTZ=True)
        df = reader.jdbc(
            self.url,
            table,
            predicates=self._ranges(spark, table, key),
            properties=dict(self.options),
        )
        string_cols = {
            name: name + _STRING_COLUMN_SUFFIX
            for name in _get_timestamp_columns(df)
            if name + _STRING_COLUMN_SUFFIX in df.columns
        }
        restored_df = df.withColumns(
            {
                name: df[column].cast("timestamp_ntz")
                for name, column in string_cols.items()
            }
        )
        return restored_df.drop(*string_cols.values())

    def _ranges(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Build partition predicates such that every row matches exactly one."""
        row_count = self._row_count(spark, table)
        dialect = self._dialect(spark)
        key, bounds = dialect.quoteIdentifier(key), []
        sorted_keys_sql = (
            f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}"
        )
        with self._transaction(spark) as statement:
            for partition_index in range(1, self.connections):
                offset = row_count * partition_index // self.connections
                result_set = statement.executeQuery(
                    f"{sorted_keys_sql} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"
                )
                if result_set.next():
                    bounds.append(dialect.compileValue(result_set.getObject(1)))
        if not bounds:
            return ["1 = 1"]
        inner_predicates = (
            f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
        )
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _swap(self, spark: SparkSession, staging_table: str, table: str) -> None:
        uses_rename_table = self.url.startswith(("jdbc:derby", "jdbc:db2"))
        rename_template = (
            "RENAME TABLE {} TO {}"
            if uses_rename_table
            else "ALTER TABLE {} RENAME TO {}"
        )
        ddl_statements = [
            rename_template.format(staging_table, table.rpartition(".")[2])
        ]
        with suppress(Py4JJavaError), self._transaction(spark) as statement:
            statement.execute(self._dialect(spark).getTableExistsQuery(table))
            ddl_statements.insert(0, f"DROP TABLE {table}")
        with self._transaction(spark) as statement:
            for ddl in ddl_statements:
                statement.execute(ddl)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement and commit on success. Needed because Spark's JDBC source cannot rename tables."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _row_count(self, spark: SparkSession, table: str) -> int:
        query = f"(SELECT COUNT(*) AS row_total FROM {table}) counted"
        return spark.read.jdbc(self.url, query, properties=dict(self.options)).first()[
            0
        ]


def _get_timestamp_columns(rows: DataFrame) -> list[str]:
    return [name for name, data_type in rows.dtypes if data_type == "timestamp_ntz"]


def _timestamp_to_string_exprs(rows: DataFrame) -> list[str]:
    jvm_tz = rows.sparkSession._jvm.java.util.TimeZone.getDefault()
    columns = _get_timestamp_columns(rows)
    if not columns or not (jvm_tz.getRawOffset() or jvm_tz.observesDaylightTime()):
        return []
    log.warning(
        "other readers may see timestamps shifted to %s; run Spark with -Duser.timezone=UTC",
        jvm_tz.getID(),
    )
    return [f"string(`{name}`) AS `{name}{_STRING_COLUMN_SUFFIX}`" for name in columns]
