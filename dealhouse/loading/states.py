"""Combine an object's raw table with the extracts that have not yet been loaded into it."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.dates import timestamp_ntz_literal
from dealhouse.operators.ordering import get_latest_per_key, get_top_n_per_key
from dealhouse.sources.extracts import parse_accepted_records
from dealhouse.sources.objects import CrmObject
from dealhouse.sources.readers import read_deliveries, read_raw
from dealhouse.sources.scratch import materialize


def read_accepted_records(
    spark: SparkSession, data_dir: str, crm_object: CrmObject
) -> DataFrame:
    """Read the object's accepted records from the deliveries in ``data_dir``."""
    return parse_accepted_records(read_deliveries(spark, data_dir), crm_object)


def read_record_states(
    spark: SparkSession, data_dir: str, crm_object: CrmObject, *columns: str
) -> DataFrame:
    """Union the object's raw rows and accepted records, selecting ``id``, ``load_order`` and ``columns``."""
    states = read_raw(spark, data_dir, crm_object).unionByName(
        read_accepted_records(spark, data_dir, crm_object)
    )
    return states.selectExpr("id", "load_order", *columns)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per id by load order. Only the columns selected downstream are shuffled."""
    return get_top_n_per_key(records, "id", [F.desc("load_order")], 1).drop(
        "load_order", "position"
    )


@dataclass(frozen=True)
class PendingLoad:
    """A raw table's ``stored`` rows and the ``delivered`` records, which have the same columns plus ``load_order``."""

    stored: DataFrame
    delivered: DataFrame

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, crm_object: CrmObject, *columns: str
    ) -> "PendingLoad":
        """Read the object's ``id`` and ``columns`` from ``data_dir``, eagerly materializing its parsed extracts."""
        delivered = read_accepted_records(spark, data_dir, crm_object).selectExpr(
            "id", *columns, "load_order"
        )
        return cls(
            read_raw(spark, data_dir, crm_object).selectExpr("id", *columns),
            materialize(delivered, "records"),
        )

    def outcome(self, delivered_before: datetime | None = None) -> DataFrame:
        """Return the table as it would be after upserting all records, or only those before ``delivered_before``.

        Only the delivered records are sorted by id, and filters on the result are pushed down to the raw table scan.
        """
        records = self.delivered
        if delivered_before:
            records = records.filter(
                F.col("load_order.delivered_at")
                < timestamp_ntz_literal(delivered_before)
            )
        return self.stored.join(
            records.select("id").distinct(), "id", "left_anti"
        ).unionByName(get_latest_records(records))

    def states(self) -> DataFrame:
        """Return the same rows as :func:`read_record_states`."""
        return self.delivered.unionByName(self.stored, allowMissingColumns=True)


def deduplicate_dated_states(states: DataFrame) -> DataFrame:
    """Keep the last loaded state per ``id`` and ``last_modified_date``, dropping states where that date is null."""
    dated_states = states.filter("last_modified_date IS NOT NULL")
    return get_latest_per_key(
        dated_states, ["id", "last_modified_date"], "load_order"
    ).drop("load_order")
