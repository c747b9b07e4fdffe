"""End-to-end pipelines over the raw tables and extracts in ``data_dir``, which is treated as read-only.

Output goes to the warehouse at ``warehouse_dir``, or to a temporary warehouse if it is omitted.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models.catalog import LAYERS, Catalog
from dealhouse.models.keyed_star import denormalize_star_schema, publish_star_schema
from dealhouse.periods import AS_OF, QUARTER_CLOSES
from dealhouse.plans import nightly
from dealhouse.plans.star_sources import read_star_sources
from dealhouse.sources.readers import EXTRACT_TABLE, table_path
from dealhouse.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the new extracts, rebuild all models and run all checks. Returns one row per check."""
    warehouse = Warehouse.open(spark, warehouse_dir).create_raw_layer(data_dir)
    return nightly.refresh(warehouse, table_path(data_dir, EXTRACT_TABLE), as_of)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Rebuild and publish the models from the raw layer. Returns a row count and control total per model."""
    return nightly.build(
        Catalog.open(spark, data_dir, as_of),
        Warehouse.open(spark, warehouse_dir),
        layers,
    )


def build_keyed_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    stamps: Sequence[datetime] = QUARTER_CLOSES,
) -> DataFrame:
    """Publish the star schema with integer surrogate keys and return its denormalized rows.

    ``stamps`` are the contact snapshot timestamps. Rebuilding with new extracts requires a later timestamp.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    return denormalize_star_schema(
        publish_star_schema(
            warehouse, read_star_sources(warehouse, data_dir, as_of, stamps)
        )
    )
