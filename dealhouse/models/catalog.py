"""Catalog of raw tables and models, with lookup by name and layer-by-layer publishing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealhouse.models import intermediate, marts, staging
from dealhouse.models.calendar import build_date_dimension
from dealhouse.periods import AS_OF
from dealhouse.session import run_concurrently
from dealhouse.sources.files import FileSystem
from dealhouse.sources.objects import RAW_TABLES
from dealhouse.sources.readers import read_raw
from dealhouse.sources.tables import TableNotFound
from dealhouse.sources.warehouse import INTERMEDIATE, MARTS, RAW, STAGING, Warehouse

LAYERS = (STAGING, INTERMEDIATE, MARTS)


@dataclass(frozen=True)
class Model:
    """A named transformation that reads its inputs from a catalog. Marts are tables; other layers are views."""

    name: str
    layer: str
    build: Callable[[Catalog], DataFrame]


MODELS = (
    Model("stg_users", STAGING, lambda t: staging.users(t["raw_users"])),
    Model("stg_accounts", STAGING, lambda t: staging.accounts(t["raw_accounts"])),
    Model("stg_contacts", STAGING, lambda t: staging.contacts(t["raw_contacts"])),
    Model("stg_leads", STAGING, lambda t: staging.leads(t["raw_leads"])),
    Model("stg_campaigns", STAGING, lambda t: staging.campaigns(t["raw_campaigns"])),
    Model(
        "stg_campaign_members",
        STAGING,
        lambda t: staging.campaign_members(t["raw_campaign_members"]),
    ),
    Model("stg_products", STAGING, lambda t: staging.products(t["raw_products"])),
    Model(
        "stg_opportunities",
        STAGING,
        lambda t: staging.opportunities(t["raw_opportunities"]),
    ),
    Model("stg_tasks", STAGING, lambda t: staging.tasks(t["raw_tasks"])),
    Model(
        "opportunities_enhanced",
        INTERMEDIATE,
        lambda t: intermediate.enhance_opportunities(
            t["stg_opportunities"], t["stg_accounts"], t["stg_users"], t.as_of
        ),
    ),
    Model(
        "contacts_enriched",
        INTERMEDIATE,
        lambda t: intermediate.enrich_contacts(
            t["stg_contacts"],
            t["stg_accounts"],
            t["stg_tasks"],
            t["stg_opportunities"],
            t.as_of,
        ),
    ),
    Model(
        "campaign_performance",
        INTERMEDIATE,
        lambda t: intermediate.compute_campaign_performance(
            t["stg_campaigns"], t["stg_campaign_members"], t.as_of
        ),
    ),
    Model(
        "dim_accounts",
        MARTS,
        lambda t: marts.build_account_dimension(t["stg_accounts"]),
    ),
    Model(
        "dim_contacts",
        MARTS,
        lambda t: marts.build_contact_dimension(t["contacts_enriched"]),
    ),
    Model(
        "dim_products",
        MARTS,
        lambda t: marts.build_product_dimension(t["stg_products"]),
    ),
    Model("dim_date", MARTS, lambda t: build_date_dimension(t.spark)),
    Model(
        "dim_campaigns",
        MARTS,
        lambda t: marts.build_campaign_dimension(t["campaign_performance"]),
    ),
    Model(
        "fct_opportunities",
        MARTS,
        lambda t: marts.deal_facts(t["opportunities_enhanced"]),
    ),
    Model(
        "fct_campaign_members",
        MARTS,
        lambda t: marts.build_membership_facts(t["stg_campaign_members"]),
    ),
)
MODELS_BY_NAME = {model.name: model for model in MODELS}

# Maps each intermediate model to the mart with the same rows and key. If both are built from the same tables, data
# quality checks can run against the mart instead.
MART_BY_INTERMEDIATE_MODEL = {
    "opportunities_enhanced": "fct_opportunities",
    "contacts_enriched": "dim_contacts",
    "campaign_performance": "dim_campaigns",
}


class Catalog(dict[str, DataFrame]):
    """DataFrames by table name. If ``stored`` returns None for a name, it is built lazily from its model."""

    def __init__(
        self,
        spark: SparkSession,
        stored: Callable[[str], DataFrame | None],
        as_of: date = AS_OF,
    ) -> None:
        super().__init__()
        self.spark = spark
        self.as_of = as_of
        self._stored = stored
        self._built: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str, as_of: date = AS_OF) -> Catalog:
        """Open a catalog from a warehouse root or a directory of Parquet tables such as ``raw_users.parquet``."""
        if FileSystem(spark, location).exists(f"{location}/{RAW}"):
            return cls.of_warehouse(Warehouse(spark, location), as_of)

        def read_table(name: str) -> DataFrame | None:
            return (
                read_raw(spark, location, RAW_TABLES[name])
                if name in RAW_TABLES
                else None
            )

        return cls(spark, read_table, as_of)

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse, as_of: date = AS_OF) -> Catalog:
        """Create a catalog backed by a warehouse's raw tables and published marts."""

        def read_table(name: str) -> DataFrame | None:
            table = warehouse.table(RAW if name in RAW_TABLES else MARTS, name)
            return table.read() if table.exists() else None

        return cls(warehouse.spark, read_table, as_of)

    def __missing__(self, name: str) -> DataFrame:
        stored_df = self._stored(name)
        if stored_df is None and name not in MODELS_BY_NAME:
            raise TableNotFound(f"there is no table or model called {name}")
        self[name] = (
            MODELS_BY_NAME[name].build(self) if stored_df is None else stored_df
        )
        return self[name]

    def stand_ins(self) -> dict[str, str]:
        """Return the :data:`MART_BY_INTERMEDIATE_MODEL` entries whose marts cannot be stale.

        These are the marts that this catalog derives or has published itself.
        """
        return {
            model: mart
            for model, mart in MART_BY_INTERMEDIATE_MODEL.items()
            if mart in self._built or self._stored(mart) is None
        }

    def preview(self, name: str, limit: int = 100) -> DataFrame:
        """Return up to ``limit`` arbitrary rows of a table or model without writing anything."""
        return self[name].limit(limit)

    def publish(self, model: Model, warehouse: Warehouse) -> DataFrame:
        """Rebuild a model and publish it under its name. A mart is overwritten only on success."""
        df = model.build(self)
        if model.layer == MARTS:
            df = warehouse.table(MARTS, model.name).replace(df)
        self._built.add(model.name)
        self[model.name] = warehouse.publish_view(model.name, df)
        return self[model.name]

    def publish_layers(
        self, warehouse: Warehouse, layers: Sequence[str] = LAYERS
    ) -> list[Model]:
        """Publish the selected layers in dependency order, running the models within each layer concurrently."""
        if not set(layers) <= set(LAYERS):
            raise ValueError(f"layers must be among {', '.join(LAYERS)}")
        selected_models = [model for model in MODELS if model.layer in layers]
        for layer in LAYERS:
            layer_models = [model for model in selected_models if model.layer == layer]
            run_concurrently(
                self.spark, lambda model: self.publish(model, warehouse), layer_models
            )
        return selected_models


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read the named raw tables and models from the catalog at ``location``."""
    catalog = Catalog.open(spark, location)
    return [catalog[name] for name in names]
