"""Query entry points that build each model from the raw tables in ``data_dir``.

Staging and intermediate models are registered as temporary views named after the model. Marts are fully refreshed
in the warehouse at ``warehouse_dir``, or in a trial warehouse if it is omitted, and are read back from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.numbers import percent
from dealhouse.models import marts
from dealhouse.models.catalog import MODELS_BY_NAME, Catalog, Model, read_tables
from dealhouse.models.intermediate import (
    contact_deal_links,
    aggregate_deal_metrics,
    aggregate_contact_deal_metrics,
)
from dealhouse.models.surrogate_keys import publish_keyed_deals
from dealhouse.operators.frames import create_small_dataframe, fill_nulls_with_zero
from dealhouse.sources.warehouse import MARTS, Warehouse


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users (sales reps and managers) with standardised column names."""
    return _create_view(spark, data_dir, "stg_users")


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage accounts with standardised column names."""
    return _create_view(spark, data_dir, "stg_accounts")


def stg_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage contacts with standardised column names, adding ``full_name``."""
    return _create_view(spark, data_dir, "stg_contacts")


def stg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage leads with standardised column names, adding ``full_name`` and dropping the long ``description``."""
    return _create_view(spark, data_dir, "stg_leads")


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage marketing campaigns with standardised column names."""
    return _create_view(spark, data_dir, "stg_campaigns")


def stg_campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage campaign memberships with standardised column names."""
    return _create_view(spark, data_dir, "stg_campaign_members")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products with standardised column names."""
    return _create_view(spark, data_dir, "stg_products")


def stg_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage opportunities (deals) with standardised column names."""
    return _create_view(spark, data_dir, "stg_opportunities")


def stg_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage tasks (sales activities) with standardised column names."""
    return _create_view(spark, data_dir, "stg_tasks")


def opportunities_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals enriched with account, owner, timing, weighted revenue, stage category and status."""
    return _create_view(spark, data_dir, "opportunities_enhanced")


def contacts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts enriched with account, task activity, account-level deal metrics and engagement level."""
    return _create_view(spark, data_dir, "contacts_enriched")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with their member counts, response rate, cost ratios and performance category."""
    return _create_view(spark, data_dir, "campaign_performance")


def dim_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the account dimension."""
    return _publish_mart(spark, data_dir, warehouse_dir, MODELS_BY_NAME["dim_accounts"])


def dim_contacts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the contact dimension, with account attributes, activity counts and engagement."""
    return _publish_mart(spark, data_dir, warehouse_dir, MODELS_BY_NAME["dim_contacts"])


def dim_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension."""
    return _publish_mart(spark, data_dir, warehouse_dir, MODELS_BY_NAME["dim_products"])


def dim_campaigns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the campaign dimension, with costs, member counts and performance."""
    return _publish_mart(
        spark, data_dir, warehouse_dir, MODELS_BY_NAME["dim_campaigns"]
    )


def fct_opportunities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the deal fact table."""
    return _publish_mart(
        spark, data_dir, warehouse_dir, MODELS_BY_NAME["fct_opportunities"]
    )


def fct_campaign_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the campaign membership fact table."""
    return _publish_mart(
        spark, data_dir, warehouse_dir, MODELS_BY_NAME["fct_campaign_members"]
    )


def fct_activities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the activity fact table, linking each task to an account where possible."""
    model = Model(
        "fct_activities",
        MARTS,
        lambda catalog: marts.build_activity_facts(
            catalog["stg_tasks"], catalog["stg_accounts"], catalog["stg_opportunities"]
        ),
    )
    return _publish_mart(spark, data_dir, warehouse_dir, model)


def contact_deal_involvement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the contact-to-deal bridge table and return deal metrics per contact."""
    table_names = "stg_contacts", "stg_opportunities", "stg_tasks", "stg_leads"
    contacts, deals, tasks, leads = read_tables(spark, data_dir, *table_names)
    bridge_table = Warehouse.open(spark, warehouse_dir).table(
        MARTS, "contact_deal_links"
    )
    return aggregate_contact_deal_metrics(
        contacts,
        deals,
        bridge_table.replace(contact_deal_links(contacts, deals, tasks, leads)),
    )


def surrogate_keyed_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish accounts, users and deals with integer surrogate keys that are stable across runs."""
    catalog = Catalog.open(spark, data_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return publish_keyed_deals(
        warehouse,
        catalog["stg_opportunities"],
        catalog["dim_accounts"],
        catalog["stg_users"],
    )


def custom_code_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each account's share of total won revenue. Use this as a template for custom models."""

    def build_revenue_shares(catalog: Catalog) -> DataFrame:
        revenue = aggregate_deal_metrics(catalog["raw_opportunities"]).selectExpr(
            "account_id",
            "won_opportunities AS won_deals",
            "won_opportunity_value AS won_revenue",
        )
        accounts = catalog["dim_accounts"].select(
            "account_id", "account_name", "industry"
        )
        revenue_share = percent(
            "won_revenue", revenue.selectExpr("sum(won_revenue)").scalar()
        )
        joined = fill_nulls_with_zero(
            accounts.join(revenue, "account_id", "left"), revenue.columns
        )
        return joined.withColumn("revenue_share_pct", revenue_share)

    return _publish_mart(
        spark,
        data_dir,
        warehouse_dir,
        Model("account_revenue_shares", MARTS, build_revenue_shares),
    )


def model_preview(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Preview up to ``limit`` rows of ``opportunities_enhanced`` without building the full model."""
    catalog = Catalog.open(spark, data_dir)
    # The model has one row per deal, so limit the deals first and filter the other scans to the keys they reference.
    deals = catalog.preview("stg_opportunities", limit).collect()
    catalog["stg_opportunities"] = create_small_dataframe(
        spark, deals, catalog["stg_opportunities"].schema
    )
    for table_name, primary_key, foreign_key in (
        "stg_accounts",
        "account_id",
        "account_id",
    ), ("stg_users", "user_id", "owner_user_id"):
        catalog[table_name] = catalog[table_name].filter(
            F.col(primary_key).isin([deal[foreign_key] for deal in deals])
        )
    return catalog["opportunities_enhanced"].select(
        "opportunity_id", "stage_name", "amount", "account_name"
    )


def _create_view(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    Catalog.open(spark, data_dir)[model_name].createOrReplaceTempView(model_name)
    return spark.table(model_name)


def _publish_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, model: Model
) -> DataFrame:
    return Catalog.open(spark, data_dir).publish(
        model, Warehouse.open(spark, warehouse_dir)
    )
