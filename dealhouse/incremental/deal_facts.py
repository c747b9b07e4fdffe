"""Incremental updates of the deal facts table when deals, their accounts or their owners change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealhouse.loading.loader import load_files
from dealhouse.models.catalog import Catalog
from dealhouse.models.intermediate import enhance_opportunities
from dealhouse.operators.skew import join_skew_aware
from dealhouse.sources.objects import ACCOUNTS, OPPORTUNITIES, USERS
from dealhouse.sources.scratch import materialize, materialized
from dealhouse.sources.tables import Table, hash_bucket_expr
from dealhouse.sources.warehouse import MARTS, Warehouse

SOURCES = (OPPORTUNITIES, ACCOUNTS, USERS)

# The deal column used as the join key for each source.
_LINKS = {
    "opportunities": "opportunity_id",
    "accounts": "account_id",
    "users": "owner_user_id",
}

# None of these columns depends on the run date, so unaffected rows never need recomputing.
COLUMNS = (
    "opportunity_id",
    "stage_name",
    "amount",
    "expected_revenue",
    "account_id",
    "account_name",
    "industry",
    "owner_user_id",
    "owner_department",
)


def deal_facts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(MARTS, "current_deal_facts")


def update_deal_facts(warehouse: Warehouse) -> DataFrame:
    """Update the deal facts table from the raw tables and return its rows.

    The table's bookmarks record the last processed version of each raw table. A deal is recomputed only if it, its
    account or its owner has changed since then. Nothing is written if there are no new versions.
    """
    table = deal_facts_table(warehouse)
    source_versions = {
        source.name: warehouse.raw(source).version().number for source in SOURCES
    }
    processed_versions = table.version().bookmarks if table.exists() else None
    if processed_versions == source_versions:
        return table.read()

    tables = Catalog.of_warehouse(warehouse)
    deals = tables["stg_opportunities"]
    if processed_versions:
        deals = materialize(
            _find_affected_deals(deals, tables, processed_versions), "touched"
        )
    enriched = enhance_opportunities(
        deals, tables["stg_accounts"], tables["stg_users"], tables.as_of
    ).select(*COLUMNS)
    if not processed_versions:
        return table.replace(enriched, hash_bucket_expr("account_id"), source_versions)
    with materialized(enriched, "enriched") as batch:
        table.upsert(batch, "opportunity_id", bookmarks=source_versions)
    return table.read()


def load_and_update(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load the deal, account and user extracts in ``files``, then update the deal facts table."""
    load_files(warehouse, files, only=SOURCES)
    return update_deal_facts(warehouse)


def _find_affected_deals(
    deals: DataFrame, tables: Catalog, since: Mapping[str, int]
) -> DataFrame:
    """Return exactly the deals affected by source changes, identified using only their three join keys."""
    deal_keys = deals.select(*_LINKS.values())
    for source in SOURCES:
        join_key = _LINKS[source.name]
        changed = tables[source.table_name].filter(
            f"load_number > {since[source.name]}"
        )
        changed_ids = materialize(
            changed.selectExpr(f"id AS {join_key}", f"true AS by_{source.name}"),
            "changed",
        )
        deal_keys = join_skew_aware(deal_keys, changed_ids, join_key, "opportunity_id")
    affected_keys = deal_keys.filter(
        " OR ".join(f"by_{source.name}" for source in SOURCES)
    )
    return deals.join(affected_keys, "opportunity_id", "left_semi")
