"""Source data for the keyed star schema: the post-load tables and their version histories."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from dealhouse.history import lookback
from dealhouse.history.rules import (
    ACCOUNT_TRACKED_COLUMNS,
    CONTACT_CHECK_COLUMNS,
    FAR_FUTURE,
)
from dealhouse.history.snapshots import Snapshot
from dealhouse.loading.states import PendingLoad
from dealhouse.models import staging
from dealhouse.models.keyed_star import StarSources
from dealhouse.session import run_concurrently
from dealhouse.sources.objects import (
    ACCOUNTS,
    CONTACTS,
    OPPORTUNITIES,
    PRICEBOOK_ENTRIES,
    PRODUCTS,
    TASKS,
    USERS,
)
from dealhouse.sources.scratch import materialize
from dealhouse.sources.warehouse import HISTORY, Warehouse


def read_star_sources(
    warehouse: Warehouse, data_dir: str, as_of: date, snapshot_times: Sequence[datetime]
) -> StarSources:
    """Parse the extracts in ``data_dir`` once and update the warehouse's contact history through ``snapshot_times``."""
    accounts, contacts, users, products, pricebook, deals, tasks = run_concurrently(
        warehouse.spark,
        lambda crm_object: PendingLoad.of(
            warehouse.spark, data_dir, crm_object, *crm_object.table_columns[1:]
        ),
        [ACCOUNTS, CONTACTS, USERS, PRODUCTS, PRICEBOOK_ENTRIES, OPPORTUNITIES, TASKS],
    )
    account_versions_df, contact_versions_df = run_concurrently(
        warehouse.spark,
        lambda build: build(),
        [
            lambda: _build_account_versions(accounts),
            lambda: _build_contact_versions(warehouse, contacts, snapshot_times),
        ],
    )
    stage_history_df = deals.states().select(
        "id", "stage_name", "last_modified_date", "load_order"
    )
    return StarSources(
        account_versions=account_versions_df,
        contact_versions=contact_versions_df,
        users=staging.users(users.outcome()),
        products=staging.products(products.outcome()),
        pricebook=pricebook.outcome(),
        deals=staging.opportunities(deals.outcome()),
        last_stays=lookback.compute_stage_durations(stage_history_df, as_of).filter(
            "left_at IS NULL"
        ),
        tasks=staging.tasks(tasks.outcome()),
    )


def _build_account_versions(accounts: PendingLoad) -> DataFrame:
    """Build SCD Type 2 versions using current account names. Accounts with no dated state get one undated version."""
    states_df = accounts.states().withColumnRenamed("type", "account_type")
    states_df = states_df.select(
        "id", *ACCOUNT_TRACKED_COLUMNS, "last_modified_date", "load_order"
    )
    history_df = lookback.versions(states_df, ACCOUNT_TRACKED_COLUMNS)
    current_df = staging.accounts(accounts.outcome()).selectExpr(
        "account_id AS id", "struct(*) AS present"
    )
    versions_df = current_df.join(history_df, "id", "left").selectExpr(
        "id AS account_id",
        "present.account_name",
        *(
            f"IF(valid_from IS NULL, present.{name}, {name}) AS {name}"
            for name in ACCOUNT_TRACKED_COLUMNS
        ),
        "coalesce(version_number, 1) AS version_number",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    return materialize(versions_df, "accounts")


def _build_contact_versions(
    warehouse: Warehouse, contacts: PendingLoad, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Build SCD Type 2 versions. A contact has at most one per snapshot, so the window needs no skew handling."""
    snapshot = Snapshot("id", check=CONTACT_CHECK_COLUMNS, open_end=FAR_FUTURE)
    return snapshot.catch_up(
        warehouse.table(HISTORY, "star_contacts"), contacts, snapshot_times
    ).selectExpr(
        "id AS contact_id",
        "first_name",
        "last_name",
        *CONTACT_CHECK_COLUMNS,
        "owner_id AS owner_user_id",
        "row_number() OVER (PARTITION BY id ORDER BY valid_from) AS version_number",
        "valid_from",
        "valid_to",
        "is_current",
    )
