"""History jobs and queries over the raw tables and delivered extracts in ``data_dir``.

History tables are written to the warehouse at ``warehouse_dir``, or to a temporary warehouse if it is omitted. Snapshot
jobs run once per timestamp in ``stamps``: the first run reads the raw table, the last includes all deliveries, and
intermediate runs include deliveries before their timestamp. To extend a history, rerun its job with a later timestamp.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dealhouse.history import lookback
from dealhouse.history.rules import (
    ACCOUNT_TRACKED_COLUMNS,
    CONTACT_CHECK_COLUMNS,
    FAR_FUTURE,
)
from dealhouse.history.snapshots import Snapshot
from dealhouse.loading.states import PendingLoad, read_record_states
from dealhouse.operators.frames import union_all
from dealhouse.periods import AS_OF, FIRST_DAY, LAST_DAY, QUARTER_CLOSES
from dealhouse.session import run_concurrently
from dealhouse.sources.objects import ACCOUNTS, CONTACTS, OPPORTUNITIES
from dealhouse.sources.warehouse import HISTORY, MARTS, Warehouse


def snapshot_accounts_by_timestamp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stamps: Sequence[datetime] = QUARTER_CLOSES,
) -> DataFrame:
    """Snapshot accounts, adding a version whenever the CRM's modification timestamp advances."""
    aliases = {
        "name": "account_name",
        "industry": "industry",
        "type": "account_type",
        "owner_id": "owner_user_id",
    }
    columns = (f"{column} AS {alias}" for column, alias in aliases.items())
    accounts = PendingLoad.of(spark, data_dir, ACCOUNTS, *columns, "last_modified_date")
    table = Warehouse.open(spark, warehouse_dir).table(HISTORY, "account_snapshots")
    history = Snapshot("id", updated_at="last_modified_date").catch_up(
        table, accounts, stamps
    )
    return history.selectExpr(
        "id AS account_id", "valid_from", "valid_to", "scd_id", *aliases.values()
    )


def snapshot_contacts_by_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    check: Sequence[str] | str = CONTACT_CHECK_COLUMNS,
    stamps: Sequence[datetime] = QUARTER_CLOSES,
) -> DataFrame:
    """Snapshot contacts, which have no modification timestamp, by comparing the ``check`` columns (or ``"all"``)."""
    columns = ["account_id", "email", "title", "department", "owner_id"]
    contacts = PendingLoad.of(spark, data_dir, CONTACTS, *columns)
    table = Warehouse.open(spark, warehouse_dir).table(HISTORY, "contact_snapshots")
    history = Snapshot("id", check=check, open_end=FAR_FUTURE).catch_up(
        table, contacts, stamps
    )
    return history.selectExpr("id AS contact_id", "valid_from", "valid_to", *columns)


def snapshot_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stamps: Sequence[datetime] = QUARTER_CLOSES,
) -> DataFrame:
    """Snapshot customers in two hard-delete modes: one closes removed keys, the other also adds tombstones."""
    accounts = PendingLoad.of(spark, data_dir, ACCOUNTS, "type", "owner_id")
    warehouse = Warehouse.open(spark, warehouse_dir)

    def snapshot_customers(mode: str) -> DataFrame:
        snapshot = Snapshot("id", check=["owner_id"], hard_deletes=mode)
        table = warehouse.table(HISTORY, f"customers_{mode}")
        history = snapshot.catch_up(table, accounts, stamps, "type = 'Customer'")
        return history.selectExpr(
            f"'{mode}' AS mode",
            "id AS account_id",
            "valid_from",
            "valid_to",
            "owner_id",
            "is_tombstone AS is_deleted",
        )

    return union_all(
        run_concurrently(spark, snapshot_customers, ["invalidate", "new_record"])
    )


def snapshot_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that the next snapshot of open deals would apply (dry run)."""
    check_columns = ["stage_name", "amount", "close_date"]
    snapshot = Snapshot("id", check=check_columns, hard_deletes="invalidate")
    deals = PendingLoad.of(spark, data_dir, OPPORTUNITIES, *check_columns, "is_closed")
    before, after = (
        df.filter("NOT is_closed").drop("is_closed")
        for df in (deals.stored, deals.outcome())
    )
    history = snapshot.first_versions(before, QUARTER_CLOSES[0])
    return snapshot.changes(history, after, QUARTER_CLOSES[-1]).withColumnRenamed(
        "id", "opportunity_id"
    )


def account_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 account dimension from all deliveries, with late-arriving records in event-time order."""
    states = read_record_states(
        spark,
        data_dir,
        ACCOUNTS,
        "industry",
        "type AS account_type",
        "billing_state",
        "last_modified_date",
    )
    history = lookback.versions(states, ACCOUNT_TRACKED_COLUMNS)
    table = Warehouse.open(spark, warehouse_dir).table(HISTORY, "account_history")
    return table.replace(history.withColumnRenamed("id", "account_id"))


def deals_with_account_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed deals with their account's industry and type as of the close date."""
    columns = ["account_id", "close_date", "amount", "is_won", "is_closed"]
    deals = PendingLoad.of(spark, data_dir, OPPORTUNITIES, *columns).outcome()
    accounts = read_record_states(
        spark, data_dir, ACCOUNTS, "industry", "type", "last_modified_date"
    )
    return lookback.join_accounts_as_of_close(deals.filter("is_closed"), accounts)


def fct_opportunity_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Publish the daily deal history: each deal's end-of-day state for every day it was open or changed."""
    columns = [
        "stage_name",
        "amount",
        "probability",
        "close_date",
        "is_closed",
        "last_modified_date",
    ]
    daily_states = lookback.build_daily_deal_states(
        read_record_states(spark, data_dir, OPPORTUNITIES, *columns),
        start_date,
        end_date,
    )
    return (
        Warehouse.open(spark, warehouse_dir)
        .table(MARTS, "fct_opportunity_history")
        .replace(daily_states)
    )


def open_deals_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return the week-over-week trend in open deal count and value, measured each Sunday."""
    states = read_record_states(
        spark,
        data_dir,
        OPPORTUNITIES,
        "amount",
        "probability",
        "is_closed",
        "last_modified_date",
    )
    return lookback.summarize_weekly_open_deals(states, start_date, end_date)


def open_value_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in open deal value into deals added, reopened, resized, won and lost."""
    states = read_record_states(
        spark,
        data_dir,
        OPPORTUNITIES,
        "amount",
        "is_closed",
        "is_won",
        "last_modified_date",
    )
    return lookback.compute_weekly_movements(states)


def deal_stage_durations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the time each deal spent in each stage, and the stage it moved to next."""
    return lookback.compute_stage_durations(
        read_record_states(
            spark, data_dir, OPPORTUNITIES, "stage_name", "last_modified_date"
        ),
        as_of,
    )


def stage_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and duration of each stage transition, to identify funnel drop-off."""
    return lookback.compute_stage_transitions(deal_stage_durations(spark, data_dir))


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose planned close date keeps changing, which makes forecasts unreliable."""
    return lookback.summarize_close_date_changes(
        read_record_states(
            spark, data_dir, OPPORTUNITIES, "close_date", "last_modified_date"
        )
    )
