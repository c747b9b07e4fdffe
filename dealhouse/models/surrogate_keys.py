"""A variant of the deal star schema that joins on integer surrogate keys instead of 18-character IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import ColumnNames, as_column_names, alias_expressions
from dealhouse.functions.dates import date_key, days_between
from dealhouse.operators.ordering import assign_row_numbers
from dealhouse.operators.skew import join_null_safe, join_skew_aware
from dealhouse.session import run_concurrently
from dealhouse.sources.warehouse import KEY_MAPS, MARTS, Warehouse


def assign_surrogate_keys(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    natural_key: ColumnNames,
    surrogate_key: str,
) -> DataFrame:
    """Add a ``surrogate_key`` column by looking up ``natural_key`` in the persisted key map for ``table_name``.

    The map is append-only: new rows continue its sequence in natural key order, and a deleted row that reappears
    keeps its original key. Keys are sequential because 64-bit hashes can collide across billions of rows.
    """
    key_map = warehouse.table(KEY_MAPS, table_name)
    natural_key = as_column_names(natural_key)
    source_keys = df.select(*natural_key)
    key_map.create(
        source_keys.withColumn(surrogate_key, F.lit(0).cast("bigint")).schema
    )
    max_key = key_map.version().bookmarks.get("keys_given", 0)
    new_keys, new_key_count = assign_row_numbers(
        join_null_safe(source_keys, key_map.read(), natural_key, "left_anti"),
        natural_key,
        surrogate_key,
    )
    if new_key_count:
        key_map.append(
            new_keys.withColumn(surrogate_key, F.col(surrogate_key) + max_key),
            bookmarks={"keys_given": max_key + new_key_count},
        )
    return join_null_safe(df, key_map.read(), natural_key, "inner")


def publish_keyed_deals(
    warehouse: Warehouse, deals: DataFrame, accounts: DataFrame, users: DataFrame
) -> DataFrame:
    """Write the account and user dimensions with surrogate keys, then write and return the deal fact table."""

    def publish_dimension(
        table_name: str, df: DataFrame, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        return warehouse.table(MARTS, table_name).replace(
            assign_surrogate_keys(warehouse, table_name, df, natural_key, surrogate_key)
        )

    dimensions = [
        ("dim_accounts_keyed", accounts, "account_id", "account_key"),
        ("dim_users_keyed", users, "user_id", "user_key"),
    ]
    accounts, users = run_concurrently(
        warehouse.spark, lambda args: publish_dimension(*args), dimensions
    )

    fact_table_name = "fct_opportunities_keyed"
    facts = deals.select(
        "opportunity_id",
        "account_id",
        "owner_user_id",
        "created_date",
        "close_date",
        "amount",
    )
    facts = assign_surrogate_keys(
        warehouse, fact_table_name, facts, "opportunity_id", "opportunity_key"
    )
    facts = join_skew_aware(
        facts,
        accounts.select("account_id", "account_key"),
        "account_id",
        "opportunity_id",
    )
    owners = users.selectExpr("user_id AS owner_user_id", "user_key AS owner_user_key")
    facts = join_skew_aware(facts, owners, "owner_user_id", "opportunity_id")
    date_cols = alias_expressions(
        created_date_key=date_key("created_date"),
        close_date_key=date_key("close_date"),
        days_to_close=days_between("created_date", "close_date"),
    )
    key_cols = ["opportunity_id", "opportunity_key", "account_key", "owner_user_key"]
    return warehouse.table(MARTS, fact_table_name).replace(
        facts.select(*key_cols, *date_cols, "amount")
    )
