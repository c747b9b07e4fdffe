"""Star schema with integer surrogate keys and SCD Type 2 account and contact dimensions.

Each fact references the dimension versions in effect on its event date.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.dates import date_key, days_between, end_of_day
from dealhouse.functions.numbers import weighted_revenue
from dealhouse.models.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    build_date_dimension,
    with_planning_columns,
)
from dealhouse.models.marts import (
    ACTIVITY_INPUTS,
    build_activity_facts,
    get_latest_list_prices,
)
from dealhouse.models.surrogate_keys import assign_surrogate_keys
from dealhouse.operators.frames import union_all
from dealhouse.operators.skew import join_null_safe, join_skew_aware
from dealhouse.operators.timelines import as_of_join
from dealhouse.quality.checks import (
    Relationship,
    Unique,
    require_checks_passed,
    run_checks,
)
from dealhouse.session import run_concurrently
from dealhouse.sources.scratch import materialize
from dealhouse.sources.warehouse import STAR, Warehouse

# Maps each table to its surrogate key and natural key columns.
KEYS = {
    "dim_account": ("account_key", ["account_id", "valid_from"]),
    "dim_contact": ("contact_key", ["contact_id", "valid_from"]),
    "dim_user": ("user_key", ["user_id"]),
    "dim_product": ("product_key", ["product_id"]),
    "fct_opportunity": ("opportunity_key", ["opportunity_id"]),
    "fct_activity": ("activity_key", ["activity_id"]),
}

# Maps each fact table to the SCD Type 2 dimensions it references.
_VERSIONED_DIMENSIONS_BY_FACT = {
    "fct_opportunity": ["dim_account"],
    "fct_activity": ["dim_account", "dim_contact"],
}

CHECKS = (
    *(Unique(table, key) for table, (key, _) in KEYS.items()),
    Unique("dim_date", "date_key"),
    Relationship("fct_opportunity", "account_key", "dim_account", "account_key"),
    Relationship("fct_opportunity", "owner_user_key", "dim_user", "user_key"),
    Relationship("fct_opportunity", "created_date_key", "dim_date", "date_key"),
    Relationship("fct_opportunity", "close_date_key", "dim_date", "date_key"),
    Relationship("fct_activity", "account_key", "dim_account", "account_key"),
    Relationship("fct_activity", "contact_key", "dim_contact", "contact_key"),
    Relationship("fct_activity", "owner_user_key", "dim_user", "user_key"),
    Relationship("fct_activity", "activity_date_key", "dim_date", "date_key"),
)

_DEAL_MEASURES = ("stage_name", "amount", "probability", "is_closed", "is_won")


@dataclass(frozen=True)
class StarSources:
    """Inputs: account and contact versions, the raw price book, each deal's last stage interval, and staging models."""

    account_versions: DataFrame
    contact_versions: DataFrame
    users: DataFrame
    products: DataFrame
    pricebook: DataFrame
    deals: DataFrame
    last_stays: DataFrame
    tasks: DataFrame


def publish_star_schema(
    warehouse: Warehouse, sources: StarSources
) -> dict[str, DataFrame]:
    """Write the five dimension tables, then the two fact tables, and return them by name.

    Raises ``ChecksFailed`` unless every non-null foreign key in the written fact tables matches exactly one
    written dimension row.
    """
    tables, sources = {}, _materialize_fact_sources(sources)

    def publish_table(name: str, df: DataFrame) -> None:
        if name in _VERSIONED_DIMENSIONS_BY_FACT:
            df = _with_surrogate_keys(warehouse, name, df, tables)
        elif name in KEYS:
            surrogate_key, natural_key = KEYS[name]
            df = assign_surrogate_keys(warehouse, name, df, natural_key, surrogate_key)
        tables[name] = warehouse.table(STAR, name).replace(df)

    prices = get_latest_list_prices(
        sources.pricebook, eligible="is_active AND unit_price IS NOT NULL"
    )
    dimension_builders = {
        "dim_account": lambda: sources.account_versions,
        "dim_contact": lambda: sources.contact_versions,
        "dim_user": lambda: sources.users,
        "dim_product": lambda: sources.products.join(prices, "product_id", "left"),
        "dim_date": lambda: _build_calendar(sources),
    }
    fact_builders = {
        "fct_opportunity": lambda: _build_deal_facts(sources),
        "fct_activity": lambda: _build_activity_facts(sources, tables),
    }
    for builders in dimension_builders, fact_builders:
        run_concurrently(
            warehouse.spark,
            lambda item: publish_table(item[0], item[1]()),
            builders.items(),
        )
    require_checks_passed(run_checks(CHECKS, tables))
    return tables


def denormalize_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all surrogate-keyed tables, resolving each fact's foreign keys to source ids, versions and dates."""

    def join_dimension(
        facts: DataFrame, foreign_key: str, dimension: str, *columns: str
    ) -> DataFrame:
        dimension_key = KEYS[dimension][0] if dimension in KEYS else "date_key"
        return join_skew_aware(
            facts,
            tables[dimension].selectExpr(f"{dimension_key} AS {foreign_key}", *columns),
            foreign_key,
            "row_key",
        ).drop(foreign_key)

    def project_table(name: str, *columns: str) -> DataFrame:
        surrogate_key, (source_id, *version_columns) = KEYS[name]
        id_columns = (
            f"'{name}' AS table_name",
            f"{source_id} AS record_id",
            *version_columns,
            f"{surrogate_key} AS row_key",
        )
        return tables[name].selectExpr(*id_columns, *columns)

    shared_keys = "owner_user_key", "account_key"
    deals = project_table(
        "fct_opportunity",
        "amount",
        "close_date_key AS event_key",
        "created_date_key",
        *shared_keys,
    )
    deals = join_dimension(
        deals, "created_date_key", "dim_date", "date_day AS created_day"
    )
    tasks = project_table(
        "fct_activity", "activity_date_key AS event_key", "contact_key", *shared_keys
    )
    tasks = join_dimension(
        tasks,
        "contact_key",
        "dim_contact",
        "contact_id",
        "valid_from AS contact_valid_from",
    )
    facts = deals.unionByName(tasks, allowMissingColumns=True)
    facts = join_dimension(
        facts,
        "account_key",
        "dim_account",
        "account_id",
        "valid_from AS account_valid_from",
    )
    facts = join_dimension(facts, "event_key", "dim_date", "date_day AS event_date")
    result = join_dimension(
        facts, "owner_user_key", "dim_user", "user_id AS owner_user_id"
    )
    for name in "dim_account", "dim_contact", "dim_user":
        result = result.unionByName(project_table(name), allowMissingColumns=True)
    return result.unionByName(
        project_table("dim_product", "list_price AS amount"), allowMissingColumns=True
    ).select(
        *(
            "table_name",
            "record_id",
            "valid_from",
            "row_key",
            "amount",
            "event_date",
            "created_day",
            "owner_user_id",
        ),
        *("account_id", "account_valid_from", "contact_id", "contact_valid_from"),
    )


def _materialize_fact_sources(sources: StarSources) -> StarSources:
    """Materialize deals and tasks once, since both the date dimension and the fact tables read them."""
    id_columns = ("opportunity_id", "account_id", "owner_user_id")
    date_columns = ("created_date", "close_date")
    projections = sources.deals.select(
        *id_columns, *date_columns, *_DEAL_MEASURES
    ), sources.tasks.select(*ACTIVITY_INPUTS)
    deals, tasks = run_concurrently(
        sources.deals.sparkSession, lambda df: materialize(df, "sources"), projections
    )
    return replace(sources, deals=deals, tasks=tasks)


def _build_calendar(sources: StarSources) -> DataFrame:
    """Build the date dimension, extending the default range to cover every date referenced by a fact."""
    deal_dates = sources.deals.selectExpr(
        "explode(array(date(created_date), close_date)) AS day"
    )
    fact_dates = union_all(
        [deal_dates, sources.tasks.selectExpr("activity_date AS day")]
    )
    bounds = [
        CALENDAR_START,
        CALENDAR_END,
        *filter(None, fact_dates.selectExpr("min(day)", "max(day)").first()),
    ]
    return with_planning_columns(
        build_date_dimension(fact_dates.sparkSession, min(bounds), max(bounds))
    )


def _build_deal_facts(sources: StarSources) -> DataFrame:
    deals = sources.deals.join(
        sources.last_stays.select("opportunity_id", "days_in_stage"),
        "opportunity_id",
        "left",
    )
    derived_columns = alias_expressions(
        created_date_key=date_key("created_date"),
        close_date_key=date_key("close_date"),
        expected_revenue=weighted_revenue(),
        days_to_close=days_between("created_date", "close_date"),
        day="close_date",
    )
    return deals.select(
        "opportunity_id",
        "account_id",
        "owner_user_id",
        *_DEAL_MEASURES,
        "days_in_stage",
        *derived_columns,
    )


def _build_activity_facts(
    sources: StarSources, tables: Mapping[str, DataFrame]
) -> DataFrame:
    activities = build_activity_facts(
        sources.tasks, tables["dim_account"], sources.deals
    )
    date_expr = "make_date(activity_date_key DIV 10000, activity_date_key DIV 100 % 100, activity_date_key % 100)"
    return activities.withColumn("day", F.expr(date_expr))


def _with_surrogate_keys(
    warehouse: Warehouse, name: str, facts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each fact's surrogate key and replace its source ids with the owner key and SCD Type 2 keys as of ``day``.

    The as-of joins use only ids and dates. Their results and the fact's surrogate key are all joined on the fact's
    natural key, so the full fact rows are shuffled once and never sorted by time.
    """
    surrogate_key, (natural_key,) = KEYS[name]
    materialized = materialize(
        facts.withColumn("day", F.expr("coalesce(day, DATE '9999-12-31')")), "facts"
    )
    owner_lookup = tables["dim_user"].selectExpr(
        "user_id AS owner_user_id", "user_key AS owner_user_key"
    )
    columns_to_drop = [
        "day",
        "owner_user_id",
        *(KEYS[dimension][1][0] for dimension in _VERSIONED_DIMENSIONS_BY_FACT[name]),
    ]
    with_owner_key = join_skew_aware(
        materialized, owner_lookup, "owner_user_id", natural_key
    ).drop(*columns_to_drop)
    facts = assign_surrogate_keys(
        warehouse, name, with_owner_key, natural_key, surrogate_key
    )
    for dimension in _VERSIONED_DIMENSIONS_BY_FACT[name]:
        dimension_key, (source_id, _) = KEYS[dimension]
        # Backdate the first version to the minimum timestamp so that facts predating it still match.
        effective_from = alias_expressions(
            moment="IF(version_number = 1, TIMESTAMP_NTZ '0001-01-01', valid_from)"
        )
        fact_times = materialized.select(
            natural_key, source_id, *alias_expressions(moment=end_of_day("day"))
        ).dropna(subset=[source_id])
        versions = tables[dimension].select(source_id, *effective_from, dimension_key)
        matched_versions = as_of_join(
            fact_times, versions, source_id, "moment", natural_key, are_stored=True
        )
        # Use a sort-merge join: the lookup is narrow, but with a row for nearly every fact it is too big to broadcast.
        facts = join_null_safe(
            facts,
            matched_versions.select(natural_key, dimension_key).hint("merge"),
            natural_key,
            "left",
        )
    version_keys = (
        KEYS[dimension][0] for dimension in _VERSIONED_DIMENSIONS_BY_FACT[name]
    )
    return facts.select(
        *materialized.drop(*columns_to_drop).columns,
        *version_keys,
        "owner_user_key",
        surrogate_key,
    )
