"""Boundary tests for business rules, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealhouse.models import expected_sql, queries, rules
from dealhouse.models.calendar import build_date_dimension
from dealhouse.models.catalog import Catalog, Model
from dealhouse.models.intermediate import aggregate_member_metrics
from dealhouse.models.stored_functions import SqlFunction
from dealhouse.models.surrogate_keys import assign_surrogate_keys
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.reports import marketing, sales
from dealhouse.sources.objects import RAW_TABLES
from dealhouse.sources.warehouse import MARTS
from tests.support import create_raw_df, rows_of, run_sql


@pytest.fixture
def catalog(spark):
    def create_catalog(**rows_by_object) -> Catalog:
        def load_raw_table(name):
            crm_object = RAW_TABLES.get(name)
            return (
                create_raw_df(
                    spark, crm_object, rows_by_object.get(crm_object.name, [])
                )
                if crm_object
                else None
            )

        return Catalog(spark, load_raw_table, as_of=date(2025, 7, 1))

    return create_catalog


def collect_labels(spark, rule, schema: str, rows: list[tuple]) -> list[str]:
    return [
        label
        for (label,) in create_small_dataframe(spark, rows, schema)
        .select(rule)
        .collect()
    ]


def test_stage_category_requires_exact_match(spark):
    stages = [("Negotiation",), ("Negotiation/Review",), ("prospecting",), (None,)]
    expected = ["Unknown", "Late", "Unknown", "Unknown"]
    assert (
        collect_labels(spark, rules.stage_category(), "stage_name string", stages)
        == expected
    )
    custom_rule = rules.stage_category(categories={"Late": ["Negotiation"]})
    assert collect_labels(spark, custom_rule, "stage_name string", stages[:1]) == [
        "Late"
    ]


def test_deal_status_with_conflicting_and_null_flags(spark):
    flags = [(False, True), (True, None), (False, None), (True, False), (None, False)]
    expected = ["Won", "Unknown", "Open", "Lost", "Unknown"]
    assert (
        collect_labels(
            spark, rules.deal_status(), "is_closed boolean, is_won boolean", flags
        )
        == expected
    )


def test_engagement_level_requires_both_tasks_and_deals(spark):
    counts = [(10, 3), (10, 2), (5, 1), (4, 9), (20, 0)]
    expected = ["High", "Medium", "Medium", "Low", "Low"]
    assert (
        collect_labels(spark, rules.engagement_level("t", "d"), "t int, d int", counts)
        == expected
    )


def test_performance_category_uses_rounded_response_rate(spark, catalog):
    response_counts = {
        "high": (3_999, 20_000),
        "medium": (1, 10),
        "low": (1, 11),
        "silent": (0, 5),
    }
    members = [
        {"id": f"{name}{n}", "campaign_id": name, "has_responded": n < responded}
        for name, (responded, total) in response_counts.items()
        for n in range(total)
    ]
    campaigns_df = catalog(
        campaigns=[{"id": name} for name in response_counts], campaign_members=members
    )["dim_campaigns"]
    assert rows_of(campaigns_df, "string(response_rate)", "performance_category") == [
        ("0.00", "No Response"),
        ("10.00", "Medium Performance"),
        ("20.00", "High Performance"),
        ("9.09", "Low Performance"),
    ]


def test_cost_per_member_without_members_is_zero_in_model_and_null_in_report(catalog):
    tables = catalog(
        campaigns=[{"id": "c", "actual_cost": Decimal(100), "is_deleted": True}]
    )
    assert rows_of(
        tables["campaign_performance"], "cost_per_member", "member_to_sent_ratio"
    ) == [(0, None)]
    assert rows_of(
        marketing.compute_campaign_roi(tables["dim_campaigns"]), "cost_per_member"
    ) == [(None,)]


def test_member_metrics_count_distinct_statuses_when_enabled(catalog):
    statuses = ["Sent", "Sent", "sent", None]
    members = [
        {"id": str(n), "campaign_id": "c", "status": status}
        for n, status in enumerate(statuses)
    ]
    metrics_df = aggregate_member_metrics(
        catalog(campaign_members=members)["stg_campaign_members"], count_statuses=True
    )
    assert rows_of(metrics_df, "total_members", "unique_statuses") == [(4, 2)]


def test_deal_with_unmatched_account_has_null_account_id(catalog):
    deal = {
        "id": "d",
        "account_id": "A",
        "created_date": datetime(2024, 1, 1, 12),
        "close_date": date(2024, 3, 1),
    }
    fact_df = catalog(opportunities=[deal], accounts=[{"id": "a"}])["fct_opportunities"]
    assert rows_of(fact_df, "account_id", "sales_cycle_days", "deal_age_days") == [
        (None, 60, 547)
    ]


def test_win_rate_uses_closed_deals_for_reports_and_all_deals_for_contacts(catalog):
    flags = [(True, True), (True, False), (False, False), (False, False)]
    deals = [
        {
            "id": str(n),
            "account_id": "a",
            "is_closed": is_closed,
            "is_won": is_won,
            "close_date": date(2027, 1, 1),
        }
        for n, (is_closed, is_won) in enumerate(flags)
    ]
    tables = catalog(
        opportunities=deals,
        contacts=[{"id": "x", "account_id": "a"}, {"id": "y", "account_id": "a"}],
    )
    assert rows_of(
        sales.aggregate_deals_by_quarter(tables["stg_opportunities"]),
        "year_quarter",
        "win_rate_pct",
    ) == [(None, 50)]
    assert rows_of(tables["contacts_enriched"], "total_opportunities", "win_rate") == [
        (4, 25),
        (4, 25),
    ]


def test_date_dimension_respects_date_range_and_options(spark):
    dates_df = build_date_dimension(
        spark, date(2030, 1, 1), date(2030, 1, 1), fiscal_start_month=1, pad_names=False
    )
    assert rows_of(dates_df, "fiscal_year", "month_name", "year_quarter") == [
        (2030, "January", "2030-1")
    ]


def test_published_model_is_available_downstream(spark, catalog, warehouse):
    tables = catalog(
        accounts=[{"id": "a", "industry": "Media"}, {"id": "b", "industry": "Media"}]
    )
    tables.publish(
        Model(
            "industries", MARTS, lambda t: t["dim_accounts"].groupBy("industry").count()
        ),
        warehouse,
    )
    assert rows_of(spark.table("industries")) == [("Media", 2)]
    assert rows_of(Catalog.of_warehouse(warehouse)["industries"]) == [("Media", 2)]


def test_missing_source_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="raw_accounts"):
        Catalog.of_warehouse(warehouse)["dim_accounts"]


def test_surrogate_key_is_stable_when_natural_key_is_temporarily_absent(
    spark, warehouse
):
    def assign_keys(ids: str) -> list[tuple]:
        return rows_of(
            assign_surrogate_keys(
                warehouse,
                "keyed",
                create_small_dataframe(spark, ids, "id string"),
                "id",
                "key",
            ),
            "key",
            "id",
        )

    assert assign_keys("mb") == [(1, "b"), (2, "m")]
    assert assign_keys("b") == [(1, "b")]
    assert assign_keys("abB") == [(1, "b"), (3, "B"), (4, "a")]
    assert assign_keys("m") == [(2, "m")]


def test_reregistering_sql_function_replaces_definition(spark):
    for factor in (2, 3):
        SqlFunction("scaled", {"n": "int"}, "bigint", f"n * {factor}").register(spark)
        assert rows_of(spark.range(5, 6).select(F.expr("scaled(id)"))) == [
            (5 * factor,)
        ]


def test_preview_returns_subset_of_model_rows(spark, data_dir):
    columns = "opportunity_id, stage_name, amount, account_name"
    _, model_rows = run_sql(
        data_dir, f"SELECT {columns} FROM ({expected_sql.OPPORTUNITIES_ENHANCED})"
    )
    preview_rows = rows_of(queries.model_preview(spark, data_dir))
    assert len(preview_rows) == len(set(preview_rows) & set(model_rows)) == 100
