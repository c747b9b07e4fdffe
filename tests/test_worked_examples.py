"""Test queries against hand-calculated results, using small synthetic datasets that cover boundary cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from dealhouse.history.queries import open_value_waterfall
from dealhouse.models.queries import contact_deal_involvement, fct_activities
from dealhouse.quality.queries import business_rule_violations, duplicate_values
from dealhouse.reports import queries as reports
from dealhouse.salesops.queries import merge_duplicate_people
from dealhouse.sources.warehouse import MARTS
from tests.support import build_extract_body, rows_of, write_data_dir


@pytest.fixture
def tables(tmp_path):
    return lambda files=(), **rows: write_data_dir(tmp_path / "data", rows, files)


def deal(
    deal_id: str,
    amount: str | None,
    close_date: str | None = None,
    account: str | None = "a",
    won: bool = True,
) -> dict:
    values = {
        "amount": amount and Decimal(amount),
        "close_date": close_date and date.fromisoformat(close_date),
    }
    return {
        "id": deal_id,
        "account_id": account,
        "is_won": won,
        "is_closed": True,
        **values,
    }


def test_amount_rules_handle_zero_and_null(spark, tables):
    amounts = {"below": "-0.01", "zero": "0", "above": "0.01", "null": None}
    deals = [
        deal(f"{label} {won}", amount, won=won)
        for label, amount in amounts.items()
        for won in (True, False)
    ]
    deals += [deal("orphan", "1", account="A"), deal("loose", "1", account=None)]
    result_df = business_rule_violations(
        spark, tables(opportunities=deals, accounts=[{"id": "a"}])
    )
    assert rows_of(result_df, "rule_name", "record_id") == [
        *[("negative_amount", "below False"), ("negative_amount", "below True")],
        *[("valid_account", "loose"), ("valid_account", "orphan")],
        *[
            ("won_amount", "below True"),
            ("won_amount", "null True"),
            ("won_amount", "zero True"),
        ],
    ]


def test_bookings_calendar_sums_to_total_won_revenue(spark, tables):
    deals = [
        deal("in", "1", "2027-01-01"),
        deal("after", "20", "2027-01-03"),
        deal("undated", "300"),
    ]
    data_dir = tables(
        opportunities=[*deals, deal("lost", "4000", "2027-01-02", won=False)]
    )
    result_df = reports.bookings_calendar(
        spark, data_dir, date(2027, 1, 1), date(2027, 1, 2)
    )
    assert rows_of(result_df, "date_key", "is_holiday", "won_deals", "bookings") == [
        (None, None, 2, 320),
        (20270101, True, 1, 1),
        (20270102, False, 0, 0),
    ]


def test_fiscal_years_start_in_february(spark, tables):
    close_dates = ["2024-01-31", "2024-02-01", "2024-04-30", "2024-05-01"]
    result_df = reports.bookings_by_fiscal_quarter(
        spark, tables(opportunities=[deal(day, "10", day) for day in close_dates])
    )
    assert rows_of(result_df) == [
        (2023, 4, 1, 10, 10),
        (2024, 1, 2, 20, 20),
        (2024, 2, 1, 10, 30),
    ]


def test_retention_cohorts_use_calendar_quarters(spark, tables):
    deals = [
        deal("a1", "100", "2023-12-31"),
        deal("a2", "1", "2024-01-01"),
        deal("a3", None, "2024-03-31"),
    ]
    deals += [
        deal("b1", "700", "2023-10-01", "b"),
        deal("c1", "0", "2024-01-01", "c"),
        deal("undated", "5"),
    ]
    assert rows_of(
        reports.customer_retention_cohorts(spark, tables(opportunities=deals))
    ) == [
        (None, None, 1, 5, None, None, None, None),
        (date(2023, 10, 1), 0, 2, 800, 2, 2, 100, 100),
        (date(2023, 10, 1), 1, 2, 1, 1, 2, 50, Decimal("0.13")),
        (date(2024, 1, 1), 0, 1, 0, 1, 1, 100, None),
    ]


def test_waterfall_compares_sunday_end_of_day_snapshots(spark, tables):
    versions = [
        ("05T23:59:59", 10, False, None),
        ("06T00:00:00", 99, True, True),
        ("12T00:00:00", 7, False, None),
        ("20T00:00:00", 7, True, False),
        ("27T00:00:00", None, False, None),
    ]
    fields = ("LastModifiedDate", "Amount", "IsClosed", "IsWon")
    records = [
        {"Id": "d", **dict(zip(fields, (f"2025-01-{day_time}", *values)))}
        for day_time, *values in versions
    ]
    result_df = open_value_waterfall(
        spark,
        tables(
            [(1, "opportunities", datetime(2025, 3, 1), build_extract_body(*records))]
        ),
    )
    assert rows_of(result_df) == [
        (date(2025, 1, 5), "added", 1, 10),
        (date(2025, 1, 12), "decreased", 1, -3),
        (date(2025, 1, 26), "lost", 1, -7),
        (date(2025, 2, 2), "reopened", 1, 0),
    ]


def test_contact_deal_pairs_are_deduplicated_across_link_sources(spark, tables):
    links = [("c", "won"), ("c", "won"), ("c", "lost"), ("c", "unknown"), ("C", "won")]
    conversion = {"converted_opportunity_id": "won", "is_converted": True}
    data_dir = tables(
        contacts=[{"id": "c"}, {"id": "idle"}],
        opportunities=[deal("won", "5"), deal("lost", "-2", won=False)],
        tasks=[
            {"id": str(i), "who_id": who_id, "what_id": what_id}
            for i, (who_id, what_id) in enumerate(links)
        ],
        leads=[
            {"id": "1", "converted_contact_id": "c", **conversion},
            {
                "id": "2",
                "converted_contact_id": "idle",
                **conversion,
                "is_converted": None,
            },
        ],
    )
    expected = [("c", 2, 1, 1, 3, 5, None, 50), ("idle", 0, 0, 0, 0, 0, None, 0)]
    assert rows_of(contact_deal_involvement(spark, data_dir)) == expected


def test_master_record_is_latest_contact_with_nulls_filled_from_duplicates(
    spark, tables, warehouse
):
    data_dir = tables(
        contacts=[
            {
                "id": "a",
                "email": " Kim@example.com",
                "title": "Old",
                "loaded_at": datetime(2024, 1, 1),
            },
            {"id": "b", "email": "none", "phone": "555 010 0000"},
        ],
        leads=[
            {
                "id": "a",
                "email": "kim@example.com",
                "phone": "5550100000",
                "first_name": "Kim",
                "title": "Lead",
            }
        ],
        tasks=[{"id": "1", "who_id": "a"}, {"id": "2", "who_id": "gone"}],
        campaign_members=[
            {"id": "1", "campaign_id": "x", "contact_id": "b"},
            {
                "id": "2",
                "campaign_id": "x",
                "contact_id": "gone",
                "lead_id": "a",
                "has_responded": True,
            },
        ],
    )
    assert rows_of(merge_duplicate_people(spark, data_dir, warehouse.root)) == [
        (
            "contact",
            "b",
            "Kim",
            None,
            "Old",
            " Kim@example.com",
            "555 010 0000",
            2,
            1,
            1,
            1,
            1,
        )
    ]
    assert rows_of(
        warehouse.table(MARTS, "master_tasks").read(), "task_id", "master_id"
    ) == [("1", "b"), ("2", None)]


def test_deals_outside_calendar_range_are_grouped_under_null_quarter(spark, tables):
    deals = [
        deal("before", "1", "2021-12-31"),
        deal("first", "20", "2022-01-01"),
        deal("undated", None, won=False),
    ]
    deals += [
        deal("last", "300", "2026-12-31", won=False),
        deal("after", "4000", "2027-01-01"),
    ]
    result_df = reports.deals_by_quarter(spark, tables(opportunities=deals))
    assert rows_of(
        result_df,
        "year_quarter",
        "total_opportunities",
        "total_deal_value",
        "win_rate_pct",
    ) == [
        (None, 3, 4001, Decimal("66.67")),
        ("2022-1", 1, 20, 100),
        ("2026-4", 1, 300, 0),
    ]


def test_size_band_lower_bounds_are_inclusive(spark, tables):
    deals = [
        deal(str(amount), amount)
        for amount in ("-1", "9999.99", "10000", "100000", None)
    ]
    deals += [deal("lost", "99999.99", won=False), deal("orphan", "0", account="A")]
    data_dir = tables(opportunities=deals, accounts=[{"id": "a", "industry": "Media"}])
    assert rows_of(reports.win_rate_by_industry_and_size(spark, data_dir)) == [
        (None, "small", 1, 1, 0, 100),
        ("Media", "large", 1, 1, 100000, 100),
        ("Media", "medium", 2, 1, 10000, 50),
        ("Media", "small", 2, 2, Decimal("9998.99"), 100),
        ("Media", "unknown", 1, 1, 0, 100),
    ]


def test_list_price_uses_latest_active_price(spark, tables):
    prices = [
        ("old", 1, True, 1),
        ("Z", 2, True, 2),
        ("a", 3, True, 2),
        ("off", 4, False, 3),
        ("blank", None, True, 3),
    ]
    line_items = [("won", 2), ("won", -1), ("lost", 5), ("unknown", 7)]
    data_dir = tables(
        products=[{"id": "p"}, {"id": "unsold"}],
        opportunities=[deal("won", "1"), deal("lost", "1", won=False)],
        pricebook_entries=[
            dict(
                id=entry_id,
                product2_id="p",
                unit_price=price,
                is_active=active,
                loaded_at=datetime(2024, 1, day),
            )
            for entry_id, price, active, day in prices
        ],
        opportunity_line_items=[
            dict(
                id=str(quantity),
                opportunity_id=deal_id,
                product2_id="p",
                quantity=quantity,
                total_price=10 * quantity,
            )
            for deal_id, quantity in line_items
        ],
    )
    result_df = reports.product_revenue(spark, data_dir).drop(
        "product_name", "product_family"
    )
    assert rows_of(result_df) == [("p", 3, 4, 1, 1, 10), ("unsold", None, 0, 0, 0, 0)]


def test_last_touch_attribution_includes_touch_at_deal_creation_time(spark, tables):
    touches = [
        ("early", 1, True),
        ("b", 2, True),
        ("Z", 2, True),
        ("A", 2, None),
        ("late", 3, True),
    ]
    data_dir = tables(
        contacts=[{"id": "c", "account_id": "a"}],
        opportunities=[
            {**deal("dated", "5"), "created_date": datetime(2024, 1, 2)},
            deal("undated", None),
        ],
        campaign_members=[
            dict(
                id=touch_id,
                campaign_id=touch_id,
                contact_id="c",
                has_responded=responded,
                created_date=datetime(2024, 1, day),
            )
            for touch_id, day, responded in touches
        ],
    )
    assert rows_of(reports.campaign_last_touch_revenue(spark, data_dir)) == [
        (None, 1, 1, 0),
        ("Z", 1, 1, 5),
    ]


def test_audience_overlap_matches_ids_and_statuses_case_sensitively(spark, tables):
    members = [("a", True), ("a", True), ("b", True), ("c", None), (None, True)]
    tasks = [
        ("a", "Completed"),
        ("B", "Completed"),
        ("b", "completed"),
        (None, "Completed"),
    ]
    data_dir = tables(
        campaign_members=[
            dict(id=str(i), contact_id=contact_id, has_responded=responded)
            for i, (contact_id, responded) in enumerate(members)
        ],
        tasks=[
            dict(id=str(i), who_id=who_id, status=status)
            for i, (who_id, status) in enumerate(tasks)
        ],
    )
    expected = [("B", "sales_only"), ("a", "both"), ("b", "marketing_only")]
    assert rows_of(reports.audience_overlap(spark, data_dir)) == expected


def test_task_with_unknown_owner_extends_activity_grid_date_range(spark, tables):
    tasks = [
        {
            "id": "1",
            "owner_id": "u",
            "activity_date": date(2023, 12, 31),
            "status": "Completed",
        },
        {"id": "2", "owner_id": "U", "activity_date": date(2024, 2, 1)},
        {"id": "3", "owner_id": "u"},
    ]
    assert rows_of(
        reports.rep_month_activity_grid(spark, tables(users=[{"id": "u"}], tasks=tasks))
    ) == [
        ("u", date(2023, 12, 1), 1, 1, 1),
        ("u", date(2024, 1, 1), 2, 0, 0),
        ("u", date(2024, 2, 1), 3, 0, 0),
    ]


def test_activity_prefers_account_match_and_truncates_minutes_toward_zero(
    spark, tables
):
    tasks = [("a", 119), ("d", -61), ("D", None)]
    data_dir = tables(
        accounts=[{"id": "a"}],
        opportunities=[deal("a", "1", account="other"), deal("d", "1", account="gone")],
        tasks=[
            {"id": what_id, "what_id": what_id, "call_duration_in_seconds": seconds}
            for what_id, seconds in tasks
        ],
    )
    columns = [
        "activity_id",
        "related_type",
        "account_id",
        "opportunity_id",
        "duration_minutes",
    ]
    assert rows_of(fct_activities(spark, data_dir), *columns) == [
        ("D", "none", None, None, None),
        ("a", "account", "a", None, 1),
        ("d", "opportunity", "gone", "d", -1),
    ]


def test_duplicate_values_counts_empty_strings_and_ignores_nulls(spark, tables):
    contacts = [
        {"id": str(i), "email": email}
        for i, email in enumerate(["", "", None, None, "x", "X", "x "])
    ]
    result_df = duplicate_values(
        spark, tables(contacts=contacts, leads=[{"id": "1", "email": "x"}])
    )
    assert rows_of(result_df) == [("raw_contacts", "email", "", 2)]
