"""Tests for approximate and randomly sampled results, checked against exact values and invariants."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from dealhouse.models.catalog import read_tables
from dealhouse.operators.frames import create_small_dataframe
from dealhouse.reports import marketing
from dealhouse.reports import queries as reports
from dealhouse.reports.expected_sql import (
    EXACT_CAMPAIGN_REACH,
    SORTED_AMOUNTS_BY_INDUSTRY,
)
from dealhouse.salesops import queries as salesops
from dealhouse.salesops.assignment import (
    assign_random_activity_links,
    assign_random_owners,
)
from dealhouse.salesops.audiences import sample_audiences
from dealhouse.salesops.expected_sql import ACTIVITY_LINK_CHOICES, AUDIENCE_SLOTS
from dealhouse.session import settings
from tests.support import (
    assert_matches_sql,
    get_operator_input_columns,
    rows_of,
    run_sql,
)


def query_as_dict(data_dir: str, sql: str) -> dict:
    return dict(run_sql(data_dir, sql)[1])


def read_repartitioned_tables(spark, data_dir: str, *names: str) -> list:
    return [table.repartition(7) for table in read_tables(spark, data_dir, *names)]


def assert_uniform(counts: Counter, candidates) -> None:
    """Assert that the counts are uniformly distributed over the candidates, within sampling error."""
    mean = sum(counts.values()) / len(candidates)
    assert counts.keys() <= set(candidates)
    assert all(
        abs(counts[candidate] - mean) <= 5 + 5 * math.sqrt(mean)
        for candidate in candidates
    )


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, EXACT_CAMPAIGN_REACH)[1]}
    estimates = rows_of(reports.approx_campaign_reach(spark, data_dir))
    assert len(estimates) == len(exact)
    for *group_key, member_count, approx_reach in estimates:
        exact_member_count, exact_reach = exact[tuple(group_key)]
        assert member_count == exact_member_count
        assert abs(approx_reach - exact_reach) <= max(1, 0.03 * exact_reach)


def test_approx_reach_is_within_tolerance_at_high_cardinality(spark):
    members = spark.range(600_000).selectExpr(
        "string(id) AS campaign_member_id",
        "'c' AS campaign_id",
        "string(id DIV 2) AS contact_id",
        "string(NULL) AS lead_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_interval(0, int(id % 6)) AS created_date",
    )
    campaigns = create_small_dataframe(
        spark, [("c", "Email")], "campaign_id string, campaign_type string"
    )
    total_row = (
        marketing.estimate_campaign_reach(campaigns, members)
        .filter("grain = 'total'")
        .first()
    )
    assert abs(total_row.people_reached - 300_000) < 9_000


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, data_dir):
    amounts_by_industry = query_as_dict(data_dir, SORTED_AMOUNTS_BY_INDUSTRY)
    estimates = reports.approx_deal_size_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(amounts_by_industry)
    for row in estimates:
        amounts = amounts_by_industry[row.industry]
        assert (row.deal_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        tolerance = 0.002 * len(amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            first_rank = bisect_left(amounts, estimate) + 1
            last_rank = bisect_right(amounts, estimate)
            assert (
                first_rank - tolerance
                <= quantile * len(amounts)
                <= last_rank + tolerance
            )


def test_owners_are_assigned_uniformly_and_contacts_inherit_account_owner(
    spark, data_dir
):
    assigned = rows_of(salesops.assign_owners(spark, data_dir))
    owner_by_account = {
        record_id: owner
        for record_type, record_id, _, owner in assigned
        if record_type == "account"
    }
    assert (
        owner_by_account.keys()
        == query_as_dict(data_dir, "SELECT id, 1 FROM raw_accounts").keys()
    )
    assert_uniform(
        Counter(owner_by_account.values()),
        query_as_dict(data_dir, "SELECT id, 1 FROM raw_users WHERE is_active"),
    )
    account_by_contact = query_as_dict(
        data_dir, "SELECT id, account_id FROM raw_contacts"
    )
    assert assigned[len(owner_by_account) :] == [
        ("contact", contact, account, owner_by_account.get(account))
        for contact, account in sorted(account_by_contact.items())
    ]

    tables = read_repartitioned_tables(
        spark, data_dir, "stg_users", "stg_accounts", "stg_contacts"
    )
    assert rows_of(assign_random_owners(*tables)) == assigned
    assert rows_of(assign_random_owners(*tables, seed=1)) != assigned
    assert rows_of(
        assign_random_owners(tables[0].filter("NOT is_active"), *tables[1:])
    ) == [(*row[:3], None) for row in assigned]


def test_activities_are_linked_within_their_account(spark, data_dir):
    links_df = salesops.link_activities(spark, data_dir)
    assert_matches_sql(
        links_df.drop("contact_id", "opportunity_id"), data_dir, ACTIVITY_LINK_CHOICES
    )
    rows = links_df.collect()
    ((most_active_account, _),) = Counter(row.account_id for row in rows).most_common(1)
    link_specs = [
        ("contact_id", "contact_choices", "contacts"),
        ("opportunity_id", "deal_choices", "opportunities"),
    ]
    for id_column, count_column, table in link_specs:
        account_by_record = query_as_dict(
            data_dir, f"SELECT id, account_id FROM raw_{table}"
        )
        assert all(
            account_by_record.get(row[id_column])
            == (row.account_id if row[count_column] else None)
            for row in rows
        )
        candidates = [
            candidate
            for candidate, account in account_by_record.items()
            if account == most_active_account
        ]
        assert_uniform(
            Counter(
                row[id_column] for row in rows if row.account_id == most_active_account
            ),
            candidates,
        )

    tables = read_repartitioned_tables(
        spark,
        data_dir,
        "stg_tasks",
        "stg_accounts",
        "stg_contacts",
        "stg_opportunities",
    )
    assert rows_of(assign_random_activity_links(*tables)) == sorted(rows)


def test_audiences_are_sampled_to_quota_without_replacement(spark, data_dir):
    sampled_df = salesops.select_campaign_audience(spark, data_dir)
    assert_matches_sql(sampled_df.drop("person_id"), data_dir, AUDIENCE_SLOTS)
    rows = rows_of(sampled_df)
    for person_type, table in (
        ("contact", "raw_contacts"),
        ("lead", "raw_leads WHERE is_converted IS NOT TRUE"),
    ):
        population, audiences = query_as_dict(
            data_dir, f"SELECT id, 1 FROM {table}"
        ), defaultdict(list)
        for campaign, member_type, _, _, person in rows:
            if member_type == person_type:
                audiences[campaign].append(person)
        assert all(len(set(members)) == len(members) for members in audiences.values())
        assert_uniform(
            Counter(person for members in audiences.values() for person in members),
            population,
        )
        partial_samples = [
            frozenset(members)
            for members in audiences.values()
            if 3 < len(members) < len(population)
        ]
        assert len(set(partial_samples)) == len(partial_samples)

    assert (
        rows_of(
            sample_audiences(
                *read_repartitioned_tables(
                    spark, data_dir, "stg_campaigns", "stg_contacts", "stg_leads"
                )
            )
        )
        == rows
    )


def test_large_audience_spans_multiple_blocks(spark):
    campaigns = create_small_dataframe(
        spark,
        [("c", "Email", "Completed", 10**9)],
        "campaign_id string, campaign_type string, campaign_status string, number_sent int",
    )
    contacts = spark.range(36_000).selectExpr("string(id) AS contact_id")
    sampled_df = sample_audiences(
        campaigns,
        contacts,
        create_small_dataframe(spark, [], "lead_id string, is_converted boolean"),
    )
    counts = rows_of(
        sampled_df,
        "count(*)",
        "count(DISTINCT person_id)",
        "count(DISTINCT slot)",
        "max(slot)",
    )
    assert counts == [(25_200,) * 4]


def test_slots_are_not_broadcast_for_small_campaign_table(spark):
    campaigns = spark.range(1).selectExpr(
        "string(id) AS campaign_id",
        "'Email' AS campaign_type",
        "'Completed' AS campaign_status",
        "9000 AS number_sent",
    )
    people = spark.range(20_000).selectExpr(
        "string(id) AS contact_id", "string(id) AS lead_id", "false is_converted"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        sampled_df = sample_audiences(campaigns, people, people)
        assert len(sampled_df.collect()) == 9000
        assert not any(
            "slot" in columns
            for columns in get_operator_input_columns("BroadcastExchange", sampled_df)
        )
