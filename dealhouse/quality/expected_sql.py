"""Expected results of the data quality queries, implemented independently in DuckDB SQL over the same tables."""

from dealhouse.functions.expected_sql import percent
from dealhouse.loading.expected_sql import build_state_ctes
from dealhouse.models import expected_sql as models
from dealhouse.sources.objects import OPPORTUNITIES, RAW_TABLES

_MODEL_KEYS = {
    "opportunities_enhanced": "opportunity_id",
    "contacts_enriched": "contact_id",
    "campaign_performance": "campaign_id",
    "dim_accounts": "account_id",
    "dim_contacts": "contact_id",
    "dim_products": "product_id",
    "dim_date": "date_day",
    "dim_campaigns": "campaign_id",
    "fct_opportunities": "opportunity_id",
    "fct_campaign_members": "campaign_member_id",
}
_KEYS = [*((table, "id") for table in RAW_TABLES), *_MODEL_KEYS.items()]
_FOREIGN_KEYS = [
    ("raw_campaign_members", "campaign_id", "raw_campaigns"),
    ("raw_opportunities", "account_id", "raw_accounts"),
    ("raw_opportunity_line_items", "opportunity_id", "raw_opportunities"),
    ("raw_accounts", "owner_id", "raw_users"),
    ("raw_contacts", "account_id", "raw_accounts"),
    ("raw_pricebook_entries", "product2_id", "raw_products"),
]
_NOT_NULL_COLUMNS = [
    *_KEYS,
    *((table, column) for table, column, _ in _FOREIGN_KEYS[:3]),
    ("dim_accounts", "account_name"),
    ("dim_contacts", "last_name"),
    ("dim_products", "product_name"),
    ("dim_campaigns", "campaign_name"),
    ("fct_opportunities", "account_id"),
    ("fct_opportunities", "amount"),
    ("fct_campaign_members", "campaign_id"),
]
# Each check includes a SQL clause that returns one row per failure.
_CHECKS = [
    *(
        (table, column, "unique", f"GROUP BY {column} HAVING count({column}) > 1")
        for table, column in [*_KEYS, ("dim_contacts", "email")]
    ),
    *(
        (table, column, "not_null", f"WHERE {column} IS NULL")
        for table, column in _NOT_NULL_COLUMNS
    ),
    *(
        (
            table,
            column,
            "relationships",
            f"ANTI JOIN {parent} p ON p.id = t.{column} WHERE t.{column} IS NOT NULL",
        )
        for table, column, parent in _FOREIGN_KEYS
    ),
    (
        "dim_campaigns",
        "response_rate",
        "rate_range",
        "WHERE response_rate NOT BETWEEN 0 AND 100",
    ),
    (
        "fct_opportunities",
        "account_id",
        "valid_account",
        "ANTI JOIN dim_accounts USING (account_id)",
    ),
    ("fct_opportunities", "amount", "negative_amount", "WHERE amount < 0"),
    (
        "fct_opportunities",
        "amount",
        "won_amount",
        "WHERE is_won AND (amount IS NULL OR amount <= 0)",
    ),
]
_FACT_SOURCES = ["raw_opportunities", "raw_tasks", "raw_campaign_members"]

# Common table expressions for the intermediate models and marts.
MODEL_TABLES = ",\n".join(
    f"{name} AS MATERIALIZED ({getattr(models, name.upper())})" for name in _MODEL_KEYS
)

_FAILURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{name}' AS check_name, count(*) AS failures
        FROM (SELECT 1 FROM {table} t {clause})"""
    for table, column, name, clause in _CHECKS
)
RUN_QUALITY_CHECKS = (
    f"WITH {MODEL_TABLES} SELECT *, failures = 0 AS passed FROM ({_FAILURE_COUNTS})"
)

DUPLICATE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS unique_field, count(*) AS n_records
        FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in [
        ("raw_contacts", "email"),
        ("raw_contacts", "phone"),
        ("raw_leads", "email"),
        ("raw_leads", "phone"),
        ("raw_accounts", "name"),
    ]
)

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, t.id AS record_id, t.{column} AS from_field
        FROM {table} t ANTI JOIN {parent} p ON p.id = t.{column} WHERE t.{column} IS NOT NULL"""
    for table, column, parent in _FOREIGN_KEYS
)

UNACCEPTED_VALUES = """
SELECT table_name, column_name, value_field, count(*) AS n_records
FROM (
    SELECT 'raw_opportunities', 'stage_name', stage_name,
           ['Prospecting', 'Qualification', 'Needs Analysis', 'Value Proposition', 'Proposal/Price Quote',
            'Negotiation/Review', 'Closed Won', 'Closed Lost'] FROM raw_opportunities
    UNION ALL SELECT 'raw_tasks', 'type', type, ['Call', 'Email', 'Meeting', 'Demo', 'Follow-up', 'Other']
              FROM raw_tasks
    UNION ALL SELECT 'raw_tasks', 'status', status, ['Not Started', 'In Progress', 'Completed', 'Deferred']
              FROM raw_tasks
    UNION ALL SELECT 'raw_campaign_members', 'status', status, ['Sent', 'Responded', 'Attended', 'No Show']
              FROM raw_campaign_members
) picks(table_name, column_name, value_field, allowed)
WHERE NOT list_contains(allowed, value_field)
GROUP BY ALL
"""

BUSINESS_RULE_VIOLATIONS = f"""
SELECT 'valid_account' AS rule_name, d.id AS record_id, amount::DECIMAL(20,2) AS observed_value
FROM raw_opportunities d ANTI JOIN raw_accounts a ON a.id = d.account_id
UNION ALL SELECT 'negative_amount', id, amount FROM raw_opportunities WHERE amount < 0
UNION ALL SELECT 'won_amount', id, amount FROM raw_opportunities WHERE is_won AND (amount IS NULL OR amount <= 0)
UNION ALL SELECT 'rate_range', campaign_id, response_rate
          FROM ({models.DIM_CAMPAIGNS}) WHERE response_rate NOT BETWEEN 0 AND 100
"""

CHECK_THRESHOLDS = """
SELECT check_name, failures::BIGINT AS failures, failures >= warn_from AS should_warn,
       failures >= error_from AS should_error
FROM (
    SELECT 'closed_amount_missing', count(*) - count(amount), 1, 1 FROM raw_opportunities WHERE is_closed
    UNION ALL SELECT 'email_repeated', count(*), 11, 1001
              FROM (FROM raw_contacts QUALIFY count(email) OVER (PARTITION BY email) > 1)
    UNION ALL SELECT 'call_contact_missing', least(count(*) - count(who_id), 500), 101, 500
              FROM raw_tasks WHERE type = 'Call'
    UNION ALL SELECT 'member_person', count(*), 1, 1
              FROM raw_campaign_members WHERE list_count([lead_id, contact_id]) != 1
) verdicts(check_name, failures, warn_from, error_from)
"""

ENFORCE_MODEL_CONTRACT = """
SELECT *, violating_rows IS NOT DISTINCT FROM 0 AS published,
       if(violating_rows = 0, (SELECT count(*) FROM raw_opportunities), 0) AS published_rows
FROM (
    SELECT 'basic', 0, count(*) FROM raw_opportunities WHERE id IS NULL
    UNION ALL SELECT 'strict', 0, count(*) FROM raw_opportunities WHERE id IS NULL OR account_id IS NULL OR amount < 0
    UNION ALL SELECT 'outdated', 3, NULL
) verdicts(contract_name, schema_mismatches, violating_rows)
"""

SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max(loaded_at) AS max_loaded_at,
               TIMESTAMP '2025-01-01 12:00:00' AS snapshotted_at,
               epoch(snapshotted_at - date_trunc('second', max_loaded_at))::BIGINT AS age_seconds,
               (age_seconds <= 86400) IS NOT TRUE AS is_stale
        FROM {table}""" for table in RAW_TABLES
)

NULL_RATE_TRACKING = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, date_trunc('month', loaded_at)::DATE AS load_month,
               count(*) AS row_count, count(*) - count({column}) AS null_count,
               {percent("null_count", "row_count")} AS null_pct
        FROM {table} GROUP BY load_month"""
    for table in _FACT_SOURCES
    for column in RAW_TABLES[table].columns
    if column != "id"
)

_LOAD_DAYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, loaded_at::DATE AS load_date, id FROM {table}"
    for table in _FACT_SOURCES
)
LOAD_VOLUME_ANOMALIES = f"""
WITH loads AS ({_LOAD_DAYS}),
days AS (
    SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
),
counts AS (SELECT table_name, load_date, count(id) AS row_count FROM days NATURAL LEFT JOIN loads GROUP BY ALL),
baselines AS (
    SELECT *, if(count(*) OVER earlier = 28, avg(row_count) OVER earlier, NULL) AS baseline_mean,
           if(count(*) OVER earlier = 28, stddev_samp(row_count) OVER earlier, NULL) AS baseline_stddev
    FROM counts
    WINDOW earlier AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline_mean IS NULL THEN 'no_baseline'
               WHEN row_count = 0 THEN 'missing'
               WHEN row_count > baseline_mean + 3 * baseline_stddev THEN 'high'
               WHEN row_count < baseline_mean - 3 * baseline_stddev THEN 'low'
               ELSE 'normal' END AS verdict
FROM baselines
"""

DEAL_SIZE_DRIFT = """
WITH quarters AS (
    SELECT date_trunc('quarter', created_date)::DATE AS quarter_start, count(*) AS deal_count,
           [count(*) FILTER (amount < 5000), count(*) FILTER (amount >= 5000 AND amount < 25000),
            count(*) FILTER (amount >= 25000 AND amount < 100000), count(*) FILTER (amount >= 100000)] AS bands
    FROM raw_opportunities WHERE amount IS NOT NULL AND created_date IS NOT NULL GROUP BY quarter_start
),
shares AS (
    SELECT quarter_start, deal_count, unnest(range(4)) AS band, (unnest(bands) + 1) / (deal_count + 4) AS p
    FROM quarters
),
paired AS (
    SELECT *, lag(quarter_start) OVER series AS baseline_quarter, lag(p) OVER series AS q
    FROM shares WINDOW series AS (PARTITION BY band ORDER BY quarter_start)
)
SELECT quarter_start, deal_count, baseline_quarter, sum((p - q) * ln(p / q)) AS stability_index,
       stability_index > 0.1 AS is_shifted
FROM paired GROUP BY quarter_start, deal_count, baseline_quarter
"""

COMPARE_TABLE_VERSIONS = f"""
{build_state_ctes(OPPORTUNITIES)},
actual AS (SELECT id, stage_name, amount, close_date, is_won FROM opportunities_current),
expected AS (SELECT id, stage_name, amount, close_date, is_won FROM raw_opportunities)
SELECT 'actual' AS actual_or_expected, * FROM (FROM actual EXCEPT FROM expected)
UNION ALL SELECT 'expected', * FROM (FROM expected EXCEPT FROM actual)
"""
