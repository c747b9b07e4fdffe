"""Expected results of the end-to-end pipelines, implemented independently in DuckDB SQL over the same tables."""

from dealhouse.history import expected_sql as history
from dealhouse.loading.expected_sql import build_state_ctes
from dealhouse.quality.expected_sql import MODEL_TABLES, RUN_QUALITY_CHECKS
from dealhouse.sources.objects import OBJECTS

# Inside the subquery, these CTEs shadow the raw tables with their post-load contents.
_LOADED_TABLES = ", ".join(
    f"{crm_object.table_name} AS (SELECT * EXCLUDE (load_rank) FROM {crm_object.name}_current)"
    for crm_object in OBJECTS
)
DAILY_REFRESH = f"{build_state_ctes(*OBJECTS)} SELECT * FROM (WITH {_LOADED_TABLES} SELECT * FROM ({RUN_QUALITY_CHECKS}))"

BUILD_STAR_SCHEMA = f"""
WITH {MODEL_TABLES}
SELECT model_name, layer, row_count, control_total::DECIMAL(29,4) AS control_total
FROM (
    SELECT 'stg_users', 'staging', count(*), NULL::DECIMAL(29,4) FROM raw_users
    UNION ALL SELECT 'stg_accounts', 'staging', count(*), NULL FROM raw_accounts
    UNION ALL SELECT 'stg_contacts', 'staging', count(*), NULL FROM raw_contacts
    UNION ALL SELECT 'stg_leads', 'staging', count(*), NULL FROM raw_leads
    UNION ALL SELECT 'stg_campaigns', 'staging', count(*), NULL FROM raw_campaigns
    UNION ALL SELECT 'stg_campaign_members', 'staging', count(*), NULL FROM raw_campaign_members
    UNION ALL SELECT 'stg_products', 'staging', count(*), NULL FROM raw_products
    UNION ALL SELECT 'stg_opportunities', 'staging', count(*), NULL FROM raw_opportunities
    UNION ALL SELECT 'stg_tasks', 'staging', count(*), NULL FROM raw_tasks
    UNION ALL SELECT 'opportunities_enhanced', 'intermediate', count(*), NULL FROM raw_opportunities
    UNION ALL SELECT 'contacts_enriched', 'intermediate', count(*), NULL FROM raw_contacts
    UNION ALL SELECT 'campaign_performance', 'intermediate', count(*), NULL FROM raw_campaigns
    UNION ALL SELECT 'dim_accounts', 'marts', count(*), NULL FROM raw_accounts
    UNION ALL SELECT 'dim_products', 'marts', count(*), NULL FROM raw_products
    UNION ALL SELECT 'dim_date', 'marts', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_contacts', 'marts', count(*), coalesce(sum(total_tasks), 0)::BIGINT FROM dim_contacts
    UNION ALL SELECT 'dim_campaigns', 'marts', count(*), coalesce(sum(response_rate), 0)::DECIMAL(29,4)
              FROM dim_campaigns
    UNION ALL SELECT 'fct_opportunities', 'marts', count(*), coalesce(sum(expected_revenue), 0) FROM fct_opportunities
    UNION ALL SELECT 'fct_campaign_members', 'marts', count(*), count(*) FILTER (has_responded)
              FROM raw_campaign_members
) models(model_name, layer, row_count, control_total)
"""

# Expected rows of the keyed star schema, excluding the surrogate keys.
KEYED_STAR_ROWS = f"""
{build_state_ctes(*OBJECTS)},
accounts AS (
    SELECT id, valid_from FROM accounts_current LEFT JOIN ({history.ACCOUNT_HISTORY_BACKFILL}) ON account_id = id
),
contacts AS (SELECT contact_id AS id, valid_from FROM ({history.SNAPSHOT_CONTACTS_BY_CHECK})),
facts AS (
    SELECT 'fct_opportunity' AS table_name, id AS record_id, amount, close_date AS event_date,
           created_date::DATE AS created_day, owner_id, account_id, NULL::VARCHAR AS who_id
    FROM opportunities_current
    UNION ALL
    SELECT 'fct_activity', t.id, NULL, activity_date, NULL, t.owner_id, coalesce(a.id, d.account_id), who_id
    FROM tasks_current t
    LEFT JOIN accounts_current a ON a.id = what_id LEFT JOIN opportunities_current d ON d.id = what_id
)
SELECT 'dim_account' AS table_name, id AS record_id, valid_from FROM accounts
UNION ALL SELECT 'dim_contact', id, valid_from FROM contacts
UNION ALL SELECT 'dim_user', id, NULL FROM users_current
UNION ALL BY NAME
SELECT 'dim_product' AS table_name, id AS record_id,
       (SELECT unit_price FROM pricebook_entries_current e
        WHERE product2_id = p.id AND e.is_active AND unit_price IS NOT NULL
        ORDER BY e.loaded_at DESC, e.id DESC LIMIT 1) AS amount
FROM products_current p
UNION ALL BY NAME
SELECT table_name, record_id, amount, event_date, created_day, u.id AS owner_user_id, a.id AS account_id,
       coalesce(max(a.valid_from) FILTER (a.valid_from::DATE <= event_date OR event_date IS NULL), min(a.valid_from))
           AS account_valid_from,
       c.id AS contact_id,
       coalesce(max(c.valid_from) FILTER (c.valid_from::DATE <= event_date OR event_date IS NULL), min(c.valid_from))
           AS contact_valid_from
FROM facts LEFT JOIN users_current u ON u.id = owner_id
LEFT JOIN accounts a ON a.id = account_id LEFT JOIN contacts c ON c.id = who_id
GROUP BY ALL
"""
