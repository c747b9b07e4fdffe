"""Independent DuckDB SQL reference queries for the expected output of the incremental jobs."""

from dealhouse.functions.expected_sql import WEIGHTED_AMOUNT
from dealhouse.loading.expected_sql import build_state_ctes
from dealhouse.sources import objects

DELETE_INSERT_DEAL_LINES = f"""
{build_state_ctes(objects.OPPORTUNITY_LINE_ITEMS)}
SELECT * FROM raw_opportunity_line_items t
WHERE loaded_at < DATE '2024-10-01' OR NOT EXISTS (
    FROM opportunity_line_items_delivered b WHERE b.opportunity_id = t.opportunity_id AND b.product2_id = t.product2_id
)
UNION ALL SELECT * EXCLUDE (load_rank, record) FROM opportunity_line_items_delivered
"""

MERGE_LEADS = f"""
{build_state_ctes(objects.LEADS)}
SELECT c.id, c.status, c.rating, c.owner_id, c.is_converted, c.converted_date,
       if(r.id IS NULL, c.lead_source, r.lead_source) AS lead_source,
       if(r.id IS NULL, c.created_date, r.created_date) AS created_date, c.last_modified_date, c.loaded_at
FROM leads_current c LEFT JOIN raw_leads r ON r.id = c.id
"""

OVERWRITE_ACTIVITY_MONTHS = f"""
{build_state_ctes(objects.TASKS)}
SELECT id, who_id, status, type, activity_date, date_trunc('month', activity_date)::DATE AS activity_month, loaded_at
FROM (SELECT * FROM raw_tasks WHERE activity_date IS NULL OR activity_date < DATE '2024-12-01'
      UNION ALL BY NAME SELECT * FROM tasks_current WHERE activity_date >= DATE '2024-12-01')
"""

MICROBATCH_MEMBERSHIPS = f"""
{build_state_ctes(objects.CAMPAIGN_MEMBERS)}
SELECT id, campaign_id, lead_id, contact_id, status, has_responded, last_modified_date,
       if(load_rank > 0, date_trunc('month', last_modified_date)::DATE, NULL) AS slice_month
FROM campaign_members_states WHERE load_rank = 0 OR last_modified_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_rank = 0, last_modified_date DESC, load_rank DESC) = 1
"""

INCREMENTAL_DEAL_FACTS = f"""
{build_state_ctes(objects.OPPORTUNITIES, objects.ACCOUNTS, objects.USERS)}
SELECT d.id AS opportunity_id, stage_name, amount, {WEIGHTED_AMOUNT} AS expected_revenue, a.id AS account_id,
       a.name AS account_name, industry, u.id AS owner_user_id, department AS owner_department
FROM opportunities_current d
LEFT JOIN accounts_current a ON a.id = d.account_id
LEFT JOIN users_current u ON u.id = d.owner_id
"""

_CONTACT_CHECKSUM = "md5({})".format(
    " || '|' || ".join(
        f"ifnull({column}, '')"
        for column in [
            "account_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "title",
            "department",
            "owner_id",
        ]
    )
)
CHANGED_CONTACTS = f"""
{build_state_ctes(objects.CONTACTS)}
SELECT id AS contact_id, old_checksum, new_checksum,
       CASE old_checksum = new_checksum WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'new' END
           AS change_type
FROM (SELECT id, {_CONTACT_CHECKSUM} AS new_checksum FROM contacts_current WHERE load_rank > 0)
LEFT JOIN (SELECT id, {_CONTACT_CHECKSUM} AS old_checksum FROM raw_contacts) USING (id)
"""
