"""Independent DuckDB reference queries for the streaming output tables after all input has been processed."""

from dealhouse.functions.expected_sql import percent
from dealhouse.loading.expected_sql import build_state_ctes
from dealhouse.sources.objects import CAMPAIGN_MEMBERS, OPPORTUNITIES

STREAM_EXTRACT_UPSERT = f"{build_state_ctes(CAMPAIGN_MEMBERS)} SELECT * EXCLUDE (load_rank) FROM campaign_members_current"

STREAM_CAMPAIGN_RESPONSES = f"""
SELECT campaign_id, count(*) AS total_members, count(*) FILTER (has_responded) AS responded_members,
       count(contact_id) AS contact_members, count(lead_id) AS lead_members,
       {percent("responded_members", "total_members")} AS response_rate, max(created_date) AS most_recent_member_date
FROM raw_campaign_members GROUP BY campaign_id
"""

STREAM_DAILY_ACTIVITY = """
SELECT created_date::DATE AS created_day, type AS task_type, count(*) AS task_count,
       count(*) FILTER (status = 'Completed') AS completed_tasks,
       count(*) FILTER (loaded_at - created_date > INTERVAL 2 DAY) AS late_tasks,
       coalesce(sum(call_duration_in_seconds), 0)::BIGINT AS call_seconds
FROM raw_tasks WHERE created_date IS NOT NULL GROUP BY ALL
"""

STREAM_OPEN_DEAL_TOTALS = f"""
{build_state_ctes(OPPORTUNITIES)}
SELECT owner_id AS owner_user_id, stage_name, count(*) AS open_deals,
       coalesce(sum(amount), 0)::DECIMAL(25,2) AS open_value
FROM (FROM opportunities_states
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified_date DESC NULLS LAST, load_rank DESC) = 1)
WHERE NOT is_closed GROUP BY ALL
"""
