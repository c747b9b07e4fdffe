"""Independent DuckDB reference queries that compute the expected report results from the raw tables."""

from dealhouse.functions.expected_sql import WEIGHTED_AMOUNT, percent, ratio
from dealhouse.models.expected_sql import DIM_CAMPAIGNS, DIM_DATE

_WIN_RATE = percent("count(*) FILTER (is_won)", "count(*) FILTER (is_closed)")

DEALS_BY_QUARTER = f"""
SELECT if(year(close_date) BETWEEN 2022 AND 2026, year(close_date) || '-' || quarter(close_date), NULL) AS year_quarter,
       count(*) AS total_opportunities, count(*) FILTER (is_won) AS won_count,
       count(*) FILTER (is_closed AND NOT is_won) AS lost_count, count(*) FILTER (NOT is_closed) AS open_count,
       sum(amount)::DECIMAL(25,2) AS total_deal_value, sum({WEIGHTED_AMOUNT})::DECIMAL(29,4) AS total_expected_revenue,
       avg(amount) AS avg_deal_size, avg(close_date - created_date::DATE) AS avg_sales_cycle_days,
       {_WIN_RATE} AS win_rate_pct
FROM raw_opportunities GROUP BY year_quarter ORDER BY year_quarter NULLS LAST
"""

TOP_ACCOUNTS_BY_REVENUE = f"""
SELECT a.id AS account_id, a.name AS account_name, industry, a.type AS account_type, count(*) AS total_opportunities,
       count(*) FILTER (is_won) AS won_opportunities, count(*) FILTER (is_closed AND NOT is_won) AS lost_opportunities,
       count(*) FILTER (NOT is_closed) AS open_opportunities, sum(amount)::DECIMAL(25,2) AS total_deal_value,
       sum(if(is_won, amount, 0))::DECIMAL(25,2) AS total_revenue, avg(amount) AS avg_deal_size,
       {_WIN_RATE} AS win_rate_pct
FROM raw_opportunities d JOIN raw_accounts a ON a.id = d.account_id
GROUP BY ALL ORDER BY total_revenue DESC NULLS FIRST, a.id LIMIT 20
"""

BOOKINGS_BY_FISCAL_QUARTER = """
SELECT *, (sum(bookings) OVER (PARTITION BY fiscal_year ORDER BY fiscal_quarter))::DECIMAL(25,2) AS bookings_to_date
FROM (
    SELECT (year(close_date) - (month(close_date) = 1)::INT)::INT AS fiscal_year,
           [4, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4][month(close_date)] AS fiscal_quarter,
           count(*) AS won_deals, coalesce(sum(amount), 0)::DECIMAL(25,2) AS bookings
    FROM raw_opportunities WHERE is_won AND close_date IS NOT NULL GROUP BY ALL
)
"""

BOOKINGS_CALENDAR = f"""
SELECT calendar.*, strftime(date_day, '%Y%m%d')::INT AS date_key, ((month + 10) % 12 // 3 + 1)::INT AS fiscal_quarter,
       strftime(date_day, '%b %-d') IN ('Jan 1', 'Jun 19', 'Jul 4', 'Nov 11', 'Dec 25')
           OR strftime(date_day, '%b %a ') || (day_of_month + 6) // 7
              IN ('Jan Mon 3', 'Feb Mon 3', 'Sep Mon 1', 'Oct Mon 2', 'Nov Thu 4')
           OR (strftime(date_day, '%b %a') = 'May Mon' AND month(date_day + 7) = 6) AS is_holiday,
       count(id) AS won_deals, coalesce(sum(amount), 0)::DECIMAL(25,2) AS bookings
FROM ({DIM_DATE}) calendar FULL JOIN (FROM raw_opportunities WHERE is_won) won ON close_date = date_day
GROUP BY ALL
"""

CUSTOMER_RETENTION_COHORTS = f"""
WITH placed AS (
    SELECT *, date_trunc('quarter', min(close_date) OVER (PARTITION BY account_id))::DATE AS cohort_quarter,
           date_diff('quarter', cohort_quarter, close_date)::INT AS quarters_since
    FROM raw_opportunities WHERE is_won AND account_id IS NOT NULL AND close_date IS NOT NULL
), cohorts AS (
    SELECT cohort_quarter, count(DISTINCT account_id) AS cohort_accounts,
           coalesce(sum(amount) FILTER (quarters_since = 0), 0) AS first_revenue
    FROM placed GROUP BY ALL
), cells AS (
    SELECT cohort_quarter, quarters_since, count(*) AS won_deals, coalesce(sum(amount), 0)::DECIMAL(25,2) AS revenue,
           count(DISTINCT account_id) AS active_accounts
    FROM placed GROUP BY ALL
)
SELECT cells.*, cohort_accounts, {percent("active_accounts", "cohort_accounts")} AS account_retention_pct,
       ({percent("revenue", "first_revenue")})::DECIMAL(29,2) AS revenue_retention_pct
FROM cells JOIN cohorts USING (cohort_quarter)
UNION ALL BY NAME
SELECT count(*) AS won_deals, coalesce(sum(amount), 0)::DECIMAL(25,2) AS revenue
FROM raw_opportunities WHERE is_won AND (account_id IS NULL OR close_date IS NULL) HAVING count(*) > 0
"""

OPEN_DEALS_BY_STAGE_REP_REGION = f"""
SELECT CASE grouping(billing_state, d.owner_id, stage_name)
           WHEN 0 THEN 'stage' WHEN 1 THEN 'rep' WHEN 3 THEN 'region' ELSE 'total' END AS grain,
       billing_state AS region, d.owner_id AS owner_user_id, stage_name, count(*) AS open_deals,
       coalesce(sum(amount), 0)::DECIMAL(25,2) AS open_value,
       coalesce(sum({WEIGHTED_AMOUNT}), 0)::DECIMAL(29,4) AS expected_revenue
FROM raw_opportunities d LEFT JOIN raw_accounts a ON a.id = d.account_id
WHERE NOT is_closed GROUP BY ROLLUP (billing_state, d.owner_id, stage_name)
"""

WIN_RATE_BY_INDUSTRY_AND_SIZE = f"""
SELECT industry,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 10000 THEN 'small'
            WHEN amount < 100000 THEN 'medium' ELSE 'large' END AS size_band,
       count(*) AS closed_deals, count(*) FILTER (is_won) AS won_deals,
       coalesce(sum(amount) FILTER (is_won), 0)::DECIMAL(25,2) AS won_revenue, {_WIN_RATE} AS win_rate_pct
FROM raw_opportunities d LEFT JOIN raw_accounts a ON a.id = d.account_id
WHERE is_closed GROUP BY ALL
"""

STORED_FUNCTION_FORECAST = f"""
SELECT date_trunc('month', close_date)::DATE AS close_month, count(*) AS open_deals,
       count(*) - count({WEIGHTED_AMOUNT}) AS unvalued_deals, coalesce(sum({WEIGHTED_AMOUNT}), 0)::DECIMAL(29,4) AS forecast
FROM raw_opportunities WHERE NOT is_closed GROUP BY ALL
"""

PRODUCT_REVENUE = """
SELECT p.id AS product_id, p.name AS product_name, family AS product_family,
       (SELECT e.unit_price FROM raw_pricebook_entries e
        WHERE e.product2_id = p.id AND e.is_active AND e.unit_price IS NOT NULL
        ORDER BY e.loaded_at DESC, e.id DESC LIMIT 1) AS list_price,
       count(l.id) AS line_count, count(DISTINCT d.id) AS won_deals,
       coalesce(sum(quantity) FILTER (is_won), 0)::BIGINT AS won_quantity,
       coalesce(sum(total_price) FILTER (is_won), 0)::DECIMAL(25,2) AS won_revenue
FROM raw_products p
LEFT JOIN raw_opportunity_line_items l ON l.product2_id = p.id
LEFT JOIN raw_opportunities d ON d.id = l.opportunity_id AND d.is_won
GROUP BY p.id, p.name, family
"""

ACCOUNT_DEAL_DIGEST = """
SELECT account_id, count(DISTINCT stage_name) AS stage_count, bool_or(is_won) AS any_won,
       min(owner_id) AS sample_owner_id,
       string_agg(DISTINCT stage_name, ',' ORDER BY stage_name) AS stage_list,
       coalesce(list_aggregate(list(name ORDER BY amount DESC NULLS LAST, id)[:5], 'string_agg', ','), '')
           AS top_deal_names,
       list_sort(list_distinct(list(type))) || list_sort(list_distinct(list(lead_source)))
           || if(bool_or(is_won), ['won'], []) AS tags
FROM raw_opportunities WHERE account_id IS NOT NULL GROUP BY account_id
"""

REP_SCORECARD = """
WITH scores AS (
    SELECT id AS user_id, name AS full_name, department, is_active, created_date::DATE AS hire_date,
           (SELECT name FROM raw_users m WHERE m.id = u.manager_id) AS manager_name,
           (SELECT count(*) FROM raw_opportunities WHERE owner_id = u.id) AS total_deals,
           (SELECT count(*) FROM raw_opportunities WHERE owner_id = u.id AND is_won) AS won_deals,
           (SELECT coalesce(sum(amount), 0) FROM raw_opportunities WHERE owner_id = u.id AND is_won)::DECIMAL(25,2)
               AS won_revenue,
           (SELECT count(*) FROM raw_tasks WHERE owner_id = u.id AND status = 'Completed') AS completed_tasks
    FROM raw_users u
)
SELECT *, (SELECT 1 + count(*) FROM scores better
           WHERE better.department IS NOT DISTINCT FROM s.department AND better.won_revenue > s.won_revenue)::INT
              AS department_rank
FROM scores s
"""


def _ancestry_ctes(table: str, parent_column: str) -> str:
    """Build recursive CTEs for traversing a hierarchy.

    ``ancestry`` pairs each node with itself and all its ancestors. ``rooted`` holds the nodes reachable from a root.
    """
    return f"""
    WITH RECURSIVE links AS (SELECT n.id, p.id AS parent FROM {table} n LEFT JOIN {table} p ON p.id = n.{parent_column}),
    ancestry(id, above) AS (
        SELECT id, id FROM links
        UNION SELECT a.id, l.parent FROM ancestry a JOIN links l ON l.id = a.above WHERE l.parent IS NOT NULL
    ),
    rooted(id, root, depth) AS (
        SELECT id, id, 0 FROM links WHERE parent IS NULL
        UNION ALL SELECT l.id, r.root, r.depth + 1 FROM rooted r JOIN links l ON l.parent = r.id
    )"""


MANAGER_ROLLUP = f"""
{_ancestry_ctes("raw_users", "manager_id")}
SELECT above AS user_id, root AS top_user_id, depth, count(DISTINCT a.id) AS team_size, count(d.id) AS team_deals,
       coalesce(sum(amount) FILTER (is_won), 0)::DECIMAL(25,2) AS team_won_revenue
FROM ancestry a LEFT JOIN rooted r ON r.id = a.above LEFT JOIN raw_opportunities d ON d.owner_id = a.id
GROUP BY ALL
"""

REP_MONTH_ACTIVITY_GRID = """
WITH grid AS (
    SELECT id AS user_id,
           unnest((SELECT generate_series(date_trunc('month', min(activity_date)), max(activity_date), INTERVAL 1 MONTH)
                   FROM raw_tasks))::DATE AS month_start
    FROM raw_users
)
SELECT user_id, month_start, (dense_rank() OVER (ORDER BY month_start))::INT AS month_number, count(t.id) AS task_count,
       count(*) FILTER (status = 'Completed') AS completed_tasks
FROM grid LEFT JOIN raw_tasks t ON owner_id = user_id AND date_trunc('month', activity_date) = month_start
GROUP BY user_id, month_start
"""

ACTIVITY_WIN_CORRELATION = """
WITH types AS (SELECT unnest(['Call', 'Email', 'Meeting', 'Demo', 'Follow-up', 'Other']) AS task_type),
counts AS (
    SELECT task_type, d.id, is_won, count(t.id) AS tasks
    FROM types
    LEFT JOIN raw_opportunities d ON is_closed AND is_won IS NOT NULL AND close_date IS NOT NULL
    LEFT JOIN raw_tasks t ON t.what_id = d.id AND t.type = task_type AND activity_date <= close_date
    GROUP BY ALL
)
SELECT task_type, count(id) AS deal_count, count(*) FILTER (tasks > 0) AS deals_with_activity,
       avg(tasks) FILTER (is_won) AS avg_tasks_won, avg(tasks) FILTER (NOT is_won) AS avg_tasks_lost,
       if(count(DISTINCT tasks) > 1 AND count(DISTINCT is_won) > 1, corr(tasks, is_won::INT), NULL) AS correlation
FROM counts GROUP BY task_type
"""

STALLED_OPEN_DEALS = """
SELECT * FROM (
    SELECT d.id AS opportunity_id, d.owner_id AS owner_user_id, stage_name, amount, close_date,
           max(activity_date) AS last_activity_date,
           (DATE '2025-01-01' - coalesce(max(activity_date), d.created_date::DATE))::INT AS days_idle,
           if(close_date < DATE '2025-01-01', DATE '2025-01-01' - close_date, 0)::INT AS days_overdue
    FROM raw_opportunities d
    LEFT JOIN raw_tasks t ON what_id = d.id AND status = 'Completed' AND activity_date <= DATE '2025-01-01'
    WHERE NOT is_closed GROUP BY d.id, d.owner_id, stage_name, amount, close_date, d.created_date
) WHERE days_overdue > 0 OR days_idle > 90
"""

CAMPAIGN_ROI = f"""
SELECT campaign_id, campaign_name, campaign_type, campaign_status, start_date, end_date, campaign_duration_days,
       total_members, responded_members, response_rate, budgeted_cost, actual_cost, expected_revenue,
       expected_revenue - actual_cost AS expected_profit, {percent("expected_profit", "actual_cost")} AS roi_percent,
       {ratio("actual_cost", "total_members")} AS cost_per_member,
       {ratio("actual_cost", "responded_members")} AS cost_per_response, performance_category,
       actual_cost - budgeted_cost AS budget_variance,
       {percent("budget_variance", "budgeted_cost")} AS budget_variance_pct
FROM ({DIM_CAMPAIGNS}) WHERE actual_cost > 0 ORDER BY roi_percent DESC NULLS LAST, campaign_id
"""

CAMPAIGN_HIERARCHY_ROLLUP = f"""
{_ancestry_ctes("raw_campaigns", "parent_id")},
own AS (
    SELECT c.id, actual_cost, count(m.id) AS members, count(*) FILTER (has_responded) AS responses
    FROM raw_campaigns c LEFT JOIN raw_campaign_members m ON m.campaign_id = c.id GROUP BY ALL
)
SELECT above AS campaign_id, root AS root_campaign_id, depth, count(*) AS family_size,
       coalesce(sum(actual_cost), 0)::DECIMAL(25,2) AS family_cost, sum(members)::BIGINT AS family_members,
       sum(responses)::BIGINT AS family_responses
FROM ancestry a JOIN own ON own.id = a.id LEFT JOIN rooted r ON r.id = a.above
GROUP BY ALL
"""

CAMPAIGN_LAST_TOUCH_REVENUE = """
SELECT campaign_id, count(*) AS won_deals, count(DISTINCT account_id) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(25,2) AS won_revenue
FROM (
    SELECT d.account_id, amount, touch.campaign_id
    FROM raw_opportunities d
    LEFT JOIN (SELECT c.account_id, m.campaign_id, m.created_date
               FROM raw_campaign_members m JOIN raw_contacts c ON c.id = m.contact_id
               WHERE has_responded AND campaign_id IS NOT NULL) touch
           ON touch.account_id = d.account_id AND touch.created_date <= d.created_date
    WHERE is_won
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY touch.created_date DESC, touch.campaign_id) = 1
)
GROUP BY campaign_id
"""

LEAD_CONVERSION_FUNNEL = f"""
SELECT date_trunc('month', l.created_date)::DATE AS cohort_month, l.lead_source, count(*) AS lead_count,
       count(*) FILTER (l.id IN (SELECT lead_id FROM raw_campaign_members WHERE has_responded)) AS responded_leads,
       count(*) FILTER (is_converted) AS converted_leads, count(d.id) AS leads_with_deal,
       count(*) FILTER (is_won) AS leads_won, {percent("converted_leads", "lead_count")} AS conversion_pct,
       avg(converted_date - l.created_date::DATE) FILTER (is_converted) AS avg_days_to_convert
FROM raw_leads l LEFT JOIN raw_opportunities d ON d.id = converted_opportunity_id AND is_converted
GROUP BY cohort_month, l.lead_source
"""

AUDIENCE_OVERLAP = """
WITH marketing AS (SELECT contact_id FROM raw_campaign_members WHERE has_responded AND contact_id IS NOT NULL),
sales AS (SELECT who_id AS contact_id FROM raw_tasks WHERE status = 'Completed' AND who_id IS NOT NULL)
SELECT contact_id, 'both' AS segment FROM (FROM marketing INTERSECT FROM sales)
UNION ALL SELECT contact_id, 'marketing_only' FROM (FROM marketing EXCEPT FROM sales)
UNION ALL SELECT contact_id, 'sales_only' FROM (FROM sales EXCEPT FROM marketing)
"""

DEAL_DATE_ARITHMETIC = """
SELECT id AS opportunity_id, year(close_date) - year(created_date) AS years_crossed,
       4 * years_crossed + quarter(close_date) - quarter(created_date) AS quarters_crossed,
       12 * years_crossed + month(close_date) - month(created_date) AS months_crossed,
       (close_date - created_date::DATE - dayofweek(close_date) + dayofweek(created_date)) // 7 AS weeks_crossed,
       close_date - created_date::DATE AS days_crossed, 24 * days_crossed - hour(created_date) AS hours_crossed,
       date_trunc('week', created_date)::DATE AS created_week,
       date_trunc('quarter', close_date)::DATE AS close_quarter_start,
       last_day(close_date) AS close_month_end, last_day(close_quarter_start + INTERVAL 2 MONTH) AS close_quarter_end,
       created_date + INTERVAL 1 MONTH AS follow_up_at, (close_date + INTERVAL 1 YEAR)::DATE AS renewal_date,
       make_date(year(close_date) - (month(close_date) = 1)::INT, 2, 1) AS fiscal_year_start
FROM raw_opportunities
"""

LEAD_TEXT_FIELDS = """
SELECT id AS lead_id, length(description)::INT AS description_length, strpos(email, '@')::INT AS at_position,
       if(email IS NULL, NULL, coalesce(string_split(email, '@')[2], '')) AS email_domain,
       string_split(email, '.')[-1] AS email_suffix, md5(email) AS email_hash,
       regexp_replace(phone, '[ .-]', '', 'g') AS phone_compact, right(phone_compact, 4) AS phone_ending,
       if(postal_code SIMILAR TO '[0-9]{1,9}', try_cast(postal_code AS INT), NULL) AS postal_number,
       is_converted::VARCHAR AS converted_text
FROM raw_leads
"""

# Exact results used to check the accuracy of the two approximate reports.
EXACT_CAMPAIGN_REACH = """
SELECT CASE grouping(campaign_type, quarter_start) WHEN 0 THEN 'quarter' WHEN 1 THEN 'type' ELSE 'total' END AS grain,
       campaign_type, quarter_start, count(*) AS member_count, count(DISTINCT person) AS people_reached
FROM (
    SELECT c.type AS campaign_type, date_trunc('quarter', m.created_date)::DATE AS quarter_start,
           coalesce(contact_id, lead_id) AS person
    FROM raw_campaign_members m LEFT JOIN raw_campaigns c ON c.id = m.campaign_id
)
WHERE person IS NOT NULL GROUP BY ROLLUP (campaign_type, quarter_start) HAVING count(*) > 0
"""

SORTED_AMOUNTS_BY_INDUSTRY = """
SELECT industry, list(amount ORDER BY amount) AS amounts
FROM raw_opportunities d LEFT JOIN raw_accounts a ON a.id = d.account_id
WHERE amount IS NOT NULL GROUP BY industry
"""
