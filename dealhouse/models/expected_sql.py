"""Independent DuckDB reference queries that compute each model's expected output from the raw tables."""

from dealhouse.functions.expected_sql import WEIGHTED_AMOUNT, percent, ratio

STG_USERS = "SELECT * RENAME (id AS user_id, name AS user_name, manager_id AS manager_user_id) FROM raw_users"

STG_ACCOUNTS = """
SELECT * RENAME (id AS account_id, name AS account_name, type AS account_type, owner_id AS owner_user_id)
FROM raw_accounts
"""

STG_CONTACTS = """
SELECT id AS contact_id, account_id, owner_id AS owner_user_id, first_name, last_name,
       first_name || ' ' || last_name AS full_name, email, phone, title, department, lead_source, created_date,
       loaded_at
FROM raw_contacts
"""

STG_LEADS = """
SELECT id AS lead_id, owner_id AS owner_user_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       * EXCLUDE (id, owner_id, first_name, last_name, description)
           RENAME (status AS lead_status, rating AS lead_rating)
FROM raw_leads
"""

STG_CAMPAIGNS = """
SELECT * RENAME (id AS campaign_id, name AS campaign_name, type AS campaign_type, status AS campaign_status,
                 parent_id AS parent_campaign_id, owner_id AS owner_user_id)
FROM raw_campaigns
"""

STG_CAMPAIGN_MEMBERS = "SELECT * RENAME (id AS campaign_member_id, status AS member_status) FROM raw_campaign_members"

STG_PRODUCTS = """
SELECT * RENAME (id AS product_id, name AS product_name, family AS product_family, description AS product_description)
FROM raw_products
"""

STG_OPPORTUNITIES = """
SELECT * RENAME (id AS opportunity_id, name AS opportunity_name, type AS opportunity_type, owner_id AS owner_user_id)
FROM raw_opportunities
"""

STG_TASKS = """
SELECT * RENAME (id AS task_id, who_id AS contact_id, what_id AS related_to_id, owner_id AS owner_user_id,
                 type AS task_type, status AS task_status, priority AS task_priority)
FROM raw_tasks
"""

OPPORTUNITIES_ENHANCED = f"""
SELECT d.id AS opportunity_id, d.name AS opportunity_name, stage_name, amount, probability, close_date, is_closed,
       is_won, lead_source, d.type AS opportunity_type, d.created_date AS opportunity_created_date, d.loaded_at,
       a.id AS account_id, a.name AS account_name, industry, a.type AS account_type,
       u.id AS owner_user_id, u.name AS owner_name, u.email AS owner_email, u.department AS owner_department,
       (DATE '2025-07-01' - d.created_date::DATE)::INT AS deal_age_days,
       (close_date - d.created_date::DATE)::INT AS sales_cycle_days,
       {WEIGHTED_AMOUNT} AS expected_revenue,
       coalesce(phase, 'Unknown') AS stage_category,
       if(is_won, 'Won', if(is_closed AND NOT is_won, 'Lost', if(NOT is_closed, 'Open', 'Unknown'))) AS deal_status
FROM raw_opportunities d
LEFT JOIN raw_accounts a ON a.id = d.account_id
LEFT JOIN raw_users u ON u.id = d.owner_id
LEFT JOIN (VALUES ('Early', ['Prospecting', 'Qualification']),
                  ('Middle', ['Needs Analysis', 'Value Proposition', 'Proposal/Price Quote']),
                  ('Late', ['Negotiation/Review', 'Closed Won', 'Closed Lost'])) phases(phase, stages)
       ON list_contains(stages, stage_name)
"""

CONTACTS_ENRICHED = f"""
SELECT c.id AS contact_id, first_name, last_name, email, phone, title, department, lead_source,
       c.created_date AS contact_created_date, c.loaded_at,
       a.id AS account_id, a.name AS account_name, industry, a.type AS account_type, activity.*, buying.*,
       {percent("completed_tasks", "total_tasks", "0")} AS task_completion_rate,
       {percent("won_opportunities", "total_opportunities", "0")} AS win_rate,
       (DATE '2025-07-01' - c.created_date::DATE)::INT AS contact_age_days,
       (DATE '2025-07-01' - last_activity_date)::INT AS days_since_last_activity,
       CASE WHEN total_tasks >= 10 AND total_opportunities >= 3 THEN 'High'
            WHEN total_tasks >= 5 AND total_opportunities >= 1 THEN 'Medium' ELSE 'Low' END AS engagement_level
FROM raw_contacts c
LEFT JOIN raw_accounts a ON a.id = c.account_id,
LATERAL (
    SELECT count(*) AS total_tasks, count(*) FILTER (status = 'Completed') AS completed_tasks,
           count(*) FILTER (t.type = 'Call') AS call_tasks, count(*) FILTER (t.type = 'Email') AS email_tasks,
           max(activity_date) AS last_activity_date,
           coalesce(sum(call_duration_in_seconds), 0)::BIGINT AS total_call_duration_seconds
    FROM raw_tasks t WHERE t.who_id = c.id
) activity,
LATERAL (
    SELECT count(*) AS total_opportunities, count(*) FILTER (is_won) AS won_opportunities,
           count(*) FILTER (is_closed AND NOT is_won) AS lost_opportunities,
           coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_opportunity_value,
           coalesce(sum(amount) FILTER (is_won), 0)::DECIMAL(25,2) AS won_opportunity_value,
           max(close_date) AS most_recent_close_date
    FROM raw_opportunities d WHERE d.account_id = c.account_id
) buying
"""

CAMPAIGN_PERFORMANCE = f"""
SELECT id AS campaign_id, name AS campaign_name, type AS campaign_type, status AS campaign_status, start_date, end_date,
       expected_revenue, budgeted_cost, actual_cost, number_sent, is_active, created_date AS campaign_created_date,
       loaded_at, membership.*,
       {percent("responded_members", "total_members", "0")} AS response_rate,
       {percent("total_members", "number_sent", "0")} AS member_to_sent_ratio,
       {ratio("actual_cost", "total_members", "0")} AS cost_per_member,
       {ratio("actual_cost", "responded_members", "0")} AS cost_per_response,
       {percent("expected_revenue - actual_cost", "actual_cost", "0")} AS expected_roi_percent,
       (end_date - start_date)::INT AS campaign_duration_days,
       (DATE '2025-07-01' - start_date)::INT AS days_since_start,
       CASE WHEN responded_members = 0 THEN 'No Response' WHEN response_rate >= 20 THEN 'High Performance'
            WHEN response_rate >= 10 THEN 'Medium Performance' ELSE 'Low Performance' END AS performance_category
FROM raw_campaigns c,
LATERAL (
    SELECT count(*) AS total_members, count(*) FILTER (has_responded) AS responded_members,
           count(contact_id) AS contact_members, count(lead_id) AS lead_members,
           max(m.created_date) AS most_recent_member_date
    FROM raw_campaign_members m WHERE m.campaign_id = c.id
) membership
"""

DIM_ACCOUNTS = f"""
SELECT account_id, account_name, industry, account_type, owner_user_id, created_date, loaded_at FROM ({STG_ACCOUNTS})
"""

DIM_CONTACTS = f"""
SELECT contact_id, first_name, last_name, email, phone, title, department, lead_source, account_id, account_name,
       industry, account_type, total_tasks, completed_tasks, total_opportunities, won_opportunities, engagement_level,
       contact_created_date, loaded_at
FROM ({CONTACTS_ENRICHED})
"""

DIM_PRODUCTS = STG_PRODUCTS

DIM_DATE = """
SELECT date_day, year(date_day)::INT AS year, quarter(date_day)::INT AS quarter, month(date_day)::INT AS month,
       week(date_day)::INT AS week_of_year, day(date_day)::INT AS day_of_month, dayofweek(date_day)::INT AS day_of_week,
       dayofyear(date_day)::INT AS day_of_year, strftime(date_day, '%Y-%m') AS year_month,
       year(date_day) || '-' || quarter(date_day) AS year_quarter,
       rpad(monthname(date_day), 9, ' ') AS month_name, rpad(dayname(date_day), 9, ' ') AS day_name,
       isodow(date_day) <= 5 AS is_weekday, isodow(date_day) > 5 AS is_weekend,
       (year(date_day) - (month(date_day) = 1)::INT)::INT AS fiscal_year,
       strftime(date_day, '%m-%d') IN ('03-31', '06-30', '09-30', '12-31') AS is_quarter_end,
       day(date_day + 1) = 1 AS is_month_end
FROM (SELECT DATE '2022-01-01' + range::INT AS date_day FROM range(1826))
"""

DIM_CAMPAIGNS = f"""
SELECT campaign_id, campaign_name, campaign_type, campaign_status, is_active, budgeted_cost, actual_cost,
       expected_revenue, total_members, responded_members, response_rate, performance_category, start_date, end_date,
       campaign_duration_days, campaign_created_date, loaded_at
FROM ({CAMPAIGN_PERFORMANCE})
"""

FCT_OPPORTUNITIES = f"""
SELECT opportunity_id, account_id, owner_user_id, close_date AS date_key, opportunity_name, stage_name, stage_category,
       deal_status, lead_source, opportunity_type, amount, probability, expected_revenue, deal_age_days,
       sales_cycle_days, is_closed, is_won, opportunity_created_date, loaded_at
FROM ({OPPORTUNITIES_ENHANCED})
"""

FCT_CAMPAIGN_MEMBERS = """
SELECT id AS campaign_member_id, campaign_id, contact_id, lead_id, created_date::DATE AS date_key,
       status AS member_status, (has_responded IS TRUE)::INT AS responded_count, 1 AS member_count, has_responded,
       created_date, last_modified_date, loaded_at
FROM raw_campaign_members
"""

FCT_ACTIVITIES = """
SELECT t.id AS activity_id,
       if(a.id IS NOT NULL, 'account', if(d.id IS NOT NULL, 'opportunity', 'none')) AS related_type,
       coalesce(a.id, d.account_id) AS account_id, if(a.id IS NULL, d.id, NULL) AS opportunity_id,
       who_id AS contact_id, t.owner_id AS owner_user_id, strftime(activity_date, '%Y%m%d')::INT AS activity_date_key,
       t.type AS activity_type, subject, status, priority, trunc(call_duration_in_seconds / 60)::INT AS duration_minutes
FROM raw_tasks t
LEFT JOIN raw_accounts a ON a.id = t.what_id
LEFT JOIN raw_opportunities d ON d.id = t.what_id
"""

SURROGATE_KEYED_DEALS = """
SELECT d.id AS opportunity_id, row_number() OVER (ORDER BY d.id) AS opportunity_key, account_key, owner_user_key,
       strftime(created_date, '%Y%m%d')::INT AS created_date_key, strftime(close_date, '%Y%m%d')::INT AS close_date_key,
       (close_date - created_date::DATE)::INT AS days_to_close, amount
FROM raw_opportunities d
LEFT JOIN (SELECT id, row_number() OVER (ORDER BY id) AS account_key FROM raw_accounts) a ON a.id = d.account_id
LEFT JOIN (SELECT id, row_number() OVER (ORDER BY id) AS owner_user_key FROM raw_users) u ON u.id = d.owner_id
"""

CUSTOM_CODE_MODEL = f"""
SELECT * EXCLUDE (overall), {percent("won_revenue", "overall")} AS revenue_share_pct
FROM (
    SELECT a.id AS account_id, a.name AS account_name, industry, count(d.id) AS won_deals,
           coalesce(sum(amount), 0)::DECIMAL(25,2) AS won_revenue,
           (SELECT sum(amount) FROM raw_opportunities WHERE is_won AND account_id IS NOT NULL) AS overall
    FROM raw_accounts a LEFT JOIN raw_opportunities d ON d.account_id = a.id AND d.is_won
    GROUP BY a.id, a.name, industry
)
"""

CONTACT_DEAL_INVOLVEMENT = f"""
WITH links(contact_id, deal_id) AS (
    SELECT who_id, what_id FROM raw_tasks
    UNION SELECT converted_contact_id, converted_opportunity_id FROM raw_leads WHERE is_converted
)
SELECT c.id AS contact_id, count(d.id) AS total_opportunities, count(*) FILTER (is_won) AS won_opportunities,
       count(*) FILTER (is_closed AND NOT is_won) AS lost_opportunities,
       coalesce(sum(amount), 0)::DECIMAL(25,2) AS total_opportunity_value,
       coalesce(sum(amount) FILTER (is_won), 0)::DECIMAL(25,2) AS won_opportunity_value,
       max(close_date) AS most_recent_close_date, {percent("won_opportunities", "total_opportunities", "0")} AS win_rate
FROM raw_contacts c LEFT JOIN links ON contact_id = c.id LEFT JOIN raw_opportunities d ON d.id = deal_id
GROUP BY c.id
"""
