"""Expected results of the history queries, implemented independently in DuckDB SQL over the same tables."""

from dealhouse.functions.expected_sql import WEIGHTED_AMOUNT, percent
from dealhouse.loading.expected_sql import build_state_ctes
from dealhouse.sources.objects import ACCOUNTS, CONTACTS, OPPORTUNITIES


def _snapshot_inputs_cte(object_name: str) -> str:
    """Build the ``runs`` and ``seen`` CTEs, which give the object's table as of each of the three snapshot runs."""
    return f"""
    runs(run, stamp, horizon) AS (VALUES (1, TIMESTAMP '2025-01-01', TIMESTAMP '-infinity'),
                                         (2, TIMESTAMP '2025-04-01', TIMESTAMP '2025-04-01'),
                                         (3, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')),
    seen AS (
        SELECT * FROM runs JOIN {object_name}_states ON load_rank = 0 OR loaded_at < horizon
        QUALIFY load_rank = max(load_rank) OVER (PARTITION BY run, id)
    )"""


SNAPSHOT_ACCOUNTS_BY_TIMESTAMP = f"""
{build_state_ctes(ACCOUNTS)}, {_snapshot_inputs_cte("accounts")},
opened AS (
    SELECT * FROM seen
    WINDOW earlier AS (PARTITION BY id ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0 OR (first_value(last_modified_date) OVER earlier IS NOT NULL
                                          AND last_modified_date > max(last_modified_date) OVER earlier)
)
SELECT id AS account_id, last_modified_date AS valid_from,
       lead(last_modified_date) OVER (PARTITION BY id ORDER BY run) AS valid_to,
       md5(concat(id, '|', strftime(last_modified_date, '%Y-%m-%d %H:%M:%S'))) AS scd_id,
       name AS account_name, industry, type AS account_type, owner_id AS owner_user_id
FROM opened
"""

SNAPSHOT_CONTACTS_BY_CHECK = f"""
{build_state_ctes(CONTACTS)}, {_snapshot_inputs_cte("contacts")},
opened AS (
    SELECT *, [account_id, email, title, department] AS checked FROM seen
    QUALIFY checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY id ORDER BY run)
)
SELECT id AS contact_id, stamp AS valid_from,
       lead(stamp, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY id ORDER BY run) AS valid_to,
       account_id, email, title, department, owner_id
FROM opened
"""

SNAPSHOT_HARD_DELETES = f"""
{build_state_ctes(ACCOUNTS)}, {_snapshot_inputs_cte("accounts")},
turns AS (
    SELECT id, stamp, owner_id, if(type = 'Customer', [owner_id], NULL) AS listed FROM seen
    QUALIFY listed IS DISTINCT FROM lag(listed) OVER (PARTITION BY id ORDER BY run)
),
spans AS (
    SELECT id AS account_id, stamp AS valid_from, lead(stamp) OVER account AS valid_to,
           if(listed IS NULL, lag(owner_id) OVER account, owner_id) AS owner_id, listed IS NULL AS is_deleted
    FROM turns WINDOW account AS (PARTITION BY id ORDER BY stamp)
)
SELECT 'new_record' AS mode, * FROM spans UNION ALL SELECT 'invalidate', * FROM spans WHERE NOT is_deleted
"""

SNAPSHOT_CHANGE_SET = f"""
{build_state_ctes(OPPORTUNITIES)},
history AS (SELECT id, stage_name, amount, close_date FROM raw_opportunities WHERE NOT is_closed),
source AS (SELECT id, stage_name, amount, close_date FROM opportunities_current WHERE NOT is_closed),
fresh AS (FROM source EXCEPT FROM history)
SELECT id AS opportunity_id, change_type, stage_name, amount, close_date, TIMESTAMP '2025-07-01' AS changed_at
FROM (SELECT *, 'insert' AS change_type FROM fresh
      UNION ALL SELECT *, 'update' FROM fresh SEMI JOIN history USING (id)
      UNION ALL SELECT id, NULL, NULL, NULL, 'delete' FROM history ANTI JOIN source USING (id))
"""

ACCOUNT_HISTORY_BACKFILL = f"""
{build_state_ctes(ACCOUNTS)},
opened AS (
    SELECT *, [industry, type, billing_state] AS tracked FROM accounts_dated
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY last_modified_date)
)
SELECT id AS account_id, (row_number() OVER account)::INT AS version_number, industry, type AS account_type,
       billing_state, last_modified_date AS valid_from, lead(last_modified_date) OVER account AS valid_to,
       valid_to IS NULL AS is_current
FROM opened WINDOW account AS (PARTITION BY id ORDER BY last_modified_date)
"""

DEALS_WITH_ACCOUNT_AT_CLOSE = f"""
{build_state_ctes(OPPORTUNITIES, ACCOUNTS)}
SELECT d.id AS opportunity_id, account_id, close_date, amount, is_won, industry AS industry_at_close,
       a.type AS account_type_at_close, a.last_modified_date AS state_time,
       (a.last_modified_date::DATE > close_date) IS TRUE AS is_backdated
FROM opportunities_current d LEFT JOIN accounts_dated a ON a.id = account_id AND close_date IS NOT NULL
WHERE is_closed
QUALIFY row_number() OVER (PARTITION BY d.id
                           ORDER BY if(is_backdated, NULL, state_time) DESC NULLS LAST, state_time) = 1
"""

# Each deal's end-of-day state for every day in the first half of 2025.
_DEAL_DAYS_CTES = f"""
{build_state_ctes(OPPORTUNITIES)},
days AS (SELECT DATE '2025-01-01' + range::INT AS day FROM range(181)),
deal_days AS (
    SELECT * FROM days JOIN opportunities_dated ON last_modified_date::DATE <= day
    QUALIFY last_modified_date = max(last_modified_date) OVER (PARTITION BY id, day)
)"""

FCT_OPPORTUNITY_HISTORY = f"""
{_DEAL_DAYS_CTES}
SELECT id AS opportunity_id, day AS snapshot_date, stage_name, amount, {WEIGHTED_AMOUNT} AS expected_revenue, close_date,
       is_closed
FROM deal_days WHERE NOT is_closed OR last_modified_date::DATE = day
"""

OPEN_DEALS_WEEKLY_TREND = f"""
{_DEAL_DAYS_CTES},
weeks AS (
    SELECT days.day AS week_end, count(id) AS open_deals, coalesce(sum(amount), 0)::DECIMAL(25,2) AS open_value,
           coalesce(sum({WEIGHTED_AMOUNT}), 0)::DECIMAL(29,4) AS expected_revenue,
           lag(open_value) OVER (ORDER BY days.day) AS earlier
    FROM days LEFT JOIN deal_days d ON d.day = days.day AND NOT is_closed
    WHERE dayname(days.day) = 'Sunday' GROUP BY days.day
)
SELECT * EXCLUDE (earlier), (open_value - earlier)::DECIMAL(25,2) AS value_change,
       {percent("open_value - earlier", "earlier")} AS value_change_pct
FROM weeks
"""

OPEN_VALUE_WATERFALL = f"""
{build_state_ctes(OPPORTUNITIES)},
states AS (SELECT *, if(is_closed = false, coalesce(amount, 0), 0) AS value FROM opportunities_dated),
weeks AS (SELECT DISTINCT id, date_trunc('week', last_modified_date)::DATE + 6 AS week_end FROM states),
moves AS (
    SELECT week_end, n.value - coalesce(b.value, 0) AS change,
           CASE WHEN n.is_closed = false THEN
                    CASE WHEN b.id IS NULL THEN 'added' WHEN b.is_closed IS NOT FALSE THEN 'reopened'
                         WHEN change > 0 THEN 'increased' WHEN change < 0 THEN 'decreased' END
                WHEN b.is_closed = false THEN
                    CASE WHEN n.is_won THEN 'won' WHEN n.is_closed AND NOT n.is_won THEN 'lost' ELSE 'unknown' END
           END AS movement
    FROM weeks w
    ASOF JOIN states n ON n.id = w.id AND (week_end + 1)::TIMESTAMP > n.last_modified_date
    ASOF LEFT JOIN states b ON b.id = w.id AND (week_end - 6)::TIMESTAMP > b.last_modified_date
)
SELECT week_end, movement, count(*) AS deal_count, sum(change)::DECIMAL(25,2) AS value_change
FROM moves WHERE movement IS NOT NULL GROUP BY ALL
"""

DEAL_STAGE_DURATIONS = f"""
{build_state_ctes(OPPORTUNITIES)},
entered AS (
    SELECT * FROM opportunities_dated
    QUALIFY [stage_name] IS DISTINCT FROM lag([stage_name]) OVER (PARTITION BY id ORDER BY last_modified_date)
)
SELECT id AS opportunity_id, (row_number() OVER deal)::INT AS stay_number, stage_name, last_modified_date AS entered_at,
       lead(last_modified_date) OVER deal AS left_at, lead(stage_name) OVER deal AS next_stage,
       (coalesce(left_at::DATE, DATE '2025-07-01') - entered_at::DATE)::INT AS days_in_stage
FROM entered WINDOW deal AS (PARTITION BY id ORDER BY last_modified_date)
"""

STAGE_CONVERSION_RATES = f"""
SELECT stage_name, next_stage, count(*) AS moves, avg(days_in_stage) AS avg_days_in_stage,
       {percent("moves", "exits")} AS share_of_exits_pct
FROM (SELECT *, count(*) OVER (PARTITION BY stage_name) AS exits
      FROM ({DEAL_STAGE_DURATIONS}) WHERE left_at IS NOT NULL)
GROUP BY stage_name, next_stage, exits
"""

CLOSE_DATE_SLIPPAGE = f"""
{build_state_ctes(OPPORTUNITIES)}
SELECT id AS opportunity_id, plans[1] AS first_close_date, plans[-1] AS last_close_date,
       len([n FOR n IN range(1, len(plans)) IF plans[n + 1] > plans[n]]) AS times_pushed,
       len([n FOR n IN range(1, len(plans)) IF plans[n + 1] < plans[n]]) AS times_pulled,
       plans[-1] - plans[1] AS days_slipped
FROM (SELECT id, list(close_date ORDER BY last_modified_date) AS plans
      FROM opportunities_dated WHERE close_date IS NOT NULL GROUP BY id HAVING count(DISTINCT close_date) > 1)
"""
