"""Independent DuckDB reference queries that compute the expected sales operations results from the raw tables."""

ALLOCATE_LINE_ITEMS = """
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT l.id, opportunity_id, product2_id, amount, row_number() OVER (PARTITION BY d.id ORDER BY l.id) AS number,
           count(*) OVER (PARTITION BY d.id) AS last_number
    FROM raw_opportunity_line_items l JOIN raw_opportunities d ON d.id = opportunity_id WHERE amount IS NOT NULL
),
walk(opportunity_id, number, last_number, rest) AS (
    SELECT opportunity_id, number, last_number, amount FROM lines WHERE number = 1
    UNION ALL
    SELECT opportunity_id, number + 1, last_number, rest - round(rest::DECIMAL(19,2) * 0.35, 2)
    FROM walk WHERE number < last_number
),
priced AS (
    SELECT id AS line_item_id, opportunity_id, product2_id AS product_id, number::INT AS line_number,
           if(number = last_number, rest, round(rest::DECIMAL(19,2) * 0.35, 2))::DECIMAL(15,2) AS allocated_amount,
           coalesce((SELECT unit_price FROM raw_pricebook_entries e
                     WHERE e.product2_id = lines.product2_id AND unit_price > 0
                     ORDER BY loaded_at DESC, e.id DESC LIMIT 1), 10000) AS unit_price
    FROM lines NATURAL JOIN walk
)
SELECT *, greatest((allocated_amount * 100)::BIGINT // (unit_price * 100)::BIGINT, 1) AS quantity,
       (quantity * unit_price)::DECIMAL(25,2) AS total_price
FROM priced
"""

_LINKED_PEOPLE = """
WITH RECURSIVE people AS (
    SELECT 'contact' AS kind, id, email, phone, first_name, last_name, title, loaded_at FROM raw_contacts
    UNION ALL SELECT 'lead', id, email, phone, first_name, last_name, title, loaded_at FROM raw_leads
),
keys AS MATERIALIZED (
    SELECT * FROM (
        SELECT kind, id, translate(regexp_replace(email, '^ +| +$', '', 'g'),
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM people WHERE contains(email, '@')
        UNION ALL
        SELECT kind, id, regexp_replace(phone, '[^0-9]', '', 'g') AS key FROM people WHERE length(key) >= 7
    ) QUALIFY count(*) OVER (PARTITION BY key) <= 20
),
reached(kind, id, other_kind, other_id) AS (
    SELECT kind, id, kind, id FROM people
    UNION
    SELECT r.kind, r.id, far.kind, far.id
    FROM reached r JOIN keys near ON near.kind = other_kind AND near.id = other_id JOIN keys far ON far.key = near.key
)"""

DUPLICATE_PEOPLE = f"""
{_LINKED_PEOPLE}
SELECT kind AS record_type, id AS record_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

MERGE_DUPLICATE_PEOPLE = f"""
{_LINKED_PEOPLE},
ranked AS (SELECT *, row_number() OVER (ORDER BY kind, loaded_at DESC, id) AS place FROM people),
records AS (
    SELECT * FROM ranked JOIN (
        SELECT r.kind, r.id, min(place) AS master
        FROM reached r JOIN ranked o ON o.kind = other_kind AND o.id = other_id GROUP BY ALL
    ) USING (kind, id)
    LEFT JOIN (SELECT kind, id, true AS has_email FROM keys WHERE contains(key, '@')) USING (kind, id)
    LEFT JOIN (SELECT kind, id, true AS has_phone FROM keys WHERE NOT contains(key, '@')) USING (kind, id)
),
tasks AS (SELECT master FROM raw_tasks JOIN records r ON r.kind = 'contact' AND r.id = who_id),
members AS (
    SELECT coalesce(c.master, l.master) AS master, campaign_id, has_responded FROM raw_campaign_members
    LEFT JOIN records c ON c.kind = 'contact' AND c.id = contact_id
    LEFT JOIN records l ON l.kind = 'lead' AND l.id = lead_id
)
SELECT arg_min(kind, place) AS master_type, arg_min(id, place) AS master_id, arg_min(first_name, place) AS first_name,
       arg_min(last_name, place) AS last_name, arg_min(title, place) AS title,
       arg_min(email, place) FILTER (has_email) AS email, arg_min(phone, place) FILTER (has_phone) AS phone,
       count(*) FILTER (kind = 'contact') AS contact_count, count(*) FILTER (kind = 'lead') AS lead_count,
       (SELECT count(*) FROM tasks t WHERE t.master = r.master) AS task_count,
       (SELECT count(DISTINCT campaign_id) FROM members m WHERE m.master = r.master) AS campaign_count,
       (SELECT count(DISTINCT campaign_id) FROM members m WHERE m.master = r.master AND has_responded)
           AS responded_campaigns
FROM records r GROUP BY master
"""

# These queries cover only the seed-independent columns of the random sampling operations.
AUDIENCE_SLOTS = """
WITH pools AS (
    SELECT (SELECT count(*) FROM raw_contacts) AS contacts,
           (SELECT count(*) FROM raw_leads WHERE is_converted IS NOT TRUE) AS leads
),
quotas AS (
    SELECT id, contacts, leads, greatest(number_sent, 0)::BIGINT // if(status = 'Completed', 1, 2) AS base,
           least(base * CASE type WHEN 'Email' THEN 10 WHEN 'Webinar' THEN 5 ELSE 3 END // 10,
                 contacts + leads) AS quota
    FROM raw_campaigns, pools
)
SELECT id AS campaign_id, 'contact' AS member_kind,
       unnest(generate_series(1, least(quota * 7 // 10, contacts))) AS slot,
       quota
FROM quotas
UNION ALL SELECT id, 'lead', unnest(generate_series(1, least(quota - quota * 7 // 10, leads))), quota FROM quotas
"""

ACTIVITY_LINK_CHOICES = """
SELECT t.id AS task_id, what_id AS account_id,
       (SELECT count(*) FROM raw_contacts c WHERE c.account_id = what_id) AS contact_choices,
       (SELECT count(*) FROM raw_opportunities d WHERE d.account_id = what_id) AS deal_choices
FROM raw_tasks t SEMI JOIN raw_accounts a ON a.id = what_id
"""
