"""Independent DuckDB SQL reference implementations of the loading queries, over the same tables."""

from dealhouse.functions.numbers import MONEY
from dealhouse.sources.objects import (
    BOOLEAN,
    DATE,
    INT,
    LEADS,
    OBJECTS,
    OPPORTUNITIES,
    TEXT,
    TIMESTAMP,
    CrmObject,
    field_name,
)

_DUCKDB_TYPES = {TEXT: "VARCHAR", TIMESTAMP: "TIMESTAMP"}

_EXPECTED_FIELDS = ", ".join(
    f"('{crm_object.name}', '{field}', '{data_type}')"
    for crm_object in OBJECTS
    for field, data_type in crm_object.fields.items()
)

# CTEs for the readable files, their records, and each file's validation result.
PARSED_EXTRACTS = f"""
expected_fields(object_name, field, type) AS (VALUES {_EXPECTED_FIELDS}),
documents AS MATERIALIZED (
    SELECT file_id, object_name, delivered_at, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM extract_files
),
readable AS MATERIALIZED (
    SELECT file_id, object_name, delivered_at, coalesce(json_extract(document, '$.records[*]'), []) AS items
    FROM documents
    WHERE json_type(document) = 'OBJECT'
      AND coalesce(json_type(document, '$.records'), 'NULL') IN ('NULL', 'ARRAY')
      AND list_has_all(['OBJECT'], json_type(document, '$.records[*]'))
),
records AS MATERIALIZED (
    SELECT file_id, object_name, delivered_at, unnest(range(len(items))) AS position, unnest(items) AS record
    FROM readable
),
cells AS (
    SELECT file_id, object_name, position, field, type, json_type(record, '$.' || field) AS kind,
           nullif(nullif(json_extract_string(record, '$.' || field), ''), 'null') AS text
    FROM records JOIN expected_fields USING (object_name)
),
record_faults AS (
    SELECT file_id,
           bool_or(field = 'Id' AND text IS NULL) AS missing_id,
           bool_or(text IS NOT NULL AND NOT CASE type
               WHEN '{TEXT}' THEN kind NOT IN ('OBJECT', 'ARRAY')
               WHEN '{BOOLEAN}' THEN text IN ('true', 'false')
               WHEN '{INT}' THEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS INT) IS NOT NULL
               WHEN '{MONEY}' THEN text SIMILAR TO '-?[0-9]{{1,13}}([.][0-9]+)?'
                                   AND try_cast(text AS {MONEY}) IS NOT NULL
               WHEN '{DATE}' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') IS NOT DISTINCT FROM text
               ELSE strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') IS NOT DISTINCT FROM text
           END) AS bad_value,
           object_name = 'campaign_members'
               AND count(text) FILTER (field IN ('LeadId', 'ContactId')) != 1 AS member_rule
    FROM cells GROUP BY file_id, object_name, position
),
verdicts AS MATERIALIZED (
    SELECT f.file_id, f.object_name, f.delivered_at,
           CASE WHEN f.object_name NOT IN (SELECT object_name FROM expected_fields) THEN 'unknown_object'
                WHEN f.file_id NOT IN (SELECT file_id FROM readable) THEN 'unreadable'
                WHEN r.file_id IS NULL THEN 'empty'
                WHEN r.missing_id THEN 'missing_id'
                WHEN r.bad_value THEN 'bad_value'
                WHEN r.member_rule THEN 'member_rule'
                ELSE 'accepted' END AS status,
           coalesce(r.records, 0) AS records, coalesce(r.bad, 0) AS bad
    FROM extract_files f LEFT JOIN (
        SELECT file_id, count(*) AS records, count(*) FILTER (missing_id OR bad_value OR member_rule) AS bad,
               bool_or(missing_id) AS missing_id, bool_or(bad_value) AS bad_value, bool_or(member_rule) AS member_rule
        FROM record_faults GROUP BY file_id
    ) r ON r.file_id = f.file_id
),
accepted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY delivered_at, file_id, position) AS load_rank
    FROM records WHERE file_id IN (SELECT file_id FROM verdicts WHERE status = 'accepted')
)"""


def build_state_ctes(*objects: CrmObject) -> str:
    """Build a WITH clause with CTEs for each object. For ``leads``, these are ``leads_delivered``, ``leads_states``
    (raw rows and delivered records), ``leads_current`` and, if it has ``last_modified_date``, ``leads_dated``.
    """
    ctes = [PARSED_EXTRACTS]
    for crm_object in objects:
        name = crm_object.name
        typed_columns = ", ".join(
            f"try_cast(nullif(nullif(record->>'{field_name(column)}', ''), 'null') AS {_DUCKDB_TYPES.get(data_type, data_type)})"
            f' AS "{column}"'
            for column, data_type in crm_object.columns.items()
        )
        ctes += [
            f"""{name}_delivered AS (SELECT {typed_columns}, delivered_at AS loaded_at, load_rank, record
                                     FROM accepted WHERE object_name = '{name}')""",
            f"""{name}_states AS (SELECT *, 0 AS load_rank FROM raw_{name}
                                  UNION ALL BY NAME SELECT * EXCLUDE (record) FROM {name}_delivered)""",
            f"""{name}_current AS (SELECT * FROM {name}_states
                                   QUALIFY load_rank = max(load_rank) OVER (PARTITION BY id))""",
        ]
        if "last_modified_date" in crm_object.columns:
            ctes.append(
                f"""{name}_dated AS (SELECT * FROM {name}_states WHERE last_modified_date IS NOT NULL
                    QUALIFY load_rank = max(load_rank) OVER (PARTITION BY id, last_modified_date))"""
            )
    return "WITH " + ",\n".join(ctes)


_RAW_ROWS = " UNION ALL ".join(
    f"SELECT '{crm_object.name}' AS object_name, id, loaded_at FROM {crm_object.table_name}"
    for crm_object in OBJECTS
)

LOAD_EXTRACTS = f"""
WITH {PARSED_EXTRACTS},
stored AS ({_RAW_ROWS}),
winners AS (
    SELECT object_name, record->>'Id' AS id, max(delivered_at) AS delivered_at, arg_max(file_id, load_rank) AS file_id
    FROM accepted GROUP BY ALL
)
SELECT object_name, id, coalesce(delivered_at, loaded_at) AS loaded_at, file_id AS source_file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN stored.loaded_at IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored FULL JOIN winners USING (object_name, id)
"""

LOAD_UNTIL_FAILURE = f"""
WITH {PARSED_EXTRACTS},
queue AS (
    SELECT *, status NOT IN ('accepted', 'empty') AS fails,
           count(*) FILTER (status NOT IN ('accepted', 'empty')) OVER (ORDER BY delivered_at, file_id) AS failures
    FROM verdicts WHERE status != 'unknown_object'
),
applied AS (SELECT * FROM queue WHERE failures = 0),
ids AS (
    SELECT object_name, id FROM ({_RAW_ROWS})
    UNION SELECT object_name, record->>'Id' FROM accepted WHERE file_id IN (SELECT file_id FROM applied)
)
SELECT object_name,
       (SELECT count(*) FROM applied a WHERE a.object_name = o.object_name) AS files_loaded,
       (SELECT coalesce(sum(records), 0) FROM applied a WHERE a.object_name = o.object_name)::BIGINT AS records_loaded,
       (SELECT count(*) FROM ids i WHERE i.object_name = o.object_name) AS row_count,
       (SELECT file_id FROM queue WHERE fails AND failures = 1) AS failed_file_id
FROM (SELECT DISTINCT object_name FROM expected_fields) o
"""

LOAD_NEW_DELIVERIES = f"""
WITH {PARSED_EXTRACTS},
handled AS (
    SELECT *, CASE WHEN delivered_at < '2025-04-01' AND strftime(delivered_at, '%Y-%m') != '2025-02' THEN 1
                   WHEN delivered_at < '2025-06-30' THEN 2 ELSE 3 END AS run_number
    FROM verdicts
),
states AS (
    SELECT a.object_name, record->>'Id' AS id, file_id, run_number, load_rank
    FROM accepted a JOIN handled USING (file_id)
    UNION ALL SELECT object_name, id, NULL, 0, 0 FROM ({_RAW_ROWS})
),
outcomes AS (
    SELECT file_id, id, load_rank = max(load_rank) OVER so_far AS is_held,
           min(run_number) OVER so_far < run_number AS was_known,
           count(*) OVER (PARTITION BY file_id, id) > 1 AS is_repeated
    FROM states WINDOW so_far AS (PARTITION BY object_name, id ORDER BY run_number)
)
SELECT file_id, object_name, run_number, status,
       count(*) FILTER (is_held AND NOT was_known) AS inserted_rows,
       count(*) FILTER (is_held AND was_known) AS updated_rows,
       count(*) FILTER (NOT is_held) AS superseded_records, count(DISTINCT id) FILTER (is_repeated) AS repeated_ids
FROM handled LEFT JOIN outcomes USING (file_id) GROUP BY ALL
"""

UPSERT_OPPORTUNITIES = f"{build_state_ctes(OPPORTUNITIES)} SELECT * EXCLUDE (load_rank) FROM opportunities_current"

# The formatting of record_json is unspecified, so it must be compared as JSON rather than as text.
EXTRACT_RECORDS = f"""
WITH {PARSED_EXTRACTS}
SELECT file_id, position::INT AS record_position, object_name, delivered_at,
       nullif(nullif(record->>'Id', ''), 'null') AS record_id,
       len(list_distinct(json_keys(record)))::INT AS field_count, record::VARCHAR AS record_json
FROM records
"""

EXTRACT_FILE_AUDIT = f"""
WITH {PARSED_EXTRACTS}
SELECT file_id, object_name, status,
       CASE WHEN status NOT IN ('unknown_object', 'unreadable') THEN records END AS record_count,
       CASE WHEN status NOT IN ('unknown_object', 'unreadable') THEN bad END AS bad_records
FROM verdicts
"""

EXTRACT_SCHEMA_DRIFT = f"""
WITH {PARSED_EXTRACTS},
present AS (
    SELECT object_name, file_id, delivered_at, position, unnest(json_keys(record)) AS field
    FROM records WHERE object_name IN (SELECT object_name FROM expected_fields)
),
wanted AS (
    SELECT object_name, file_id, delivered_at, position, field FROM records JOIN expected_fields USING (object_name)
)
SELECT object_name, field AS field_name, drift, count(*) AS record_count, count(DISTINCT file_id) AS file_count,
       min(delivered_at) AS first_seen, max(delivered_at) AS last_seen
FROM (SELECT *, 'unknown' AS drift FROM (FROM present EXCEPT FROM wanted)
      UNION ALL SELECT *, 'missing' FROM (FROM wanted EXCEPT FROM present))
GROUP BY ALL
"""

_EXPORTED_LEAD_COLUMNS = ", ".join(
    f"nullif(nullif({column}, ''), 'null') AS {column}" if data_type == TEXT else column
    for column, data_type in LEADS.columns.items()
)
EXPORT_EXTRACT_FILES = f"SELECT {_EXPORTED_LEAD_COLUMNS} FROM raw_leads"

WAREHOUSE_ROUND_TRIP = """
SELECT id, account_id, name, stage_name, amount, probability, close_date, is_won, created_date FROM raw_opportunities
"""
