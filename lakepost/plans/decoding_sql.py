"""DuckDB reference queries for :mod:`lakepost.plans.decoding`."""

from lakepost.plans.common_sql import (
    JSON_MEMBERS_CTES,
    RECORD_TEXT,
    TRIAGE_CTES,
    count_where,
    fields,
    has_type,
    typed_columns,
)
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED

DECODED_RECORDS = f"""
    WITH {TRIAGE_CTES}
    SELECT delivery_id, hpan, utrnno, utrnno_mq, reqamt, {RECORD_TEXT} AS record_text
    FROM records"""

REJECTED_DELIVERIES = rf"""
    WITH {TRIAGE_CTES},
    faults AS (
        SELECT delivery_id, string_agg(name, ',' ORDER BY place) AS bad_fields
        FROM members JOIN {fields(CARD_NULLABLE)} USING (name)
        WHERE text IS NOT NULL AND NOT {has_type("value", "type")}
        GROUP BY delivery_id)
    SELECT delivery_id, queue_name,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'no_payload'
                WHEN delivery_id NOT IN (SELECT delivery_id FROM objects) THEN 'not_object'
                WHEN bad_fields IS NOT NULL THEN 'wrong_type'
                ELSE 'null_key' END AS reason,
           bad_fields, payload
    FROM triaged LEFT JOIN faults USING (delivery_id)
    WHERE outcome IN ('invalid', 'null_key')"""

REPAIRED_RECORDS = f"""
    WITH {JSON_MEMBERS_CTES},
    checked AS (
        SELECT *, NOT {has_type("value", "type")} AS wrong, value -> type AS tagged
        FROM members JOIN {fields(CARD_NULLABLE)} USING (name)
        WHERE text IS NOT NULL),
    repaired AS (
        SELECT delivery_id, name, wrong,
               CASE WHEN NOT wrong THEN text
                    WHEN json_keys(value) = [type] AND {has_type("tagged", "type")}
                    THEN tagged ->> '$'
                    WHEN NOT regexp_full_match(text, '-?[0-9]+') THEN NULL
                    WHEN type = 'string' THEN text
                    WHEN type = 'int' THEN CAST(TRY_CAST(text AS INTEGER) AS VARCHAR)
                    ELSE CAST(TRY_CAST(text AS BIGINT) AS VARCHAR) END AS text
        FROM checked)
    SELECT delivery_id, n_repaired, hpan, utrnno, plastic_id, trans_type, switch_time, reqamt,
           respcode, inst_id
    FROM (SELECT delivery_id, CAST({count_where("wrong")} AS INTEGER) AS n_repaired,
                 {typed_columns(CARD_NULLABLE)}
          FROM repaired GROUP BY delivery_id HAVING bool_and(text IS NOT NULL))
    WHERE n_repaired > 0 AND hpan <> ''"""

MISSING_FIELDS = f"""
    WITH {JSON_MEMBERS_CTES},
    lacking AS (
        SELECT delivery_id, queue_name,
               [name FOR name IN {CARD_REQUIRED.names} IF (payload ->> name) IS NULL] AS names
        FROM objects)
    SELECT delivery_id, queue_name, CAST(len(names) AS INTEGER) AS n_missing,
           array_to_string(names, ',') AS missing_fields
    FROM lacking WHERE len(names) > 0"""

KEY_FILTER_EFFECTS = f"""
    WITH {TRIAGE_CTES},
    cells AS (
        SELECT delivery_id, queue_name, unnest({CARD_NULLABLE.names}) AS name
        FROM triaged WHERE outcome <> 'invalid')
    SELECT queue_name, name AS field_name,
           {count_where("text IS NULL")} AS n_null,
           {count_where("text = ''")} AS n_empty,
           {count_where("text <> ''")} AS n_kept,
           {count_where("regexp_full_match(text, ' +')")} AS n_blank
    FROM cells LEFT JOIN members USING (delivery_id, name)
    GROUP BY ALL"""

QUEUE_SCHEMAS = f"""
    SELECT queue_name, max(n_null + n_filled) AS n_messages,
           {count_where("n_null = 0")} AS n_required,
           {count_where("n_null > 0 AND n_filled > 0")} AS n_nullable,
           CAST(json_object('type', 'record', 'name', 'message', 'fields', coalesce(
               list(if(n_null = 0, json_object('name', name, 'type', type),
                       json_object('name', name, 'type', ['null', type], 'default', NULL))
                    ORDER BY place) FILTER (n_filled > 0), [])) AS VARCHAR) AS schema_document
    FROM (SELECT *, n_empty + n_kept AS n_filled FROM ({KEY_FILTER_EFFECTS}))
    JOIN {fields(CARD_NULLABLE)} ON name = field_name
    GROUP BY queue_name"""

UNKNOWN_FIELDS = f"""
    WITH {JSON_MEMBERS_CTES}
    SELECT queue_name, name AS field_name,
           CASE WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type = 'VARCHAR' THEN 'string'
                ELSE lower(json_type) END AS json_kind,
           count(*) AS n_messages, min(received_ts) AS first_seen, max(received_ts) AS last_seen
    FROM objects JOIN members USING (delivery_id)
    WHERE name NOT IN {CARD_NULLABLE.names}
    GROUP BY ALL"""
