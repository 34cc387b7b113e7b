"""DuckDB reference queries for :mod:`lakepost.plans.imports`."""

from lakepost.plans.common_sql import (
    ARRIVAL_ORDER,
    JSON_MEMBERS_CTES,
    MESSAGE_TIME,
    RECORD_TEXT,
    TRIAGE_CTES,
    count_where,
    fields,
    has_type,
    valid_records_sql,
    window_start,
)
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED

_IS_REJECTED = "outcome IN ('invalid', 'null_key')"
_N_KEPT = count_where("outcome = 'kept'")

PANE_RECORDS = f"""
    WITH RECURSIVE {TRIAGE_CTES},
    times AS MATERIALIZED (SELECT queue_name, received_ts FROM kept),
    panes(queue_name, pane_no, pane_start) AS (
        SELECT queue_name, 0::BIGINT, min(received_ts) FROM times GROUP BY queue_name
        UNION ALL
        SELECT queue_name, pane_no + 1, min(received_ts)
        FROM panes JOIN times USING (queue_name)
        WHERE received_ts >= pane_start + INTERVAL 10 MINUTES
        GROUP BY queue_name, pane_no)
    SELECT delivery_id, queue_name, pane_no, pane_start, hpan, utrnno, reqamt
    FROM kept JOIN panes USING (queue_name)
    WHERE received_ts >= pane_start AND received_ts < pane_start + INTERVAL 10 MINUTES"""

WINDOW_TOTALS = f"""
    WITH {TRIAGE_CTES}
    SELECT {window_start(MESSAGE_TIME, 30)} AS window_start, count(*) AS n_records,
           count(DISTINCT hpan) AS n_cards, CAST(sum(reqamt) AS DECIMAL(38, 0)) AS total_reqamt
    FROM kept GROUP BY ALL"""

WINDOW_RECORDS = f"""
    WITH {TRIAGE_CTES}
    SELECT delivery_id, queue_name, {window_start(MESSAGE_TIME, 900)} AS window_start,
           hpan, utrnno, reqamt, address_name
    FROM kept"""

RAW_RECORDS = """
    SELECT delivery_id, message_id, sent_ts, payload AS transaction_scores
    FROM queue_messages WHERE payload IS NOT NULL"""

HOURLY_LEDGER = f"""
    WITH {TRIAGE_CTES}
    SELECT queue_name, date_trunc('hour', received_ts) AS hour_start, count(*) AS n_received,
           {count_where("outcome = 'invalid'")} AS n_invalid,
           {count_where("outcome = 'null_key'")} AS n_null_key,
           {count_where("outcome = 'empty_key'")} AS n_empty_key,
           {_N_KEPT} AS n_kept
    FROM triaged GROUP BY ALL"""

REQUIRED_RECORDS = f"WITH {JSON_MEMBERS_CTES} SELECT * FROM ({valid_records_sql(CARD_REQUIRED)}) WHERE hpan <> ''"

UNFILTERED_RECORDS = f"""
    WITH {TRIAGE_CTES}
    SELECT hpan, utrnno, utrnno_mq, reqamt, {RECORD_TEXT} AS record_text FROM records"""

TWO_BOUNDED_RUNS = f"""
    WITH {TRIAGE_CTES}
    SELECT delivery_id,
           CAST((row_number() OVER (ORDER BY {ARRIVAL_ORDER}) + 999) // 1000 AS INTEGER) AS run_no,
           outcome, if(outcome = 'kept', utrnno, NULL) AS utrnno
    FROM triaged QUALIFY run_no <= 2"""

BACKLOG_RUNS = f"""
    WITH {TRIAGE_CTES}
    SELECT queue_name, (place + 999) // 1000 AS run_no, count(*) AS n_read, {_N_KEPT} AS n_kept,
           arg_min(delivery_id, place) AS first_delivery_id,
           arg_max(delivery_id, place) AS last_delivery_id
    FROM (SELECT *, row_number() OVER (PARTITION BY queue_name ORDER BY {ARRIVAL_ORDER}) AS place
          FROM triaged)
    GROUP BY ALL"""

QUEUE_VERDICTS = f"""
    WITH {TRIAGE_CTES}
    SELECT queue_name, if(bool_or({_IS_REJECTED}), 'failed', 'committed') AS status,
           count(*) AS n_messages, if(bool_or({_IS_REJECTED}), 0, {_N_KEPT}) AS n_stored,
           first(delivery_id ORDER BY {ARRIVAL_ORDER}) FILTER ({_IS_REJECTED}) AS first_bad_id
    FROM triaged GROUP BY queue_name"""

DESTINATION_TOTALS = f"""
    WITH {TRIAGE_CTES}
    SELECT coalesce(nullif(inst_id, ''), 'none') AS inst_id,
           coalesce(switch_date, 0) AS switch_date,
           count(*) AS n_records, min(utrnno) AS min_utrnno, max(utrnno) AS max_utrnno
    FROM kept GROUP BY 1, 2"""

IMPORT_JOB_RESULTS = f"""
    WITH {JSON_MEMBERS_CTES},
    schema_fields AS (
        SELECT 'nullable' AS card_schema, name FROM {fields(CARD_NULLABLE)}
        UNION ALL SELECT 'required', name FROM {fields(CARD_REQUIRED)}
        UNION ALL VALUES ('nullable', ''), ('required', '')),
    valid AS (
        SELECT 'nullable' AS card_schema, delivery_id FROM ({valid_records_sql(CARD_NULLABLE)})
        UNION ALL SELECT 'required', delivery_id FROM ({valid_records_sql(CARD_REQUIRED)})),
    jobs AS (
        SELECT job.*, coalesce(source_format, 'parquet') IN ('parquet', 'avro')
                      AND name IS NOT NULL AS accepted
        FROM job_options AS job
        LEFT JOIN schema_fields
          ON schema_fields.card_schema = job.card_schema AND name = target_field
        WHERE lower(direction) <> 'export'),
    taken AS (
        SELECT job_id, card_schema, target_field AS name, delivery_id
        FROM jobs JOIN queue_messages USING (queue_name)
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {ARRIVAL_ORDER})
                <= coalesce(max_num_records, 1000)),
    totals AS (
        SELECT job_id, count(*) AS n_read,
               count(valid.delivery_id) FILTER (name = '' OR text <> '') AS n_stored
        FROM taken
        LEFT JOIN valid USING (card_schema, delivery_id)
        LEFT JOIN members USING (delivery_id, name)
        GROUP BY job_id)
    SELECT job_id, if(accepted, 'done', 'error') AS status,
           if(accepted, coalesce(n_read, 0), NULL) AS n_read,
           if(accepted, coalesce(n_stored, 0), NULL) AS n_stored
    FROM jobs LEFT JOIN totals USING (job_id)"""

TAP_RECORDS = f"""
    WITH {JSON_MEMBERS_CTES},
    checked AS (
        SELECT *, text IS NULL OR CASE name
            WHEN 'HPAN' THEN json_type = 'VARCHAR'
            WHEN 'UTRNNO' THEN {has_type("value", "'long'")}
            WHEN 'REQAMT' THEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false)
            WHEN 'TAPPED' THEN json_type = 'BOOLEAN'
            WHEN 'CHANNEL' THEN json_type = 'VARCHAR' AND text IN ('app', 'web')
            WHEN 'RULES' THEN json_type = 'ARRAY' AND NOT list_contains(
                [{has_type("rule", "'int'")} FOR rule IN json_extract(value, '$[*]')], false)
            WHEN 'DEVICE' THEN json_type = 'OBJECT'
                               AND len([key FOR key IN json_keys(value) IF key = 'OS']) = 1
                               AND json_type(value, '$.OS') = 'VARCHAR'
            ELSE true END AS is_right
        FROM members)
    SELECT delivery_id,
           max(text) FILTER (name = 'HPAN') AS hpan,
           TRY_CAST(max(text) FILTER (name = 'UTRNNO') AS BIGINT) AS utrnno,
           TRY_CAST(max(text) FILTER (name = 'REQAMT') AS DOUBLE) AS reqamt,
           max(text) FILTER (name = 'TAPPED') = 'true' AS tapped,
           max(text) FILTER (name = 'CHANNEL') AS channel,
           trim(max(text) FILTER (name = 'RULES'), '[]') AS rules_text,
           max(value ->> '$.OS') FILTER (name = 'DEVICE') AS device_os
    FROM checked
    GROUP BY delivery_id
    HAVING bool_and(is_right) AND hpan <> ''"""
