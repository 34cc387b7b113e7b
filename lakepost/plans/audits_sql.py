"""DuckDB reference queries for :mod:`lakepost.plans.audits`."""

from lakepost.plans.common_sql import (
    ARRIVAL_ORDER,
    LINE_BREAK,
    SCORE_ELEMENTS,
    SENT_MESSAGES_CTE,
    count_where,
    escape_xml,
    millis_between,
    window_start,
)

_HAS_LINE_BREAK = f"regexp_matches(transaction_scores, {LINE_BREAK})"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

TEXT_AUDIT = f"""
    SELECT product, count(*) AS n_records,
           {count_where("transaction_scores = ''")} AS n_empty,
           {count_where("contains(transaction_scores, ',')")} AS n_comma,
           {count_where(_HAS_LINE_BREAK)} AS n_line_break,
           {count_where(f"transaction_scores <> {escape_xml('transaction_scores')}")} AS n_escaped,
           CAST(sum(strlen(transaction_scores)) AS BIGINT) AS text_bytes,
           CAST(sum(strlen(element)) AS BIGINT) AS element_bytes,
           max(strlen(element)) AS max_element_bytes
    FROM ({SCORE_ELEMENTS}) GROUP BY product"""

ONE_LINE_LOSSES = rf"""
    SELECT summary_id, shard, batch,
           CASE WHEN bool_or({_HAS_LINE_BREAK}) OVER (
                    PARTITION BY shard, batch ORDER BY summary_id {_PRECEDING_ROWS_FRAME}) THEN 'lost'
                WHEN {_HAS_LINE_BREAK} THEN 'cut'
                WHEN contains(transaction_scores, ',') THEN 'altered' END AS fate,
           if(fate = 'lost', NULL,
              replace(regexp_extract(transaction_scores, '^[^\r\n]*'), ',', ';')) AS received_text
    FROM (SELECT *, (row_number() OVER (PARTITION BY shard ORDER BY summary_id) - 1) // 50 AS batch
          FROM ({SCORE_ELEMENTS}))
    QUALIFY fate IS NOT NULL"""

UNPACKED_RECORDS = f"""
    WITH {SENT_MESSAGES_CTE},
    records AS (
        SELECT outbound_id, run_id, len(elements) > 0 AS intact,
               generate_subscripts(leading_elements, 1) AS ordinal,
               regexp_extract(unnest(leading_elements), '>([^<]*)', 1) AS text
        FROM sent)
    SELECT outbound_id, CAST(ordinal AS INTEGER) AS ordinal, run_id,
           coalesce(array_to_string(
               [CASE WHEN starts_with(piece, '&#x') THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
                     WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<'
                     WHEN piece = '&gt;' THEN '>' WHEN piece = '&quot;' THEN '"'
                     WHEN piece = '&apos;' THEN '''' ELSE piece END
                FOR piece IN regexp_extract_all(
                    text, '&(?:amp|lt|gt|quot|apos|#x[0-9a-fA-F]{{1,2}});|&|[^&]+')], ''), '')
               AS transaction_scores,
           intact
    FROM records"""

RUN_RECONCILIATION = f"""
    WITH {SENT_MESSAGES_CTE}
    SELECT run_id, {count_where("len(elements) > 0")} AS n_data,
           {count_where("len(elements) = 0 AND declared IS NULL AND NOT is_final")} AS n_damaged,
           CAST(sum(len(elements)) AS BIGINT) AS n_records, max(declared) AS declared_count,
           CASE WHEN n_damaged > 0 THEN 'damaged'
                WHEN declared_count IS NULL THEN 'no_count'
                WHEN count(DISTINCT declared) > 1 THEN 'count_conflict'
                WHEN NOT bool_or(is_final) THEN 'no_final'
                WHEN NOT last(is_final ORDER BY sent_ts, outbound_id) THEN 'early_final'
                WHEN n_records < declared_count THEN 'too_few'
                WHEN n_records > declared_count THEN 'too_many'
                ELSE 'complete' END AS status
    FROM sent GROUP BY run_id"""

RESENT_RECORDS = f"""
    WITH {SENT_MESSAGES_CTE}
    SELECT run_id, element, count(DISTINCT outbound_id) AS n_messages, count(*) AS n_copies,
           min(outbound_id) AS first_outbound_id, count(DISTINCT payload) > 1 AS regrouped
    FROM (SELECT *, unnest(elements) AS element FROM sent)
    GROUP BY run_id, element HAVING n_messages > 1"""

LATE_DELIVERIES = f"""
    SELECT *, {millis_between("window_start + INTERVAL 30 SECONDS", "watermark_ts")} AS late_ms
    FROM (SELECT delivery_id, queue_name, {window_start("sent_ts", 30)} AS window_start,
                 max(sent_ts) OVER (PARTITION BY queue_name ORDER BY {ARRIVAL_ORDER} {_PRECEDING_ROWS_FRAME})
                     AS watermark_ts
          FROM queue_messages)
    WHERE window_start + INTERVAL 30 SECONDS <= watermark_ts"""

REPEATED_MESSAGES = f"""
    SELECT message_id, count(*) AS n_deliveries, {count_where("redelivered")} AS n_flagged,
           {millis_between("min(received_ts)", "max(received_ts)")} AS span_ms,
           count(DISTINCT [payload]) > 1 AS payloads_differ,
           count(DISTINCT queue_name) > 1 AS queues_differ
    FROM queue_messages GROUP BY message_id HAVING n_deliveries > 1"""

QUEUE_DEPTHS = f"""
    WITH stays AS (
        SELECT queue_name, date_trunc('minute', least(sent_ts, received_ts)) AS entered,
               date_trunc('minute', received_ts) AS gone
        FROM queue_messages
        QUALIFY row_number() OVER (PARTITION BY queue_name, message_id ORDER BY {ARRIVAL_ORDER}) = 1),
    minutes AS (SELECT DISTINCT queue_name, unnest([entered, gone]) AS minute_start FROM stays)
    SELECT queue_name, minute_start,
           {count_where("entered = minute_start")} AS n_entered,
           {count_where("gone = minute_start")} AS n_left,
           {count_where("gone > minute_start")} AS n_waiting
    FROM minutes JOIN stays USING (queue_name)
    WHERE minute_start BETWEEN entered AND gone
    GROUP BY ALL"""

MESSAGE_ROOTS = f"""
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT message_id, nullif(correlation_id, message_id) AS link
        FROM queue_messages
        QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY {ARRIVAL_ORDER}) = 1),
    traced(message_id, root_id, n_links, orphaned) AS (
        SELECT message_id, message_id, 0::BIGINT, link IS NOT NULL
        FROM links WHERE link IS NULL OR link NOT IN (SELECT message_id FROM links)
        UNION ALL
        SELECT links.message_id, root_id, n_links + 1, orphaned
        FROM traced JOIN links ON links.link = traced.message_id)
    SELECT message_id, root_id, n_links, orphaned FROM links LEFT JOIN traced USING (message_id)"""
