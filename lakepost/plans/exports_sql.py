"""DuckDB reference queries for :mod:`lakepost.plans.exports`."""

from lakepost.plans.common_sql import (
    LINE_BREAK,
    SCORE_ELEMENTS,
    batch_messages_sql,
    document,
    element,
    shard_sql,
)
from lakepost.schemas import CARD_NULLABLE

SCORE_BATCHES = batch_messages_sql(SCORE_ELEMENTS, "shard", "summary_id", 50, "scores")

RECORD_COUNT_MESSAGE = """
    SELECT count(*) AS n_records, '<records_count>' || count(*) || '</records_count>' AS payload
    FROM card_transactions"""

FINAL_MARKERS = """
    SELECT job_id, queue_name, '<final/>' AS payload
    FROM job_options
    WHERE (direction IS NULL OR lower(direction) = 'export')
      AND lower(export_mode) NOT IN ('export_data', 'export_records_count')"""

FULL_RUN_MESSAGES = f"""
    SELECT 1 AS phase, * FROM ({SCORE_BATCHES})
    UNION ALL
    SELECT 2, 0, 0, 0, '<records_count>' || count(*) || '</records_count>' FROM score_summaries
    UNION ALL
    SELECT 3, 0, 0, 0, '<final/>'"""

FIRST_LINE_BATCHES = rf"""
    SELECT shard, batch, n_records,
           len(regexp_extract_all(line, '<score/>|</score>')) AS n_whole,
           regexp_matches(whole, {LINE_BREAK}) AS was_cut,
           line AS payload
    FROM (SELECT * RENAME (payload AS whole), regexp_extract(payload, '^[^\r\n]*') AS line
          FROM ({SCORE_BATCHES}))"""

SINGLE_LINE_BATCHES = rf"""
    SELECT * REPLACE (regexp_replace(payload, '\r\n|\r|\n', ' ', 'g') AS payload)
    FROM ({SCORE_BATCHES})"""

AMOUNT_BATCHES = batch_messages_sql(
    f"""SELECT *, {shard_sql("utrnno", 64)} AS shard, {element("reqamt", "REQAMT")} AS element
        FROM card_transactions""",
    keys="shard",
    order="utrnno NULLS FIRST, reqamt NULLS FIRST",
    size=20,
    root_tag="amounts",
)

BODY_BATCHES = batch_messages_sql(
    f"""SELECT message_no, {shard_sql("message_no", 16)} AS shard, {element("text", "body")} AS element
        FROM (SELECT message_no,
                     if(octet_length(body) = 0, '', array_to_string(
                         [chr(CAST('0x' || code AS INTEGER))
                          FOR code IN regexp_extract_all(hex(body), '..')], '')) AS text
              FROM xml_messages)""",
    keys="shard",
    order="message_no",
    size=20,
    root_tag="bodies",
)

TERMINAL_BATCHES = batch_messages_sql(
    f"""SELECT *, coalesce(atmid, '') AS batch_key, {element("utrnno", "txn")} AS element
        FROM card_transactions""",
    keys="batch_key",
    order="switch_date NULLS FIRST, switch_time NULLS FIRST, utrnno NULLS FIRST",
    size=50,
    root_tag="txns",
)

SIZE_CAPPED_BATCHES = f"""
    WITH RECURSIVE
    placed AS MATERIALIZED (
        SELECT shard, element, row_number() OVER (PARTITION BY shard ORDER BY summary_id) AS place
        FROM ({SCORE_ELEMENTS})),
    packed(shard, place, batch, n, size) AS (
        SELECT DISTINCT shard, 0::BIGINT, -1::BIGINT, 50, 0::BIGINT FROM placed
        UNION ALL
        SELECT shard, place, batch + opens::INTEGER, if(opens, 0, n) + 1,
               if(opens, strlen('<scores></scores>'), size) + added
        FROM (SELECT placed.shard, placed.place, batch, n, size, strlen(element) AS added,
                     n = 50 OR size + added > 4096 AS opens
              FROM packed JOIN placed
                ON placed.shard = packed.shard AND placed.place = packed.place + 1))
    SELECT shard, batch, n_records, strlen(payload) AS n_bytes, n_bytes > 4096 AS oversize, payload
    FROM (SELECT shard, batch, count(*) AS n_records, {document("scores", "place")} AS payload
          FROM packed JOIN placed USING (shard, place)
          GROUP BY ALL)"""

DAILY_BATCHES = batch_messages_sql(
    f"""SELECT *, coalesce(strftime(scored_ts, '%Y-%m-%d'), 'undated') AS run_day
        FROM ({SCORE_ELEMENTS})""",
    keys="run_day, shard",
    order="summary_id",
    size=50,
    root_tag="scores",
)

_JSON_MEMBERS = ", ".join(
    f"""'"{f.name}":' || to_json({f.column})""" for f in CARD_NULLABLE.fields
)

CARD_JSON_MESSAGES = f"""
    SELECT utrnno, utrnno_mq, '{{' || concat_ws(',', {_JSON_MEMBERS}) || '}}' AS payload
    FROM card_transactions"""

_XML_ELEMENTS = ", ".join(
    element(field.column, field.name) for field in CARD_NULLABLE.fields
)

CARD_DOCUMENTS = f"""
    SELECT utrnno, utrnno_mq, concat('<transaction>', {_XML_ELEMENTS}, '</transaction>') AS xml_text
    FROM card_transactions"""

DETAIL_DOCUMENTS = f"""
    SELECT detail_id, concat(
        '<detail>', {element("detail_id", "detail_id")}, {element("utrnno", "utrnno")},
        '<scorer>',
        if(scorer IS NULL, 'null',
           {element("scorer.code", "code")} || {element("scorer.revision", "revision")}),
        '</scorer>',
        if(offers IS NULL, '<offers>null</offers>', array_to_string(
            [concat('<offers>',
                    if(offer IS NULL, 'null', concat(
                        {element("offer.product", "product")}, {element("offer.points", "points")},
                        if(offer.reasons IS NULL, '<reasons>null</reasons>', array_to_string(
                            [{element("reason", "reasons")} FOR reason IN offer.reasons], '')))),
                    '</offers>')
             FOR offer IN offers], '')),
        '</detail>') AS xml_text
    FROM score_details"""
