"""DuckDB SQL queries that reproduce the results of :mod:`lakepost.plans.streams`."""

from lakepost.plans.common_sql import (
    ARRIVAL_ORDER,
    MESSAGE_TIME,
    SCORE_ELEMENTS,
    SENT_MESSAGES_CTE,
    TRIAGE_CTES,
    batch_messages_sql,
    count_where,
    document,
    element,
    millis_between,
    window_start,
)

FULL_SCORE_BATCHES = f"""
    SELECT shard, place // 10 AS batch, min(summary_id) AS first_summary_id,
           max(summary_id) AS last_summary_id, {document("scores", "place")} AS payload
    FROM (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY summary_id) - 1 AS place
          FROM ({SCORE_ELEMENTS}))
    GROUP BY ALL HAVING count(*) = 10"""

PLACE_BATCHES = f"WITH {TRIAGE_CTES}" + batch_messages_sql(
    f"""SELECT *, {window_start("received_ts", 900)} AS window_start,
               {element("address_name", "place")} AS element
        FROM kept""",
    keys="queue_name, window_start",
    order=ARRIVAL_ORDER,
    size=50,
    root_tag="places",
)

QUEUE_TRAFFIC = f"""
    SELECT queue_name, {window_start(MESSAGE_TIME, 50)} AS window_start, count(*) AS n_messages,
           {count_where("redelivered")} AS n_redelivered,
           CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS n_bytes
    FROM queue_messages GROUP BY ALL"""

CARD_STATUS = f"""
    WITH {TRIAGE_CTES}
    SELECT plastic_id, cd_capt_old, cd_capt_new, {MESSAGE_TIME} AS changed_ts, delivery_id
    FROM triaged
    WHERE trans_class = 'CARD' AND plastic_id IS NOT NULL AND cd_capt_new IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plastic_id ORDER BY changed_ts DESC, delivery_id DESC) = 1"""

TIMELINESS_COUNTS = f"""
    SELECT window_start,
           {count_where("watermark IS NULL OR watermark < window_end")} AS n_on_time,
           {count_where("watermark >= window_end AND watermark < last_call")} AS n_late,
           {count_where("watermark >= last_call")} AS n_dropped
    FROM (SELECT {window_start(MESSAGE_TIME, 900)} AS window_start,
                 window_start + INTERVAL 15 MINUTES AS window_end,
                 window_end + INTERVAL 24 HOURS AS last_call,
                 max({MESSAGE_TIME}) OVER (
                     ORDER BY {ARRIVAL_ORDER}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
          FROM queue_messages)
    GROUP BY window_start"""

FIRST_DELIVERIES = f"""
    SELECT message_id, delivery_id, queue_name, received_ts, payload
    FROM queue_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY {ARRIVAL_ORDER}) = 1"""

SCORE_LATENCIES = f"""
    WITH {TRIAGE_CTES}
    SELECT delivery_id, kept.utrnno, count(score.summary_id) AS n_scores,
           first(score.summary_id ORDER BY scored_ts, score.summary_id) AS summary_id,
           min({millis_between("received_ts", "scored_ts")}) AS wait_ms
    FROM kept LEFT JOIN score_summaries AS score
      ON score.utrnno = kept.utrnno
     AND scored_ts BETWEEN received_ts AND received_ts + INTERVAL 10 MINUTES
    GROUP BY delivery_id, kept.utrnno"""

RUN_COMPLETIONS = f"""
    WITH {SENT_MESSAGES_CTE},
    followed AS (
        SELECT *, row_number() OVER so_far AS place,
               bool_or(is_final) OVER so_far
               AND sum(len(elements)) OVER so_far = last_value(declared IGNORE NULLS) OVER so_far
                   AS complete
        FROM sent WINDOW so_far AS (PARTITION BY run_id ORDER BY sent_ts, outbound_id))
    SELECT run_id, arg_min(outbound_id, place) FILTER (complete) AS completed_id,
           min(sent_ts) FILTER (complete) AS completed_ts,
           count(*) - min(place) FILTER (complete) AS n_after
    FROM followed GROUP BY run_id"""
