"""DuckDB reference queries for :mod:`lakepost.plans.lake`."""

from lakepost.plans.common_sql import ARRIVAL_ORDER, RECORD_TEXT, TRIAGE_CTES, shard_sql
from lakepost.schemas import CARD_REQUIRED

_CARD_SUMMARY_COLUMNS = f"hpan, utrnno, utrnno_mq, reqamt, {RECORD_TEXT} AS record_text"

COMPLETE_ROWS = f"""
    SELECT * FROM (SELECT {", ".join(CARD_REQUIRED.columns)} FROM card_transactions)
    WHERE COLUMNS(*) IS NOT NULL"""

UNIFIED_ROWS = f"""
    SELECT origin, {_CARD_SUMMARY_COLUMNS}
    FROM (SELECT 'card_transactions' AS origin, * FROM card_transactions
          UNION ALL BY NAME
          SELECT 'card_archive' AS origin, * FROM card_archive)"""

SHARD_MANIFEST = f"""
    SELECT CAST(range AS INTEGER) AS shard,
           printf('cards-%05d-of-00032.parquet', range) AS file_label,
           count(utrnno) AS n_records, min(utrnno) AS min_utrnno, max(utrnno) AS max_utrnno
    FROM range(32) LEFT JOIN card_archive ON {shard_sql("utrnno", 32)} = range
    GROUP BY range"""

MERGED_ROWS = f"""
    WITH {TRIAGE_CTES},
    candidates AS (
        SELECT * FROM kept WHERE utrnno IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY utrnno ORDER BY utrnno_mq DESC NULLS LAST, delivery_id DESC) = 1),
    winners AS (
        SELECT * FROM candidates AS new
        WHERE NOT EXISTS (
            SELECT 1 FROM card_transactions AS old
            WHERE old.utrnno = new.utrnno
              AND (new.utrnno_mq IS NULL OR old.utrnno_mq >= new.utrnno_mq)))
    SELECT if(utrnno IN (SELECT utrnno FROM card_transactions), 'updated', 'inserted') AS outcome,
           {_CARD_SUMMARY_COLUMNS}
    FROM winners
    UNION ALL
    SELECT 'unchanged', {_CARD_SUMMARY_COLUMNS} FROM card_transactions ANTI JOIN winners USING (utrnno)"""

NEW_VERSIONS = f"""
    WITH {TRIAGE_CTES}
    SELECT utrnno, utrnno_mq, delivery_id, hpan, reqamt, reversal
    FROM kept ANTI JOIN card_transactions USING (utrnno, utrnno_mq)
    WHERE utrnno IS NOT NULL AND utrnno_mq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY utrnno, utrnno_mq ORDER BY {ARRIVAL_ORDER}) = 1"""

QUEUE_LAKE_COMPARISON = f"""
    WITH {TRIAGE_CTES},
    queued AS (SELECT delivery_id, {_CARD_SUMMARY_COLUMNS} FROM kept),
    stored AS (SELECT {_CARD_SUMMARY_COLUMNS} FROM card_transactions)
    SELECT delivery_id, queued.utrnno, count(stored.utrnno) AS n_stored,
           CASE WHEN queued.utrnno IS NULL THEN 'no_number'
                WHEN n_stored = 0 THEN 'missing'
                WHEN bool_or(queued.record_text = stored.record_text) THEN 'same'
                WHEN bool_or(queued.utrnno_mq IS NOT DISTINCT FROM stored.utrnno_mq) THEN 'conflict'
                ELSE 'other_version' END AS status
    FROM queued LEFT JOIN stored ON queued.utrnno = stored.utrnno
    GROUP BY delivery_id, queued.utrnno"""

COUNTER_GAPS = """
    SELECT atmid, previous + 1 AS first_missing, value - 1 AS last_missing,
           value - previous - 1 AS n_missing
    FROM (SELECT atmid, CAST(seqno AS BIGINT) AS value,
                 lag(value) OVER (PARTITION BY atmid ORDER BY seqno) AS previous
          FROM card_transactions WHERE atmid <> '' AND seqno IS NOT NULL)
    WHERE n_missing > 0"""
