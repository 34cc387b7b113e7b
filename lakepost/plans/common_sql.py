"""DuckDB SQL fragments shared by the reference queries.

The SQL is written for clarity on small tables, and shares no logic with the Spark code.
"""

from __future__ import annotations

from lakepost.schemas import CARD_NULLABLE, RecordSchema

_SQL_TYPES = {"int": "INTEGER", "long": "BIGINT", "string": "VARCHAR"}
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x{9F}]"

ARRIVAL_ORDER = "received_ts, delivery_id"
MESSAGE_TIME = "coalesce(sent_ts, received_ts)"
LINE_BREAK = r"'[\r\n]'"


def escape_xml(text: str) -> str:
    """Build SQL that escapes XML markup as entities and control characters as hex references."""
    escaped_sql = (
        f"replace(replace(replace(replace(replace({text}, "
        """'&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')"""
    )
    return f"""
        CASE WHEN regexp_matches({text}, '{_CONTROL_CHAR_PATTERN}')
             THEN array_to_string(
                 [if(regexp_matches(c, '{_CONTROL_CHAR_PATTERN}'), printf('&#x%x;', unicode(c)), c)
                  FOR c IN regexp_extract_all({escaped_sql}, '(?s).')], '')
             ELSE {escaped_sql} END"""


def element(value: str, tag: str) -> str:
    """Build SQL that serializes a value as an XML element."""
    text_sql = f"CAST({value} AS VARCHAR)"
    return f"""
        CASE WHEN {value} IS NULL THEN '<{tag}>null</{tag}>'
             WHEN {text_sql} = '' THEN '<{tag}/>'
             ELSE '<{tag}>' || {escape_xml(text_sql)} || '</{tag}>' END"""


def document(root_tag: str, order: str) -> str:
    """Build an aggregate that concatenates a group's ``element`` values into one XML message."""
    concat_sql = f"string_agg(element, '' ORDER BY {order})"
    return f"'<{root_tag}>' || replace({concat_sql}, ',', ';') || '</{root_tag}>'"


def shard_sql(shard_key: str, num_shards: int) -> str:
    """Build SQL for the non-negative modulo of ``shard_key`` by ``num_shards``; null maps to 0."""
    return f"CAST(coalesce(({shard_key} % {num_shards} + {num_shards}) % {num_shards}, 0) AS INTEGER)"


def batch_messages_sql(
    elements_sql: str, keys: str, order: str, size: int, root_tag: str
) -> str:
    """Build a query that batches each key's elements into messages of up to ``size`` elements."""
    return f"""
        SELECT {keys}, place // {size} AS batch, count(*) AS n_records,
               {document(root_tag, "place")} AS payload
        FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) - 1 AS place
              FROM ({elements_sql}))
        GROUP BY ALL"""


def window_start(timestamp: str, seconds: int) -> str:
    """Build SQL for the start of the epoch-aligned tumbling window containing ``timestamp``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECONDS, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def millis_between(start: str, end: str) -> str:
    """Build SQL for ``end`` minus ``start``, floored to whole milliseconds."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 1000) AS BIGINT)"


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def fields(schema: RecordSchema) -> str:
    """Build an inline table of each schema field's position, name and type."""
    rows_sql = ", ".join(
        f"({i}, '{f.name}', '{f.avro_type}')" for i, f in enumerate(schema.fields)
    )
    return f"(SELECT * FROM (VALUES {rows_sql}) AS declared(place, name, type))"


def has_type(value: str, avro_type: str) -> str:
    """Build a predicate that checks whether a JSON value matches the Avro type."""
    is_integer_sql = f"regexp_full_match(CAST({value} AS VARCHAR), '-?[0-9]+')"
    return f"""
        CASE {avro_type}
            WHEN 'string' THEN json_type({value}) = 'VARCHAR'
            WHEN 'int' THEN {is_integer_sql} AND TRY_CAST(CAST({value} AS VARCHAR) AS INTEGER) IS NOT NULL
            ELSE {is_integer_sql} AND TRY_CAST(CAST({value} AS VARCHAR) AS BIGINT) IS NOT NULL END"""


def typed_columns(schema: RecordSchema) -> str:
    """Build aggregates that pivot a delivery's (name, text) rows into typed schema columns."""
    return ", ".join(
        f"TRY_CAST(max(text) FILTER (name = '{f.name}') AS {_SQL_TYPES[f.avro_type]}) AS {f.column}"
        for f in schema.fields
    )


# Deliveries whose payload is one JSON object without duplicate keys, and their top-level members.
JSON_MEMBERS_CTES = """
    objects AS MATERIALIZED (
        SELECT * FROM queue_messages
        WHERE CASE WHEN json_valid(payload)
                   THEN json_type(payload) = 'OBJECT'
                        AND list_unique(json_keys(payload)) = len(json_keys(payload)) END),
    members AS (
        SELECT delivery_id, member.key AS name, member.value, member.type AS json_type,
               member.value ->> '$' AS text
        FROM objects, json_each(payload) AS member)"""


def valid_records_sql(schema: RecordSchema) -> str:
    """Build a query for the ID and typed fields of each delivery that passes schema validation."""
    has_required_sql = f"{count_where('text IS NOT NULL')} >= {len(schema.required)}"
    return f"""
        SELECT delivery_id, {typed_columns(schema)}
        FROM objects LEFT JOIN (members JOIN {fields(schema)} USING (name)) USING (delivery_id)
        GROUP BY delivery_id
        HAVING {has_required_sql} AND bool_and(text IS NULL OR {has_type("value", "type")})"""


# All deliveries with their card fields and validation outcome, and the subset an import accepts.
TRIAGE_CTES = f"""{JSON_MEMBERS_CTES},
    records AS ({valid_records_sql(CARD_NULLABLE)}),
    triaged AS (
        SELECT *, CASE WHEN records.delivery_id IS NULL THEN 'invalid'
                       WHEN hpan IS NULL THEN 'null_key'
                       WHEN hpan = '' THEN 'empty_key'
                       ELSE 'kept' END AS outcome
        FROM queue_messages LEFT JOIN records USING (delivery_id)),
    kept AS (SELECT * FROM triaged WHERE outcome = 'kept')"""

RECORD_TEXT = " || '|' || ".join(
    (
        f"""coalesce('"' || {f.column} || '"', '')"""
        if f.is_string
        else f"concat({f.column})"
    )
    for f in CARD_NULLABLE.fields
)

SCORE_ELEMENTS = f"""
    SELECT *, {shard_sql("summary_id", 16)} AS shard,
           {element("transaction_scores", "score")} AS element
    FROM score_summaries"""

_RECORD_PATTERN = "<score/>|<score>[^<]*</score>"
_COUNT_PATTERN = "^<records_count>([0-9]{1,18})</records_count>$"

# Outbound messages, with records parsed from data messages and declared counts from count messages.
SENT_MESSAGES_CTE = f"""
    sent AS (
        SELECT *,
               if(regexp_full_match(payload, '<scores>(?:{_RECORD_PATTERN})+</scores>'),
                  regexp_extract_all(payload, '{_RECORD_PATTERN}'), []) AS elements,
               regexp_extract_all(regexp_extract(payload, '^<scores>(?:{_RECORD_PATTERN})*'), '{_RECORD_PATTERN}')
                   AS leading_elements,
               TRY_CAST(regexp_extract(payload, '{_COUNT_PATTERN}', 1) AS BIGINT) AS declared,
               payload IS NOT DISTINCT FROM '<final/>' AS is_final
        FROM outbound_messages)"""
