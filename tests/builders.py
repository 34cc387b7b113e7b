"""Builders for small test inputs. All card numbers, names and messages are synthetic."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakepost.plans import tables
from lakepost.schemas import RecordSchema

START_TIME = datetime(2024, 4, 29)
AVRO_SYNC_MARKER = bytes(range(16))


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_record_schema(**field_types: str | list | dict) -> RecordSchema:
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return RecordSchema.parse(
        json.dumps({"type": "record", "name": "sample", "fields": fields})
    )


# A narrow card schema that keeps the query plans of most tests small.
SMALL_CARD_SCHEMA = make_record_schema(
    HPAN=["null", "string"],
    UTRNNO=["null", "long"],
    UTRNNO_MQ=["null", "long"],
    SWITCH_DATE=["null", "int"],
)


def delivery(number: int, payload: str | Mapping | None, **envelope) -> dict:
    """Build a delivery received ``number`` seconds after ``START_TIME``; ``envelope`` overrides fields."""
    if isinstance(payload, Mapping):
        payload = json.dumps(payload, separators=(",", ":"))
    return {
        "delivery_id": number,
        "message_id": f"m{number}",
        "queue_name": "IN.A",
        "received_ts": at(number),
        "redelivered": False,
        "payload": payload,
        **envelope,
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of a sample table. Omitted columns are null."""
    schema = to_arrow_schema(tables.dataset("", table_name).schema.toNullable())
    return pa.Table.from_pylist(
        list(rows), pa.schema(field.remove_metadata() for field in schema)
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), tables.dataset("", table_name).schema
    )


def messages(
    spark: SparkSession, payloads: Iterable[str | Mapping | None]
) -> DataFrame:
    """Build a DataFrame with one delivery per payload, numbered from 0."""
    return make_dataframe(
        spark,
        "queue_messages",
        (delivery(i, payload) for i, payload in enumerate(payloads)),
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all sample tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in tables.SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def encode_avro_long(number: int) -> bytes:
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode_avro_bytes(content: bytes) -> bytes:
    return encode_avro_long(len(content)) + content


def make_avro_container(
    *blocks: Sequence[str], codec: str = "null", field: str = "transaction_scores"
) -> bytes:
    """Build an Avro container file with one block per list of strings."""
    schema = make_record_schema(
        **{field: {"type": "string", "avro.java.string": "String"}}
    )
    metadata = ["avro.schema", schema.document, "avro.codec", codec]
    entries = b"".join(encode_avro_bytes(text.encode()) for text in metadata)
    content = (
        b"Obj\x01"
        + encode_avro_long(2)
        + entries
        + encode_avro_long(0)
        + AVRO_SYNC_MARKER
    )
    for texts in blocks:
        data = b"".join(encode_avro_bytes(text.encode()) for text in texts)
        data = zlib.compress(data, wbits=-15) if codec == "deflate" else data
        content += (
            encode_avro_long(len(texts)) + encode_avro_bytes(data) + AVRO_SYNC_MARKER
        )
    return content
