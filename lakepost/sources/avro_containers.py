"""Read Avro container files stored in a ``file_bytes`` column, one row per file.

Spark's Avro reader decodes records of any type, but it cannot read a binary column, is slow on many
small files, and may mistake a truncated file for a complete one. Tasks therefore parse each file's
framing and repack its blocks, undecoded, into a few large containers in the shared directory. Each
source block becomes one record holding its origin and an array of the block's records. Comparing
Spark's output with the framing then shows how many leading blocks of each file are valid.
"""

from __future__ import annotations

import hashlib
import json
import secrets
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    forall,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from lakepost.formats import get_data_source
from lakepost.schemas import RecordSchema
from lakepost.session import register_module_by_value
from lakepost.sources.avro_framing import (
    SYNC_BYTES,
    decompress_block,
    build_header,
    number,
    sized,
    split,
)
from lakepost.sources.datasets import find_schema_mismatches
from lakepost.workspace import make_unique_path, materialize

register_module_by_value(__name__)

_FRAMING_SCHEMA = "schema string, n_blocks long, n_records long, damage string"
# Terminates each packed block. It is read back intact only if the records fill the block exactly.
_BLOCK_SENTINEL = 0x5EA1_0F_B10C


class ContainerReadResult(NamedTuple):
    """The decoded records and per-file status from reading a DataFrame of Avro files."""

    leading_records: DataFrame
    """The records before each file's first corrupt block: ``file_id``, ``file_path``, the
    zero-based index ``place``, whether the file is ``damaged``, and the declared fields."""
    files: DataFrame
    """Each ``file_id`` and ``file_path``, with an error in ``problem`` if not fully readable."""

    @property
    def unreadable(self) -> DataFrame:
        return self.files.filter("problem IS NOT NULL")

    @property
    def records(self) -> DataFrame:
        """``file_id``, ``place`` and the declared fields, for fully valid files only."""
        return self.leading_records.filter("NOT damaged").drop("file_path", "damaged")


def read_binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Load the files matching a glob pattern, one row per file."""
    return spark.read.load(pattern, "binaryFile").select(
        xxhash64("path").alias("file_id"),
        col("path").alias("file_path"),
        col("content").alias("file_bytes"),
    )


def inspect_containers(files_df: DataFrame) -> DataFrame:
    """Return each file's size, whether its framing is intact, and if so its record count."""
    is_readable = col("framing.damage").isNull()
    return files_df.withColumn("framing", _inspect_framing("file_bytes")).select(
        "file_id",
        "file_path",
        octet_length("file_bytes").cast("long").alias("n_bytes"),
        is_readable.alias("readable"),
        when(is_readable, col("framing.n_records")).alias("n_records"),
    )


def read_containers(files_df: DataFrame, schema: RecordSchema) -> ContainerReadResult:
    """Read the declared fields from every file that has them, ignoring any extra fields."""
    files_df = files_df.select("file_id", "file_path", "file_bytes")
    framing_df = files_df.withColumn("framing", _inspect_framing("file_bytes"))
    framing_df = materialize(
        framing_df.select("file_id", "file_path", "framing.*"), "avro-files"
    )
    versions = (
        framing_df.filter("schema IS NOT NULL").select("schema").distinct().collect()
    )
    mismatches = {
        version: _find_schema_mismatch(version, schema) for (version,) in versions
    }
    compatible = {
        version for version, mismatch in mismatches.items() if mismatch is None
    }

    blocks_df = _decode_blocks(files_df, schema, compatible, apart=False)
    status_df = _with_valid_block_count(framing_df, blocks_df)
    # Spark skips the rest of a container after a block it cannot decode, so retry the files with
    # missing blocks, each in its own container.
    retry_df = status_df.filter(
        col("schema").isin(*compatible) & expr("n_sound < n_blocks")
    )
    if not retry_df.isEmpty():
        reread_df = _decode_blocks(
            files_df.join(retry_df, "file_id", "left_semi"),
            schema,
            compatible,
            apart=True,
        )
        blocks_df = blocks_df.join(retry_df, "file_id", "left_anti").unionByName(
            reread_df
        )
        status_df = _with_valid_block_count(framing_df, blocks_df)

    error = when(expr("n_sound < n_blocks"), "a block cannot be decoded")
    error = error.otherwise(col("damage"))
    for version in mismatches.keys() - compatible:
        error = when(col("schema") == version, mismatches[version]).otherwise(error)
    status_df = status_df.select(
        "file_id", "file_path", "n_sound", error.alias("problem")
    )
    valid_blocks_df = blocks_df.join(status_df, "file_id").filter("block < n_sound")
    leading_records_df = valid_blocks_df.select("*", posexplode("records")).select(
        "file_id",
        "file_path",
        (col("first_place") + col("pos")).alias("place"),
        col("problem").isNotNull().alias("damaged"),
        "col.*",
    )
    return ContainerReadResult(leading_records_df, status_df.drop("n_sound"))


def _inspect_framing(content_col: str) -> Column:
    def summarize_framing(file_bytes: bytes | None) -> dict:
        try:
            schema, _, blocks, error = split(file_bytes or b"")
        except ValueError as exc:
            schema, blocks, error = None, [], str(exc)
        n_records = sum(n for n, _ in blocks)
        return {
            "schema": schema,
            "n_blocks": len(blocks),
            "n_records": n_records,
            "damage": error,
        }

    @arrow_udf(_FRAMING_SCHEMA)
    def framing_udf(contents: pa.Array) -> pa.Array:
        count_fields = {"n_blocks": pa.int64(), "n_records": pa.int64()}
        result_type = pa.struct(
            {"schema": pa.string(), **count_fields, "damage": pa.string()}
        )
        return pa.array(
            [summarize_framing(content.as_py()) for content in contents], result_type
        )

    return framing_udf(content_col)


def _find_schema_mismatch(
    schema_json: str, declared_schema: RecordSchema
) -> str | None:
    """Return why a writer schema is incompatible with the declared one, or None if compatible."""
    try:
        writer_schema = RecordSchema.parse(schema_json)
    except ValueError as exc:
        return str(exc)
    actual_types = {
        f.name: f.spark_type.simpleString()
        for f in writer_schema.fields
        if f.has_column
    }
    actual_types = {
        name: dtype
        for name, dtype in actual_types.items()
        if name in declared_schema.names
    }
    return (
        "; ".join(find_schema_mismatches(declared_schema.struct, actual_types)) or None
    )


def _decode_blocks(
    files_df: DataFrame, schema: RecordSchema, versions: set[str], apart: bool
) -> DataFrame:
    """Return the decodable blocks as ``file_id``, ``block``, ``first_place`` and ``records``."""
    spark = files_df.sparkSession
    staging_dir = make_unique_path(files_df.sparkSession, "avro-blocks")
    pack_blocks = partial(_pack_blocks, versions, apart)
    segments_df = files_df.mapInArrow(
        pack_blocks, "container string, line long, bytes binary"
    )
    # A container's header and blocks each end with the sync marker, written as the line separator.
    segments_df.sortWithinPartitions("container", "line").select(
        "container", col("bytes").cast("string")
    ).write.partitionBy("container").text(
        staging_dir, "none", secrets.token_hex(SYNC_BYTES // 2)
    )

    block_schema = StructType.fromDDL(
        "file_id long, block long, first_place long, n long, seal long"
    )
    block_schema.add("records", ArrayType(schema.struct.toNullable()))
    reader = spark.read.options(ignoreCorruptFiles=True, recursiveFileLookup=True)
    blocks_df = reader.load(staging_dir, get_data_source("avro"), block_schema).filter(
        (col("seal") == _BLOCK_SENTINEL)
        & (size("records") == col("n"))
        & forall("records", partial(_is_valid, schema))
    )
    return materialize(blocks_df.drop("n", "seal"), "avro-records")


def _is_valid(schema: RecordSchema, record: Column) -> Column:
    is_valid = lit(True)
    for field in schema.struct:
        value = record[field.name]
        is_string = isinstance(field.dataType, StringType)
        is_value_valid = is_valid_utf8(value) if is_string else lit(True)
        is_valid &= when(value.isNull(), field.nullable).otherwise(is_value_valid)
    return is_valid


def _with_valid_block_count(framing_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add ``n_sound``, the number of blocks decoded before each file's first failure."""
    valid_prefix = F.filter(
        sort_array(collect_list("block")), lambda block, index: block == index
    )
    counts_df = blocks_df.groupBy("file_id").agg(size(valid_prefix).alias("n_sound"))
    return materialize(
        framing_df.join(counts_df, "file_id", "left").fillna({"n_sound": 0}),
        "avro-verdicts",
    )


def _pack_blocks(
    versions: set[str], apart: bool, chunks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments of this task's containers: one per schema version, or per file if ``apart``."""
    started_containers, n_lines = set(), 0
    for chunk in chunks:
        container_names, segments = [], []
        for file_id, content in zip(chunk["file_id"].to_pylist(), chunk["file_bytes"]):
            try:
                version, codec, blocks, _ = split(content.as_py() or b"")
            except ValueError:
                continue
            if version not in versions:
                continue
            container_name = (
                str(file_id) if apart else hashlib.sha256(version.encode()).hexdigest()
            )
            if container_name not in started_containers:
                started_containers.add(container_name)
                segments.append(build_header(_packed_schema(version)))
            segments.extend(_iter_packed_blocks(file_id, codec, blocks))
            container_names += [container_name] * (len(segments) - len(container_names))
        if segments:
            line_numbers = range(n_lines, n_lines := n_lines + len(segments))
            yield pa.record_batch(
                {"container": container_names, "line": line_numbers, "bytes": segments}
            )


def _packed_schema(schema_json: str) -> str:
    def drop_java_string_hint(node: dict) -> dict:
        # This hint would make the reader silently replace invalid UTF-8 bytes in strings.
        return {key: value for key, value in node.items() if key != "avro.java.string"}

    record_schema = json.loads(schema_json, object_hook=drop_java_string_hint)
    field_types = dict.fromkeys(("file_id", "block", "first_place", "n"), "long")
    field_types |= {
        "records": {"type": "array", "items": record_schema},
        "seal": "long",
    }
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps(
        {"type": "record", "name": "lakepost_packed_block", "fields": fields}
    )


def _iter_packed_blocks(
    file_id: int, codec: bytes, blocks: list[tuple[int, bytes]]
) -> Iterator[bytes]:
    record_offset = 0
    for block_index, (n_records, block) in enumerate(blocks):
        if (record_bytes := decompress_block(block, codec)) is None:
            return
        metadata = b"".join(
            map(number, (file_id, block_index, record_offset, n_records))
        )
        encoded_array = (
            (number(n_records) if n_records else b"") + record_bytes + number(0)
        )
        yield number(1) + sized(metadata + encoded_array + number(_BLOCK_SENTINEL))
        record_offset += n_records
