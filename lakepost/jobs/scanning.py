"""Schema validation, schema evolution and format migration for existing lake files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakepost.functions.records import has_required_fields, missing_required_fields
from lakepost.schemas import RecordSchema
from lakepost.sinks.store import Store
from lakepost.sources.avro_containers import read_containers
from lakepost.sources.datasets import Dataset


def scan_valid_records(
    path: str, schema: RecordSchema, store: Store, file_format: str = "parquet"
) -> DataFrame:
    """Return rows that have all required fields and write the rest to the ``quarantine`` table."""
    df = Dataset(path, schema.struct, file_format).read_checked(store.spark)
    if not store.is_done("scan"):
        with store.transaction("scan") as txn:
            invalid_df = df.filter(~has_required_fields(schema))
            txn.write(
                quarantine=invalid_df.withColumn(
                    "bad_fields", missing_required_fields(schema)
                )
            )
    return df.filter(has_required_fields(schema))


def merge_schema_versions(
    paths: Mapping[str, str], schema: RecordSchema, store: Store
) -> DataFrame:
    """Merge Parquet datasets with different schema versions into one table and return its rows.

    A single dataset may mix versions. Each dataset's name is recorded in the ``origin`` column.
    Missing nullable columns are filled with null; any other schema mismatch raises an error.
    """
    if not store.is_done("unify"):
        source_dfs = [
            Dataset(path, schema.struct)
            .read_checked(store.spark, evolving=True)
            .select(lit(origin).alias("origin"), "*")
            for origin, path in paths.items()
        ]
        with store.transaction("unify") as txn:
            txn.write(records=reduce(DataFrame.unionByName, source_dfs))
    return store.read("records")


def migrate_containers(
    files_df: DataFrame, schema: RecordSchema, store: Store
) -> DataFrame:
    """Migrate the Avro container files in ``files_df`` to one Parquet table and return its rows.

    For a corrupt file, records from the leading intact blocks are kept and flagged as ``salvaged``.
    The ``files`` table tracks each processed file and its ``problem``, if any. Later runs skip
    the files it lists.
    """
    if store.has_table("files"):
        files_df = files_df.join(store.read("files"), "file_id", "left_anti")
    containers = read_containers(files_df, schema)
    records = containers.leading_records.select(
        "file_id",
        (col("place") + 1).alias("ordinal"),
        "file_path",
        *schema.columns,
        col("damaged").alias("salvaged"),
    )
    with store.transaction(store.next_label("migrate")) as txn:
        txn.write(records=records, files=containers.files)
    return store.read("records")
