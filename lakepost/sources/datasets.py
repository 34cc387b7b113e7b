"""Read and validate data lake datasets against a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    try_reflect,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakepost.errors import OptionError, SchemaError
from lakepost.files import Location
from lakepost.formats import get_data_source
from lakepost.jvm import register_java_class

SAMPLING_COLUMN = "draw"


@dataclass(frozen=True)
class Dataset:
    """A Parquet or Avro dataset: a file, directory or glob pattern, and its declared schema.

    Columns are matched by name. Undeclared columns are never read.
    """

    path: str
    schema: StructType
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        get_data_source(self.file_format)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read with the declared schema, without validating the file schemas."""
        return spark.read.load(
            self.path, get_data_source(self.file_format), self.schema
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List each file's ``path``, ``length`` and partition columns without opening it."""
        return spark.read.load(self.path, "binaryFile").drop(
            "content", "modificationTime"
        )

    def read_with_draw(self, spark: SparkSession) -> DataFrame:
        """Read the rows and add ``draw``, a pseudorandom sampling key that is stable on retry.

        The key is a hash of the row's position in the files, so duplicate rows get different keys.
        """
        if self.file_format == "parquet":
            sampling_key = xxhash64("_metadata.file_path", "_metadata.row_index")
        else:
            sampling_key = xxhash64(monotonically_increasing_id())
        return self.read(spark).withColumn(SAMPLING_COLUMN, sampling_key)

    def only(self, columns: Collection[str]) -> Dataset:
        """Return a copy of the dataset with its schema pruned to the given columns."""
        if unknown := set(columns) - set(self.schema.names):
            raise OptionError(
                f"the schema of {self.path} has no column for {sorted(unknown)}"
            )
        return replace(
            self, schema=StructType([f for f in self.schema if f.name in columns])
        )

    def read_checked(self, spark: SparkSession, evolving: bool = False) -> DataFrame:
        """Validate the dataset with :meth:`check`, then :meth:`read` it."""
        self.check(spark, evolving)
        return self.read(spark)

    def check(self, spark: SparkSession, evolving: bool = False) -> None:
        """Raise ``SchemaError`` if any file lacks a declared column or has a type mismatch.

        With ``evolving``, files may omit nullable columns, which are read as null. Executors read
        every footer or header, and only the distinct schemas are collected to the driver.
        """
        for path, actual_types in self._versions(spark).items():
            if actual_types is None:
                raise SchemaError(f"{path} cannot be read as {self.file_format}")
            if mismatches := find_schema_mismatches(
                self.schema, actual_types, evolving
            ):
                raise SchemaError(
                    f"{path} does not fit its schema: {'; '.join(mismatches)}"
                )

    def _versions(self, spark: SparkSession) -> dict[str, dict[str, str] | None]:
        """Map one file per schema version to its column types, or to None if it is unreadable."""
        if self.file_format == "parquet" and Location(spark, self.path).is_file():
            return {self.path: dict(spark.read.parquet(self.path).dtypes)}
        files_df = self.files(spark)
        partition_cols = files_df.drop("path", "length").columns
        partition_types = {
            f.name: f.dataType.simpleString()
            for f in self.schema
            if f.name in partition_cols
        }
        reader_class = register_java_class(spark, __package__, "FileColumns")
        file_schema = try_reflect(reader_class, lit(self.file_format), "path").alias(
            "listing"
        )
        schemas_df = files_df.coalesce(spark.sparkContext.defaultParallelism).select(
            "path", file_schema
        )
        versions = {}
        for schema_text, path in (
            schemas_df.groupBy("listing").agg(F.min("path")).collect()
        ):
            file_types = (line.split("\t") for line in (schema_text or "").splitlines())
            versions[path] = (
                None if schema_text is None else dict(file_types) | partition_types
            )
        return versions


def find_schema_mismatches(
    declared_schema: StructType, actual_types: Mapping[str, str], evolving: bool = False
) -> list[str]:
    """List the mismatches between ``actual_types`` and the declared schema, ignoring case."""

    def normalize_type(dtype: str) -> str:
        # Both timestamp types have the same physical representation.
        return dtype.lower().replace("timestamp_ntz", "timestamp")

    types_by_name = {name.lower(): dtype for name, dtype in actual_types.items()}
    mismatches = []
    for field in declared_schema:
        expected = field.dataType.simpleString()
        actual = types_by_name.get(
            field.name.lower(), expected if evolving and field.nullable else "missing"
        )
        if normalize_type(actual) != normalize_type(expected):
            mismatches.append(f"{field.name} is {actual}, declared {expected}")
    return mismatches
