"""Supported file formats for reading and writing records."""

from lakepost.errors import require_one_of

# Maps format names to Spark data sources. Avro is referenced by its class name, since the class
# ships with Spark SQL; the short name would require the separate spark-avro package.
DATA_SOURCES = {
    "parquet": "parquet",
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
}


def get_data_source(file_format: str) -> str:
    """Return the Spark data source for a case-sensitive format name."""
    require_one_of("format", file_format, DATA_SOURCES)
    return DATA_SOURCES[file_format]
