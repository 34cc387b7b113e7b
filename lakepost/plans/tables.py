"""Input tables and output stores for the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED
from lakepost.sinks.store import Store
from lakepost.sources import queues
from lakepost.sources.datasets import Dataset
from lakepost.workspace import make_unique_path

SCHEMAS: dict[str, StructType | str] = {
    "queue_messages": queues.ENVELOPE_SCHEMA,
    "card_transactions": CARD_NULLABLE.struct,
    "card_archive": CARD_REQUIRED.struct,
    "xml_messages": "message_no long, received_ts timestamp_ntz, charset_name string, body binary",
    "score_summaries": """
        summary_id long, utrnno long, product string, scored_ts timestamp_ntz,
        transaction_scores string""",
    "score_details": """
        detail_id long, utrnno long, scorer struct<code: string, revision: int>,
        offers array<struct<product: string, points: int, reasons: array<string>>>""",
    "score_files": "file_id long, file_path string, file_bytes binary",
    "outbound_messages": """
        outbound_id long, run_id long, queue_name string, sent_ts timestamp_ntz, payload string""",
    "job_options": """
        job_id long, direction string, export_mode string, source_format string, dataset string,
        card_schema string, source_field string, target_field string, queue_name string,
        root_tag string, number_of_batches int, batch_size int, max_num_records int""",
}


def dataset(data_dir: str, name: str) -> Dataset:
    """Return the dataset for table ``name``, stored in the file or directory ``name.parquet``."""
    schema = SCHEMAS[name]
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return Dataset(f"{data_dir}/{name}.parquet", struct_type)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return dataset(data_dir, name).read(spark)


def read_with_draw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, adding a reproducible random number to each row."""
    return dataset(data_dir, name).read_with_draw(spark)


def stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table in size-limited micro-batches, for jobs that do not depend on row order."""
    return queues.read_rate_limited_stream(spark, dataset(data_dir, name), batch_bytes)


def read_ordered_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table for jobs that require ordered rows.

    Stored tables are unordered, so all available rows form one micro-batch that the job sorts.
    """
    return queues.read_stream(spark, dataset(data_dir, name))


def new_store(spark: SparkSession, job: str) -> Store:
    """Create an empty store in the shared workspace directory."""
    return Store(spark, make_unique_path(spark, job))
