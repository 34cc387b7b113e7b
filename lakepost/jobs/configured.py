"""Run jobs from a table of options: apply defaults, reject invalid jobs and run the rest.

Jobs run concurrently, each with its own store. A rejected job writes nothing and does not affect
the other jobs.
"""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when, xxhash64

from lakepost.errors import OptionError
from lakepost.formats import get_data_source
from lakepost.functions import protocol
from lakepost.functions.globs import matches_glob
from lakepost.jobs import exporting, importing
from lakepost.jobs.exporting import ExportSpec
from lakepost.jobs.intake import ImportSpec, is_kept
from lakepost.schemas import RecordSchema
from lakepost.session import run_concurrently
from lakepost.sinks.store import Store
from lakepost.sources.avro_containers import read_containers
from lakepost.sources.datasets import SAMPLING_COLUMN, Dataset

log = logging.getLogger(__name__)

# A validated job. Calling it runs the job and returns its outbox or ledger.
JobRunner = Callable[[], DataFrame]

MAX_NAME_LENGTH = 100

# Default values for unset options.
DEFAULTS = {
    "direction": "export",
    "export_mode": "export_data",
    "source_format": "parquet",
    "max_num_records": importing.DEFAULT_LIMIT,
}


class ExportSources:
    """Sources for export jobs: Parquet tables by name and stored Avro files by glob pattern."""

    def __init__(
        self, tables: Mapping[str, Dataset], files: DataFrame, file_schema: RecordSchema
    ):
        self._tables = tables
        self._files = files
        self._file_schema = file_schema
        self._decoded: dict[str, DataFrame] = {}
        self._decoding = threading.Lock()

    def columns(self, file_format: str, name: str | None) -> list[str]:
        """Return a dataset's column names without reading its data."""
        get_data_source(file_format)
        if name is None or (file_format == "parquet" and name not in self._tables):
            raise OptionError(f"unknown dataset {name!r}")
        if file_format == "avro":
            return self._file_schema.columns
        return self._tables[name].schema.names

    def read(self, file_format: str, name: str) -> DataFrame:
        """Read a dataset with its sampling column. Jobs with the same glob reuse decoded records."""
        if file_format == "parquet":
            return self._tables[name].read_with_draw(self._files.sparkSession)
        with self._decoding:
            if name not in self._decoded:
                matching_files = self._files.filter(
                    matches_glob(col("file_path"), name)
                )
                if matching_files.isEmpty():
                    raise OptionError(f"no file matches {name!r}")
                self._decoded[name] = read_containers(
                    matching_files, self._file_schema
                ).records
        return self._decoded[name].withColumn(
            SAMPLING_COLUMN, xxhash64("file_id", "place")
        )


def with_job_kind(options: DataFrame) -> DataFrame:
    """Apply the defaults, and add each job's ``kind``: import, data, count or final.

    Existing schedules rely on two fallbacks: any direction other than ``export`` is an import, and
    any unknown export mode sends the final marker. Both comparisons are case-insensitive.
    """
    mode = lower("export_mode")
    kind = (
        when(lower("direction") != "export", "import")
        .when(mode == "export_data", "data")
        .when(mode == "export_records_count", "count")
        .otherwise("final")
    )
    return options.fillna(DEFAULTS).withColumn("kind", kind)


def send_final_markers(options: DataFrame, store: Store) -> DataFrame:
    """Send an end-of-run marker to the queue of each ``final`` job."""
    final_jobs = with_job_kind(options).filter(col("kind") == "final")
    markers = final_jobs.select(
        "job_id", "queue_name", lit(protocol.FINAL_MARKER).alias("payload")
    )
    return exporting.send(
        store, "final", col("queue_name"), lambda: markers, ["job_id"]
    )


def run_exports(options: DataFrame, sources: ExportSources, folder: str) -> DataFrame:
    """Run export jobs into ``folder/<queue>/job-<id>`` and return per-job outcomes and counts."""

    def prepare_job(job: Row) -> JobRunner:
        store = _open_job_store(options, folder, job.queue_name, job.job_id)
        if job.kind == "final":
            return partial(exporting.export_final, job.queue_name, store)
        columns = sources.columns(job.source_format, job.dataset)
        if job.kind == "count":
            records = sources.read(job.source_format, job.dataset)
            return partial(exporting.export_count, records, job.queue_name, store)
        spec = ExportSpec(
            source_field=job.source_field,
            target_field=job.target_field,
            root_tag=job.root_tag,
            shards=job.number_of_batches,
            batch_size=job.batch_size,
            queue=job.queue_name,
            loose_tags=True,
        )
        spec.check_columns(columns)
        records = sources.read(job.source_format, job.dataset)
        return partial(exporting.export_data, records, spec, store)

    jobs = with_job_kind(options).filter(col("kind") != "import")
    results = _run_jobs(
        jobs, prepare_job, n_records=col("n_records"), n_messages=lit(1)
    )
    has_record_count = col("accepted") & (col("kind") != "final")
    return results.select(
        "job_id",
        when(col("accepted"), col("kind")).otherwise("error").alias("outcome"),
        when(has_record_count, col("n_records")).alias("n_records"),
        "n_messages",
    )


def run_imports(
    options: DataFrame,
    messages: DataFrame,
    schemas: Mapping[str, RecordSchema],
    folder: str,
) -> DataFrame:
    """Run import jobs into ``folder/<dataset>/job-<id>`` and return per-job statuses and counts.

    Each job tracks its own queue position, so jobs consume messages independently.
    """

    def prepare_job(job: Row) -> JobRunner:
        if job.card_schema not in schemas:
            raise OptionError(f"unknown schema {job.card_schema!r}")
        if job.target_field is None:
            raise OptionError("name the key field, or give the empty string for none")
        spec = ImportSpec(schemas[job.card_schema], job.target_field, job.source_format)
        queue_messages = messages.filter(col("queue_name") == lit(job.queue_name))
        store = _open_job_store(options, folder, job.dataset, job.job_id)
        return partial(
            importing.import_next, queue_messages, spec, store, job.max_num_records
        )

    jobs = with_job_kind(options).filter(col("kind") == "import")
    results = _run_jobs(jobs, prepare_job, n_read=lit(1), n_stored=is_kept())
    return results.select(
        "job_id",
        when(col("accepted"), "done").otherwise("error").alias("status"),
        *(
            when(col("accepted"), col(name)).alias(name)
            for name in ("n_read", "n_stored")
        ),
    )


def _run_jobs(
    jobs: DataFrame, prepare_job: Callable[[Row], JobRunner], **metrics: Column
) -> DataFrame:
    """Run the jobs and return each one's kind, ``accepted`` flag and summed output ``metrics``."""

    def try_run_job(job: Row) -> DataFrame | None:
        try:
            runner = prepare_job(job)
        except OptionError as error:
            log.info("job %s is refused: %s", job.job_id, error)
            return None
        metric_columns = (metric.cast("long") for metric in metrics.values())
        return runner().select(lit(job.job_id), lit(job.kind), *metric_columns)

    # Safe to collect: the options table has one row per job, regardless of data volume.
    job_configs = jobs.collect()
    outputs = run_concurrently(jobs.sparkSession, try_run_job, job_configs)
    outputs_by_id = {
        job.job_id: output
        for job, output in zip(job_configs, outputs)
        if output is not None
    }
    zero_metrics = jobs.select(
        "job_id", "kind", *(lit(0).alias(name) for name in metrics)
    )
    return (
        reduce(DataFrame.union, outputs_by_id.values(), zero_metrics)
        .groupBy("job_id", "kind")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("accepted", col("job_id").isin(list(outputs_by_id)))
    )


def _open_job_store(
    options: DataFrame, folder: str, name: str | None, job_id: int
) -> Store:
    """Open a job's store under ``folder``, sanitizing ``name`` to prevent path traversal."""
    parts = filter(None, (name or "").split("/"))
    safe_parts = (
        re.sub(r"^\.|[^\w.-]", "_", part, flags=re.ASCII)[:MAX_NAME_LENGTH]
        for part in parts
    )
    return Store(options.sparkSession, "/".join([folder, *safe_parts, f"job-{job_id}"]))
