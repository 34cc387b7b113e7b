"""Continuous imports that store each record as soon as it arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakepost.errors import OptionError
from lakepost.functions import clock
from lakepost.jobs.intake import LEDGER, ImportSpec, outcome_counts
from lakepost.schemas import RecordSchema
from lakepost.session import ensure_min_partitions
from lakepost.sinks.store import Store, Transaction, sanitize_partition_value
from lakepost.sources.queues import message_time
from lakepost.streaming.job import StreamJob


class LedgerImport(StreamJob):
    """Imports deliveries and counts each in an audit ledger as stored, dropped or quarantined.

    Each instance is one run; records and ledger rows are tagged with its ``run_no``.
    """

    def __init__(self, store: Store, spec: ImportSpec):
        super().__init__(store)
        self.spec = spec
        self.run_no = store.noted("run_no", 0) + 1

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        hour_start = clock.window_start(col("received_ts"), timedelta(hours=1))
        run_no = lit(self.run_no).alias("run_no")
        with self.spec.intake(ensure_min_partitions(batch_df)) as intake:
            by_hour = intake.deliveries.groupBy(
                run_no, "queue_name", hour_start.alias("hour_start")
            )
            txn.write(
                records=self.spec.output(intake.kept("delivery_id", run_no)),
                quarantine=intake.quarantined(),
                ledger=by_hour.agg(*outcome_counts()),
            )
        txn.note["run_no"] = self.run_no

    def ledger(self, *group_cols: str) -> DataFrame:
        """Sum the ledger counts by any of ``run_no``, ``queue_name`` and ``hour_start``."""
        ledger_df = self.store.read(LEDGER)
        count_cols = [name for name in ledger_df.columns if name.startswith("n_")]
        return ledger_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )


class WindowImport(StreamJob):
    """Imports records partitioned by tumbling event-time window, and optionally by queue.

    There is no watermark: a record is appended to its window's partition however late it arrives.
    """

    def __init__(
        self,
        store: Store,
        spec: ImportSpec,
        window_size: timedelta,
        per_queue: bool = False,
    ):
        super().__init__(store)
        self.spec = spec
        self.folders = (
            {"queue": sanitize_partition_value(col("queue_name"))} if per_queue else {}
        )
        self.folders["window_start"] = clock.window_start(message_time(), window_size)

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        partition_cols = (value.alias(name) for name, value in self.folders.items())
        with self.spec.intake(ensure_min_partitions(batch_df)) as intake:
            records_df = intake.kept("delivery_id", "queue_name", *partition_cols)
            txn.write(
                records=self.spec.output(records_df, list(self.folders)),
                quarantine=intake.quarantined(),
            )


class RawImport(StreamJob):
    """Imports each payload, without decoding it, into a single string field of a record."""

    def __init__(self, store: Store, schema: RecordSchema, target_field: str):
        super().__init__(store)
        self.schema = schema
        self.target = schema.field(target_field)
        if not self.target.is_string or any(
            field != self.target for field in schema.required
        ):
            raise OptionError(
                f"{target_field} must be a string, and all other fields nullable"
            )

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        payload = col("payload")
        values = {
            field: lit(None).cast(field.spark_type) for field in self.schema.fields
        }
        values[self.target] = payload
        fields = [value.alias(field.column) for field, value in values.items()]
        is_valid = payload.isNotNull() | lit(self.target.nullable)
        txn.write(
            records=batch_df.filter(is_valid).select(
                "delivery_id", "message_id", "sent_ts", *fields
            ),
            quarantine=batch_df.filter(~is_valid).withColumn(
                "reason", lit("no_payload")
            ),
        )
