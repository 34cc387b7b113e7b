"""Base class and helpers for streaming jobs: exactly-once micro-batches and run modes."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from lakepost.session import tuned
from lakepost.sinks.store import TableOutput, Store, Transaction, get_partition_paths
from lakepost.workspace import materialized

POLL_SECONDS = 0.02

# Partition column for incrementally updated tables.
PARTITION_COLUMN = "part"
# Partition count for such tables with no time in their keys. Updates rewrite affected partitions.
N_KEY_PARTITIONS = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to a store as a single commit.

    Spark may replay a micro-batch after a restart. The commit marks it as processed, and outputs
    and state stay consistent because they are committed together. The checkpoint is kept in the
    store's directory, so a new job on that directory resumes where the previous one stopped.
    """

    # Whether :meth:`prepare` uses Spark's built-in keyed state.
    has_keyed_state = False

    def __init__(self, store: Store):
        self.store = store

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Columns dropped here are not read."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Process one micro-batch of the prepared stream and write the results."""

    def tick(self) -> None:
        """Run any work due by wall-clock time. Called frequently, even during a micro-batch."""

    def flush(self) -> None:
        """Write any buffered data, as if the input had ended. Stop the stream first."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and commit a micro-batch unless it is already committed."""
        label = f"batch-{batch_id}"
        if not self.store.is_done(label):
            with self.store.transaction(label) as txn:
                self.process(batch_df, txn)
        elif self.has_keyed_state:
            # Spark only updates its state store if the micro-batch is evaluated.
            batch_df.write.save(format="noop", mode="append")

    def follow(self, stream_df: DataFrame, **trigger: str | bool) -> None:
        """Run until the stream ends, with a trigger such as ``processingTime="1 minute"``."""
        self._run(stream_df, self.handle, trigger, is_over=lambda query: False)

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.follow(stream_df, availableNow=True)

    def run_for(
        self,
        stream_df: DataFrame,
        duration: timedelta,
        trigger_interval: timedelta | None = None,
        now: Callable[[], float] = time.monotonic,
    ) -> bool:
        """Process micro-batches for ``duration`` and return whether the input ended first.

        With ``trigger_interval``, the job keeps polling, so the input never ends. The in-flight
        micro-batch always completes, so even the shortest run makes progress and no run overshoots
        by more than one micro-batch.
        """
        deadline = _RunDeadline(self, now() + duration.total_seconds(), now)
        if trigger_interval is None:
            return self._run(
                stream_df,
                deadline.handle,
                {"availableNow": True},
                lambda _: deadline.is_over,
            )
        trigger = {
            "processingTime": f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
        }
        return self._run(stream_df, deadline.handle, trigger, deadline.end_if_idle)

    def state(self, table: str) -> DataFrame | None:
        """Return a table as committed by earlier micro-batches, or None if it does not exist yet."""
        return self.store.read(table) if self.store.has_table(table) else None

    def update(
        self, txn: Transaction, table: str, changes_df: DataFrame, merge: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with ``merge(existing rows, changes_df)``.

        ``changes_df`` must have a ``part`` column derived from each row's key.
        """
        if not self.store.has_table(table):
            txn.write(**{table: TableOutput(changes_df, [PARTITION_COLUMN])})
            return
        with materialized(changes_df) as updates_df:
            partition_paths = get_partition_paths(updates_df, [PARTITION_COLUMN])
            txn.write(
                **{
                    table: TableOutput(
                        merge(self.store.read(table, partition_paths), updates_df),
                        [PARTITION_COLUMN],
                    )
                }
            )
            txn.replace(table, partition_paths)

    def _run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        trigger: dict[str, str | bool],
        is_over: Callable[[StreamingQuery], bool],
    ) -> bool:
        """Run a streaming query while calling :meth:`tick`. Return whether it ended on its own."""
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        with tuned(stream_df.sparkSession):
            query = writer.start(checkpointLocation=f"{self.store.folder}/_checkpoint")
        try:
            while query.isActive and not is_over(query):
                self.tick()
                time.sleep(POLL_SECONDS)
            if is_over(query):
                return False
            query.awaitTermination()
            return True
        finally:
            query.stop()


def key_partition(*keys: str) -> Column:
    """Return the hash partition column ``part`` for a table whose keys have no time component."""
    return pmod(F.hash(*keys), lit(N_KEY_PARTITIONS)).alias(PARTITION_COLUMN)


def make_upsert(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``. Key values must not be null."""
    return lambda existing_df, updates_df: updates_df.unionByName(
        existing_df.join(updates_df, list(keys), "left_anti")
    )


class _RunDeadline:
    """Enforces a deadline on a job, stopping it only between micro-batches."""

    def __init__(self, job: StreamJob, deadline: float, now: Callable[[], float]):
        self._job = job
        self._deadline = deadline
        self._now = now
        self._lock = threading.Lock()
        self._is_busy = self.is_over = False

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            if self.is_over:
                # Returning normally would make Spark mark the micro-batch as processed.
                raise InterruptedError(
                    "the time is up; the next run takes this micro-batch"
                )
            self._is_busy = True
        n_commits_before = self._job.store.n_commits
        self._job.handle(batch_df, batch_id)
        with self._lock:
            self._is_busy = False
            self.is_over = (
                self._job.store.n_commits > n_commits_before
                and self._now() >= self._deadline
            )

    def end_if_idle(self, query: StreamingQuery) -> bool:
        with self._lock:
            if (
                not self._is_busy
                and self._now() >= self._deadline
                and query.lastProgress
            ):
                self.is_over = True
            return self.is_over
