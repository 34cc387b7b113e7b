"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import math
import os
import threading
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakepost.errors import OptionError
from lakepost.jobs.exporting import ExportSpec
from lakepost.jobs.intake import QUARANTINE, RECORDS, ImportSpec
from lakepost.operators.sent_runs import SENT_ORDER
from lakepost.plans import imports, imports_sql, streams_sql, tables
from lakepost.plans.audits import SCORE_BATCH_GRAMMAR
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.plans.imports import CARD_IMPORT
from lakepost.plans.streams import QUARTER_HOUR
from lakepost.schemas import SCORE
from lakepost.sinks.outbox import OUTBOX_TABLE
from lakepost.sinks.store import Store
from lakepost.sources.queues import ARRIVAL_ORDER, read_stoppable_stream
from lakepost.streaming.batching import OPEN_BATCHES, ForwardingJob, ContinuousExport
from lakepost.streaming.deliveries import LateDeliveryRouter, RedeliveryFilter
from lakepost.streaming.imports import LedgerImport, RawImport, WindowImport
from lakepost.streaming.job import StreamJob
from lakepost.streaming.monitors import CardStatusMonitor, QueueTrafficMonitor
from lakepost.streaming.panes import ProcessingTimePaneImport, EventTimePaneImport
from lakepost.streaming.run_completion import RUNS_TABLE, RunCompletionTracker
from lakepost.streaming.score_latency import (
    LATENCIES_TABLE,
    ScoreLatencyTracker,
    side_by_side,
)
from tests.builders import (
    SMALL_CARD_SCHEMA,
    make_arrow_table,
    at,
    delivery,
    make_dataframe,
    messages,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.odd_tables import write_edge_case_tables

NUM_INPUT_BATCHES = 3
TRIGGER_INTERVAL = timedelta(milliseconds=50)
ORDER_DEPENDENT_COLUMNS = ("terminal_id", "message_id")


class ReplayHarness:
    """Replays the edge-case tables in batches, restarting the job from its store for each."""

    def __init__(self, store: Store, folder: Path):
        self.spark = store.spark
        self.store_folder = store.folder
        self.source = write_edge_case_tables(folder / "tables")
        self.feed = folder / "feed"

    def run(
        self, make_job: Callable[[Store], StreamJob], combine=None, **sort_keys
    ) -> StreamJob:
        """Replay all batches, failing the second after its commit but before Spark checkpoints."""
        for batch_index in range(NUM_INPUT_BATCHES):
            streams = [
                self._arrive(name, columns, batch_index)
                for name, columns in sort_keys.items()
            ]
            stream = combine(*streams) if combine else streams[0]
            if batch_index == 1:
                self._stop_after_commit(
                    make_job(Store(self.spark, self.store_folder)), stream
                )
            job = make_job(Store(self.spark, self.store_folder))
            job.drain(stream)
        return job

    def check(self, result, sql: str) -> None:
        connection = connect_duckdb(self.source)
        assert_matches_sql(
            result.select(*connection.sql(sql).columns).toArrow(), connection, sql
        )

    def _arrive(self, name: str, sort_columns, batch_index: int):
        rows = pq.read_table(f"{self.source}/{name}.parquet")
        rows = rows.sort_by([(column, "ascending") for column in sort_columns])
        batch_size = math.ceil(len(rows) / NUM_INPUT_BATCHES)
        folder = self.feed / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.slice(batch_index * batch_size, batch_size),
            folder / f"{batch_index}.parquet",
        )
        return tables.stream(self.spark, str(self.feed), name)

    @staticmethod
    def _stop_after_commit(job: StreamJob, stream) -> None:
        original_handle = job.handle

        def commit_and_fail(batch, batch_id):
            original_handle(batch, batch_id)
            raise RuntimeError("stopped by the test")

        job.handle = commit_and_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.drain(stream)


@pytest.fixture
def replay(store, tmp_path) -> ReplayHarness:
    return ReplayHarness(store, tmp_path)


def test_event_time_pane_import(replay):
    job = replay.run(
        lambda store: EventTimePaneImport(store, CARD_IMPORT),
        queue_messages=ARRIVAL_ORDER,
    )
    job.flush()
    job.flush()
    replay.check(job.store.read(RECORDS), imports_sql.PANE_RECORDS)
    pane_dirs = list(Path(job.store.folder, RECORDS).glob("queue=*/pane_no=*"))
    assert {len(list(pane_dir.rglob("part-*"))) for pane_dir in pane_dirs} == {1}


def test_pane_import_keeps_all_records_when_files_arrive_out_of_order(replay):
    job = replay.run(
        lambda store: EventTimePaneImport(store, CARD_IMPORT),
        queue_messages=ORDER_DEPENDENT_COLUMNS,
    )
    job.flush()
    replay.check(
        job.store.read(RECORDS), f"SELECT delivery_id FROM ({imports_sql.PANE_RECORDS})"
    )


def test_window_import(replay):
    def make_job(store):
        return WindowImport(store, CARD_IMPORT, QUARTER_HOUR, per_queue=True)

    job = replay.run(make_job, queue_messages=ORDER_DEPENDENT_COLUMNS)
    replay.check(job.store.read(RECORDS), imports_sql.WINDOW_RECORDS)


def test_ledger_import(replay):
    job = replay.run(
        lambda store: LedgerImport(store, CARD_IMPORT),
        queue_messages=ORDER_DEPENDENT_COLUMNS,
    )
    replay.check(job.ledger("queue_name", "hour_start"), imports_sql.HOURLY_LEDGER)
    totals = job.ledger().first()
    assert job.store.read(RECORDS).count() == totals.n_kept
    assert job.store.read(QUARANTINE).count() == totals.n_invalid + totals.n_null_key


def test_raw_import(replay):
    def make_job(store):
        return RawImport(store, SCORE, "transaction_scores")

    job = replay.run(make_job, queue_messages=ORDER_DEPENDENT_COLUMNS)
    replay.check(job.store.read(RECORDS), imports_sql.RAW_RECORDS)
    null_payload_sql = "SELECT delivery_id FROM queue_messages WHERE payload IS NULL"
    replay.check(job.store.read(QUARANTINE), null_payload_sql)
    with pytest.raises(OptionError):
        RawImport(job.store, SCORE, "scores")


def test_continuous_export(replay):
    spec = replace(SCORE_EXPORT, batch_size=10)
    job = replay.run(
        lambda store: ContinuousExport(store, spec), score_summaries=["summary_id"]
    )
    replay.check(job.store.read(OUTBOX_TABLE), streams_sql.FULL_SCORE_BATCHES)
    job.flush()
    total_df = job.store.read(OUTBOX_TABLE).selectExpr("sum(n_records) AS n")
    replay.check(total_df, "SELECT count(*) AS n FROM score_summaries")


def test_forwarding_job(replay):
    export_spec = ExportSpec(
        "address_name", "places", shards=1, batch_size=50, target_field="place"
    )

    def make_job(store):
        return ForwardingJob(store, CARD_IMPORT, export_spec, QUARTER_HOUR)

    job = replay.run(make_job, queue_messages=ARRIVAL_ORDER)
    closed_windows_sql = f"FROM ({streams_sql.PLACE_BATCHES}) QUALIFY window_start < max(window_start) OVER ()"
    replay.check(job.store.read(OUTBOX_TABLE), closed_windows_sql)
    job.flush()
    replay.check(job.store.read(OUTBOX_TABLE), streams_sql.PLACE_BATCHES)


def test_queue_traffic(replay):
    window_size = timedelta(seconds=50)
    job = replay.run(
        lambda store: QueueTrafficMonitor(store, window_size),
        queue_messages=ORDER_DEPENDENT_COLUMNS,
    )
    replay.check(job.read(), streams_sql.QUEUE_TRAFFIC)
    parquet_df = replay.spark.read.parquet(f"{job.store.folder}/{job.table}")
    replay.check(parquet_df, streams_sql.QUEUE_TRAFFIC)


def test_card_status(replay):
    replay.check(
        replay.run(CardStatusMonitor, queue_messages=ORDER_DEPENDENT_COLUMNS).read(),
        streams_sql.CARD_STATUS,
    )


def test_allowed_lateness(replay):
    def make_job(store):
        return LateDeliveryRouter(store, QUARTER_HOUR, timedelta(days=1))

    job = replay.run(make_job, queue_messages=ARRIVAL_ORDER)
    replay.check(job.counts(), streams_sql.TIMELINESS_COUNTS)


def test_deduplicates_deliveries(replay):
    job = replay.run(RedeliveryFilter, queue_messages=ARRIVAL_ORDER)
    replay.check(job.store.read("first_deliveries"), streams_sql.FIRST_DELIVERIES)


def test_run_completion(replay):
    def make_job(store):
        return RunCompletionTracker(store, SCORE_BATCH_GRAMMAR)

    job = replay.run(make_job, outbound_messages=SENT_ORDER)
    replay.check(job.store.read(RUNS_TABLE), streams_sql.RUN_COMPLETIONS)
    completed_runs_sql = f"SELECT * EXCLUDE n_after FROM ({streams_sql.RUN_COMPLETIONS}) WHERE n_after >= 0"
    replay.check(job.store.read("notices"), completed_runs_sql)


def test_score_latency(replay):
    job = replay.run(
        lambda store: ScoreLatencyTracker(store, CARD_IMPORT, timedelta(minutes=10)),
        side_by_side,
        queue_messages=ORDER_DEPENDENT_COLUMNS,
        score_summaries=["product"],
    )
    replay.check(job.store.read(LATENCIES_TABLE), streams_sql.SCORE_LATENCIES)


def test_processing_time_pane_closes_on_time_after_restart(spark, store):
    def restart_job_at(seconds: float) -> ProcessingTimePaneImport:
        reopened_store = Store(spark, store.folder)
        return ProcessingTimePaneImport(
            reopened_store, ImportSpec(SMALL_CARD_SCHEMA), now=lambda: seconds
        )

    arrivals = {0: "junk", 100: {"HPAN": "a"}, 699: {"HPAN": "b"}, 700: {"HPAN": "c"}}
    for batch_id, (seconds, payload) in enumerate(arrivals.items()):
        restart_job_at(seconds).handle(messages(spark, [payload]), batch_id)
    for seconds, n_stored in ((1299, 2), (1300, 3)):
        idle_job = restart_job_at(seconds)
        idle_job.tick()
        stored_rows = collect_sorted_rows(
            idle_job.store.read(RECORDS), "pane_no", "hpan"
        )
        assert stored_rows == [(0, "a"), (0, "b"), (1, "c")][:n_stored]


@pytest.fixture
def short_feed(spark, tmp_path) -> str:
    payloads = [{"HPAN": "1"}, {"HPAN": ""}, {}, None] * 10
    return write_tables(tmp_path, queue_messages=map(delivery, range(40), payloads))


class DeliveryFileSource:
    """A streaming file source that tests add Parquet files of deliveries to."""

    def __init__(self, spark, folder: Path):
        self.data_dir = str(folder)
        self._files = folder / "queue_messages.parquet"
        self._files.mkdir()
        self.one_file_at_a_time = tables.stream(
            spark, self.data_dir, "queue_messages", 1
        )

    def add(self, *deliveries: dict) -> None:
        name = f"{deliveries[0]['delivery_id']}.parquet"
        pq.write_table(
            make_arrow_table("queue_messages", deliveries), self._files / f".{name}"
        )
        arrival_time = deliveries[0]["received_ts"].timestamp()
        os.utime(self._files / f".{name}", (arrival_time, arrival_time))
        (self._files / f".{name}").rename(self._files / name)


@pytest.fixture
def feed(spark, tmp_path) -> DeliveryFileSource:
    return DeliveryFileSource(spark, tmp_path)


def test_processing_time_panes_store_accepted_deliveries_exactly_once(
    spark, short_feed
):
    stored_rows = imports.import_clock_panes(spark, short_feed).collect()
    assert sorted(row.delivery_id for row in stored_rows) == list(range(0, 40, 4))
    assert all(
        0 <= (row.arrived_ts - row.pane_start).total_seconds() < 1
        for row in stored_rows
    )


def test_timed_run_closes_pane_when_source_is_idle(store, feed):
    def now() -> float:
        """Return a fake time that advances ten minutes per commit."""
        return 600.0 * store.n_commits

    feed.add(delivery(0, {"HPAN": "a"}))
    job = ProcessingTimePaneImport(store, ImportSpec(SMALL_CARD_SCHEMA), now=now)
    job.run_for(feed.one_file_at_a_time, timedelta(minutes=15), TRIGGER_INTERVAL, now)
    assert collect_sorted_rows(store.read(RECORDS), "pane_no", "hpan") == [(0, "a")]


def test_pane_closes_during_slow_micro_batch(store, feed):
    clock_seconds = [0.0]
    pane_closed = threading.Event()

    class SlowPaneImport(ProcessingTimePaneImport):
        def process(self, batch, step):
            if store.n_commits:
                clock_seconds[0] = 600.0
                assert pane_closed.wait(60)
            super().process(batch, step)

        def tick(self):
            super().tick()
            if store.noted("n_panes"):
                pane_closed.set()

    feed.add(delivery(0, {"HPAN": "a"}))
    feed.add(delivery(1, {"HPAN": "b"}))
    job = SlowPaneImport(
        store, ImportSpec(SMALL_CARD_SCHEMA), now=lambda: clock_seconds[0]
    )
    job.drain(feed.one_file_at_a_time)
    job.flush()
    assert collect_sorted_rows(store.read(RECORDS), "pane_no", "hpan") == [
        (0, "a"),
        (1, "b"),
    ]


def test_timed_run_ingests_files_that_arrive_while_idle(store, feed):
    class InputGeneratingImport(LedgerImport):
        n_fed = 0

        def tick(self):
            if self.n_fed == store.n_commits:
                feed.add(delivery(self.n_fed, {"HPAN": "1"}))
                self.n_fed += 1

    job = InputGeneratingImport(store, ImportSpec(SMALL_CARD_SCHEMA))
    duration = timedelta(minutes=1)
    assert not job.run_for(
        feed.one_file_at_a_time,
        duration,
        TRIGGER_INTERVAL,
        lambda: 40.0 * store.n_commits,
    )
    assert collect_sorted_rows(store.read(RECORDS), "delivery_id") == [(0,), (1,)]


def test_timed_run_propagates_query_failure(store, feed):
    feed.add(delivery(0, "junk"))
    job = LedgerImport(store, ImportSpec(SMALL_CARD_SCHEMA, on_reject="fail"))
    with pytest.raises(StreamingQueryException):
        job.run_for(feed.one_file_at_a_time, timedelta(0), TRIGGER_INTERVAL)


def test_backlog_is_split_across_timed_runs(spark, feed):
    for first_id in (0, 4, 8):
        feed.add(
            *map(delivery, range(first_id, 12), [{"HPAN": "1"}, {"HPAN": ""}, {}, None])
        )
    runs_df = imports.import_timed_run(spark, feed.data_dir, minutes=0, batch_bytes=1)
    assert collect_sorted_rows(runs_df) == [
        (run_no, "IN.A", 4, 1, 1, 1, 1) for run_no in (1, 2, 3)
    ]
    assert imports.import_timed_run(spark, feed.data_dir).count() == 1


def test_timed_run_can_stop_partway_through_single_file(spark, store, short_feed):
    stream = read_stoppable_stream(spark, tables.dataset(short_feed, "queue_messages"))
    job = LedgerImport(store, ImportSpec(SMALL_CARD_SCHEMA))
    job.run_for(stream, timedelta(0))
    assert job.ledger().first().n_received == 20


def test_forwarding_job_state_stays_bounded(spark, store):
    export_spec = ExportSpec("hpan", "cards", shards=1, batch_size=50)
    job = ForwardingJob(
        store, ImportSpec(SMALL_CARD_SCHEMA), export_spec, timedelta(seconds=1)
    )
    state_sizes = []
    for i in range(20):
        job.handle(
            make_dataframe(spark, "queue_messages", [delivery(i, {"HPAN": "1"})]), i
        )
        state_sizes.append(pq.read_table(f"{store.folder}/{OPEN_BATCHES}").num_rows)
    assert state_sizes == [1] * 20
    job.handle(
        make_dataframe(spark, "queue_messages", [delivery(3, {"HPAN": "late"})]), 20
    )
    job.flush()
    outbox_rows = collect_sorted_rows(
        store.read(OUTBOX_TABLE), "window_start", "batch", "n_records"
    )
    assert outbox_rows == [*((at(i), 0, 1) for i in range(19)), (at(19), 0, 2)]


def test_deduplication_does_not_scan_previous_output(
    store, feed, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "2")
    for delivery_id in range(0, 40, 2):
        feed.add(
            delivery(delivery_id, "new"),
            delivery(delivery_id + 1, "again", message_id="m0"),
        )
    with monkeypatch.context() as patch:
        patch.delattr(Store, "_scan")
        RedeliveryFilter(store).drain(feed.one_file_at_a_time)
    assert store.n_commits == 20
    assert (
        collect_sorted_rows(store.read("first_deliveries"), "payload")
        == [("new",)] * 20
    )
