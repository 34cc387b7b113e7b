"""Compare every built-in job that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakepost.plans import (
    audits,
    audits_sql,
    decoding,
    decoding_sql,
    exports,
    exports_sql,
    imports,
    imports_sql,
    lake,
    lake_sql,
    streams,
    streams_sql,
)
from lakepost.session import SMALL_INPUT_SETTING
from lakepost.workspace import CACHE_BYTES_CONFIG_KEY
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.odd_tables import write_edge_case_tables

EXPECTED_SQL_BY_PLAN = {
    exports.export_data: exports_sql.SCORE_BATCHES,
    exports.export_records_count: exports_sql.RECORD_COUNT_MESSAGE,
    exports.export_final: exports_sql.FINAL_MARKERS,
    exports.export_full_run: exports_sql.FULL_RUN_MESSAGES,
    exports.export_first_line: exports_sql.FIRST_LINE_BATCHES,
    exports.export_single_line: exports_sql.SINGLE_LINE_BATCHES,
    exports.export_card_field: exports_sql.AMOUNT_BATCHES,
    exports.export_binary_field: exports_sql.BODY_BATCHES,
    exports.export_keyed_batches: exports_sql.TERMINAL_BATCHES,
    exports.export_size_capped: exports_sql.SIZE_CAPPED_BATCHES,
    exports.export_daily_increments: exports_sql.DAILY_BATCHES,
    exports.replay_lake_to_queue: exports_sql.CARD_JSON_MESSAGES,
    exports.record_to_xml: exports_sql.CARD_DOCUMENTS,
    exports.nested_to_xml: exports_sql.DETAIL_DOCUMENTS,
    imports.import_parquet_panes: imports_sql.PANE_RECORDS,
    imports.import_avro_windows: imports_sql.WINDOW_TOTALS,
    imports.import_parquet_windows: imports_sql.WINDOW_RECORDS,
    imports.import_raw_strings: imports_sql.RAW_RECORDS,
    imports.import_restart: imports_sql.HOURLY_LEDGER,
    imports.import_required_schema: imports_sql.REQUIRED_RECORDS,
    imports.import_any_schema: imports_sql.TAP_RECORDS,
    imports.import_avro_dataset: imports_sql.UNFILTERED_RECORDS,
    imports.import_bounded_runs: imports_sql.TWO_BOUNDED_RUNS,
    imports.import_drain_backlog: imports_sql.BACKLOG_RUNS,
    imports.import_fail_fast: imports_sql.QUEUE_VERDICTS,
    imports.import_partitioned: imports_sql.DESTINATION_TOTALS,
    imports.run_import_jobs: imports_sql.IMPORT_JOB_RESULTS,
    decoding.decode_messages: decoding_sql.DECODED_RECORDS,
    decoding.decode_quarantine: decoding_sql.REJECTED_DELIVERIES,
    decoding.replay_quarantine: decoding_sql.REPAIRED_RECORDS,
    decoding.missing_required_fields: decoding_sql.MISSING_FIELDS,
    decoding.key_filter_profile: decoding_sql.KEY_FILTER_EFFECTS,
    decoding.schema_drift: decoding_sql.UNKNOWN_FIELDS,
    decoding.propose_queue_schemas: decoding_sql.QUEUE_SCHEMAS,
    lake.scan_declared_schema: lake_sql.COMPLETE_ROWS,
    lake.scan_mixed_schemas: lake_sql.UNIFIED_ROWS,
    lake.write_labelled_shards: lake_sql.SHARD_MANIFEST,
    lake.merge_transactions: lake_sql.MERGED_ROWS,
    lake.append_new_transactions: lake_sql.NEW_VERSIONS,
    lake.reconcile_queue_lake: lake_sql.QUEUE_LAKE_COMPARISON,
    lake.sequence_gaps: lake_sql.COUNTER_GAPS,
    streams.stream_batches: streams_sql.FULL_SCORE_BATCHES,
    streams.stream_bridge: streams_sql.PLACE_BATCHES,
    streams.stream_window_counts: streams_sql.QUEUE_TRAFFIC,
    streams.stream_upsert_card_status: streams_sql.CARD_STATUS,
    streams.stream_allowed_lateness: streams_sql.TIMELINESS_COUNTS,
    streams.stream_drop_redeliveries: streams_sql.FIRST_DELIVERIES,
    streams.stream_score_latency: streams_sql.SCORE_LATENCIES,
    streams.stream_run_completion: streams_sql.RUN_COMPLETIONS,
    audits.export_text_audit: audits_sql.TEXT_AUDIT,
    audits.export_loss_report: audits_sql.ONE_LINE_LOSSES,
    audits.unpack_batches: audits_sql.UNPACKED_RECORDS,
    audits.reconcile_export_runs: audits_sql.RUN_RECONCILIATION,
    audits.resent_records: audits_sql.RESENT_RECORDS,
    audits.late_messages: audits_sql.LATE_DELIVERIES,
    audits.redelivery_audit: audits_sql.REPEATED_MESSAGES,
    audits.queue_backlog: audits_sql.QUEUE_DEPTHS,
    audits.message_chains: audits_sql.MESSAGE_ROOTS,
}


@pytest.fixture(scope="module", params=["sample_tables", "odd_rows"])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the comparisons for all selected jobs in a thread pool, as one job leaves most cores idle.

    The edge case tables are run through the plans intended for large inputs.
    """
    session, input_dir = spark.newSession(), data_dir
    if request.param == "odd_rows":
        input_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        session.conf.set(SMALL_INPUT_SETTING, "0")
        session.conf.set(CACHE_BYTES_CONFIG_KEY, "0")

    def compare(job) -> None:
        assert_matches_sql(
            job(session, input_dir).toArrow(),
            connect_duckdb(input_dir),
            EXPECTED_SQL_BY_PLAN[job],
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = (test.callspec.params for test in selected_tests)
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_PLAN, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(comparisons, job):
    comparisons[job].result()
