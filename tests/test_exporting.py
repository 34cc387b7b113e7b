"""Tests for export jobs: option validation, restart recovery and record completeness."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from lakepost.errors import OptionError, SchemaError
from lakepost.formats import get_data_source
from lakepost.jobs import exporting
from lakepost.operators import sent_runs
from lakepost.plans import audits, exports, tables
from lakepost.plans.audits import SCORE_BATCH_GRAMMAR
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.schemas import SCORE
from lakepost.sinks.outbox import OUTBOX_TABLE
from lakepost.sinks.store import Store
from lakepost.sources.datasets import SAMPLING_COLUMN, Dataset
from tests import brute_force
from tests.builders import (
    make_dataframe,
    collect_sorted_rows,
    make_record_schema,
    make_avro_container,
    write_tables,
)
from tests.odd_tables import EDGE_CASE_TEXTS

SMALL_BATCH_SPEC = replace(SCORE_EXPORT, shards=1, batch_size=2)


def make_summary_rows(texts) -> list[dict]:
    return [
        {"summary_id": n, "transaction_scores": text} for n, text in enumerate(texts)
    ]


def make_summaries_df(spark, *texts: str):
    return make_dataframe(spark, "score_summaries", make_summary_rows(texts))


@pytest.mark.parametrize(
    "fault",
    [
        {"shards": 0},
        {"batch_size": None},
        {"root_tag": ""},
        {"root_tag": "a b<"},
        {"target_field": "1st"},
        {"null_mode": "none"},
        {"line_breaks": "drop"},
        {"source_field": "scores"},
        {"order_by": ["batch"]},
    ],
    ids=str,
)
def test_rejects_invalid_options_before_writing(spark, store, tmp_path, fault):
    with pytest.raises(OptionError):
        exporting.export_data(
            make_summaries_df(spark, "a"), replace(SCORE_EXPORT, **fault), store
        )
    assert not list(tmp_path.iterdir())


def test_outbox_round_trip_preserves_all_texts(spark, store, data_dir):
    source_df = tables.read(spark, data_dir, "score_summaries")
    outbox_df = exporting.export_data(
        source_df, replace(SCORE_EXPORT, sanitize=False), store
    )
    sent_df = outbox_df.selectExpr("batch AS outbound_id", "shard AS run_id", "payload")
    unpacked_df = sent_runs.unpack_records(sent_df, SCORE_BATCH_GRAMMAR, "text")
    assert collect_sorted_rows(unpacked_df, "text") == collect_sorted_rows(
        source_df, "transaction_scores"
    )


@pytest.mark.parametrize("phase", [1, 2, 3])
def test_run_interrupted_in_any_phase_resumes_with_same_output(
    spark, store, stop_at_commit, phase
):
    source_df = make_summaries_df(spark, "a", "b,c", "")
    stop_at_commit(phase)
    with pytest.raises(InterruptedError):
        exporting.export_run(source_df, SMALL_BATCH_SPEC, store)
    assert [commit.label for commit in store.history()] == ["data", "count"][
        : phase - 1
    ]

    outbox_df = exporting.export_run(
        source_df, SMALL_BATCH_SPEC, Store(spark, store.folder)
    )
    assert collect_sorted_rows(
        outbox_df, "phase", "batch", "destination", "payload"
    ) == [
        (1, 0, "OUT.SCORES", "<scores><score>a</score><score>b;c</score></scores>"),
        (1, 1, "OUT.SCORES", "<scores><score/></scores>"),
        (2, 0, "OUT.SCORES", "<records_count>3</records_count>"),
        (3, 0, "OUT.SCORES", "<final/>"),
    ]
    assert len(set(collect_sorted_rows(outbox_df, "message_id"))) == 4


@pytest.mark.usefixtures("sliced")
def test_records_with_same_string_key_share_a_shard(spark):
    string_key_spec = replace(
        SCORE_EXPORT, order_by=["transaction_scores", "summary_id"]
    )
    sharded_df = string_key_spec.place(
        make_summaries_df(spark, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)
    )
    assert len(
        set(collect_sorted_rows(sharded_df, "transaction_scores", "shard"))
    ) == len(EDGE_CASE_TEXTS)
    assert len(
        set(collect_sorted_rows(sharded_df, "shard", "batch", "ordinal"))
    ) == 2 * len(EDGE_CASE_TEXTS)


def test_empty_run_sends_count_and_final_marker(spark, store):
    outbox_df = exporting.export_run(make_summaries_df(spark), SMALL_BATCH_SPEC, store)
    assert collect_sorted_rows(outbox_df, "payload") == [
        ("<final/>",),
        ("<records_count>0</records_count>",),
    ]


def test_excludes_oversize_messages_from_outbox(spark, store):
    max_bytes = len(brute_force.render_scores_xml(["ё"]).encode())
    exporting.export_size_capped(
        make_summaries_df(spark, "ё", "ёa", "a"), SMALL_BATCH_SPEC, max_bytes, store
    )
    assert collect_sorted_rows(store.read(OUTBOX_TABLE), "batch", "n_bytes") == [
        (0, max_bytes),
        (2, max_bytes - 1),
    ]
    assert collect_sorted_rows(store.read("oversize"), "batch", "n_bytes") == [
        (1, max_bytes + 1)
    ]


def test_incremental_export_skips_completed_days(spark, store):
    source_df = make_summaries_df(spark, "mon", "mon", "tue").withColumn(
        "run_day", col("transaction_scores")
    )
    snapshots = (source_df.filter("run_day = 'mon'"), source_df, source_df)
    message_counts = [
        exporting.export_new_days(df, SMALL_BATCH_SPEC, store).count()
        for df in snapshots
    ]
    assert message_counts == [1, 2, 2]
    assert collect_sorted_rows(store.read("days_sent")) == [("mon", 2), ("tue", 1)]


@pytest.mark.usefixtures("sliced")
def test_random_shards_are_balanced_despite_duplicate_texts(
    spark, tmp_path, new_stores
):
    texts = [*EDGE_CASE_TEXTS, *["same"] * 3000]
    tables_dir = write_tables(tmp_path, score_summaries=make_summary_rows(texts))
    assignments = collect_sorted_rows(exports.export_random_shards(spark, tables_dir))

    elements = [brute_force.element("score", text).replace(",", ";") for text in texts]
    assert [row[:2] for row in assignments] == list(enumerate(elements))
    shard_sizes = Counter(row[2] for row in assignments)
    mean_size = len(texts) / 16
    assert all(
        abs(shard_sizes[shard] - mean_size) <= 3 + 6 * math.sqrt(mean_size)
        for shard in range(16)
    )
    expected_positions = [
        (shard, n // 50, n % 50 + 1)
        for shard in range(16)
        for n in range(shard_sizes[shard])
    ]
    assert sorted(row[2:] for row in assignments) == expected_positions

    texts_by_batch = defaultdict(list)
    for summary_id, _, shard, batch, _ in sorted(assignments, key=lambda row: row[2:]):
        texts_by_batch[shard, batch].append(texts[summary_id])
    assert collect_sorted_rows(
        new_stores[0].read(OUTBOX_TABLE), "shard", "batch", "payload"
    ) == [
        (*batch_key, brute_force.render_scores_xml(batch_texts))
        for batch_key, batch_texts in texts_by_batch.items()
    ]


def test_rejects_files_missing_source_field(spark, tmp_path):
    spark.sql("SELECT 1L summary_id").write.parquet(
        f"{tmp_path}/score_summaries.parquet"
    )
    with pytest.raises(SchemaError, match="transaction_scores is missing"):
        exports.export_data(spark, str(tmp_path))


def test_exports_enum_and_logical_types_with_schema_evolution(spark, tmp_path, store):
    v1_fields = {
        "ID": "long",
        "STATE": {"type": "enum", "name": "state", "symbols": ["NEW"]},
    }
    added_fields = {
        "AT": ["null", {"type": "long", "logicalType": "timestamp-micros"}],
        "SUM": [
            "null",
            {"type": "bytes", "logicalType": "decimal", "precision": 3, "scale": 3},
        ],
    }
    v2_columns = "2L ID, 'NEW' STATE, timestamp_micros(5) AT, -0.050 SUM"
    for name, types, columns in (
        ("a", v1_fields, "1L ID, 'NEW' STATE"),
        ("b", v1_fields | added_fields, v2_columns),
    ):
        schema_json = make_record_schema(**types).document
        writer = spark.sql(f"SELECT {columns}").write.option("avroSchema", schema_json)
        writer.save(f"{tmp_path}/lake/{name}", get_data_source("avro"))

    declared_schema = make_record_schema(
        **v1_fields, **added_fields, EITHER=["int", "string"]
    )
    dataset = Dataset(f"{tmp_path}/lake/*/*.avro", declared_schema.struct, "avro")
    fields = ("state", "at", "sum")
    specs = [exporting.ExportSpec(name, "r", 1, 9, order_by=["id"]) for name in fields]
    with pytest.raises(SchemaError, match="is missing"):
        exporting.export_fields(dataset, specs, store)
    assert collect_sorted_rows(
        exporting.export_fields(dataset, specs, store, evolving=True), "payload"
    ) == [
        ("<r><AT>null</AT><AT>5</AT></r>",),
        ("<r><STATE>NEW</STATE><STATE>NEW</STATE></r>",),
        ("<r><SUM>null</SUM><SUM>-0.050</SUM></r>",),
    ]


def test_loss_report_stores_records_to_resend(spark, tmp_path, new_stores):
    texts = {0: "whole", 16: "a,b", 32: "cut\nhere", 48: "lost"}
    rows = [
        {"summary_id": summary_id, "transaction_scores": text}
        for summary_id, text in texts.items()
    ]
    audits.export_loss_report(spark, write_tables(tmp_path, score_summaries=rows))
    assert collect_sorted_rows(new_stores[0].read("resend")) == [
        (32, texts[32]),
        (48, texts[48]),
    ]


@pytest.mark.usefixtures("sliced")
@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_random_shard_assignment_is_reproducible(spark, tmp_path, file_format):
    scores_df = spark.range(4000, numPartitions=3).selectExpr(
        "string(id) AS transaction_scores"
    )
    scores_df.write.save(f"{tmp_path}/scores", get_data_source(file_format))
    dataset = Dataset(f"{tmp_path}/scores", SCORE.struct, file_format)
    random_spec = replace(SMALL_BATCH_SPEC, shards=3, order_by=[SAMPLING_COLUMN])
    columns = ("shard", "batch", "ordinal", "transaction_scores")
    runs = [
        collect_sorted_rows(random_spec.place(dataset.read_with_draw(spark)), *columns)
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert len({row[:3] for row in runs[0]}) == 4000


def test_configured_exports_are_validated_and_run_independently(spark, tmp_path):
    data_options = {
        "dataset": "score_summaries",
        "source_field": "transaction_scores",
        "root_tag": "r",
        "number_of_batches": 1,
        "batch_size": 2,
    }
    count_options = {"export_mode": "Export_Records_Count"}
    avro_options = {"source_format": "avro", "dataset": "a/*"}
    error_result = ("error", None, 0)
    jobs = [
        (data_options, ("data", 5, 3)),
        (
            {**data_options, "direction": "EXPORT", "source_field": "scored_ts"},
            ("data", 5, 3),
        ),
        ({**data_options, **avro_options, "queue_name": "../q"}, ("data", 3, 2)),
        (
            {**data_options, "dataset": "card_archive", "source_field": "hpan"},
            ("data", 0, 0),
        ),
        ({**count_options, "dataset": "card_transactions"}, ("count", 1, 1)),
        ({**count_options, **avro_options}, ("count", 3, 1)),
        ({**count_options, **avro_options, "dataset": "a/broken"}, ("count", 0, 1)),
        ({"export_mode": "misspelt", "source_format": "csv"}, ("final", None, 1)),
        ({**count_options, **avro_options, "dataset": "*"}, error_result),
        (count_options, error_result),
        ({**data_options, "source_format": "Parquet"}, error_result),
        ({**data_options, "dataset": "job_options"}, error_result),
        ({**data_options, "source_field": "TRANSACTION_SCORES"}, error_result),
        ({**data_options, "root_tag": ""}, error_result),
        ({**data_options, "root_tag": "a b"}, ("data", 5, 3)),
        ({**data_options, "number_of_batches": None}, error_result),
        ({**data_options, "batch_size": -1}, error_result),
        ({**data_options, "direction": "import"}, None),
    ]
    tables_dir = write_tables(
        tmp_path,
        job_options=[
            {"job_id": job_id, **options} for job_id, (options, _) in enumerate(jobs)
        ],
        score_summaries=make_summary_rows(["a"] * 5),
        card_transactions=[{}],
        score_files=[
            {
                "file_id": 1,
                "file_path": "a/good",
                "file_bytes": make_avro_container(["a", "a", ""]),
            },
            {"file_id": 2, "file_path": "a/broken", "file_bytes": b""},
        ],
    )
    expected = [(job_id, *result) for job_id, (_, result) in enumerate(jobs) if result]
    assert collect_sorted_rows(exports.run_export_jobs(spark, tables_dir)) == expected
