"""Tests for batch imports of queued messages and lake maintenance. All messages are synthetic."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from lakepost.errors import OptionError
from lakepost.jobs import importing
from lakepost.jobs.intake import QUARANTINE, RECORDS, ImportSpec
from lakepost.jobs.lake import TRANSACTIONS, TransactionTable
from lakepost.plans.lake import compact_lake
from lakepost.sinks.store import Store, sanitize_partition_value
from tests.builders import (
    SMALL_CARD_SCHEMA,
    at,
    delivery,
    make_dataframe,
    messages,
    collect_sorted_rows,
    write_tables,
)

SPEC = ImportSpec(SMALL_CARD_SCHEMA, key_field="HPAN")
MIXED_VALIDITY_RECORDS = [
    {"HPAN": "1", "UTRNNO": 0},
    {"HPAN": " "},
    {"HPAN": ""},
    {},
    {"HPAN": 1},
    None,
]


def make_transaction_version(
    txn_id: int | None, revision: int | None, hpan: str = "new"
) -> dict:
    return {"HPAN": hpan, "UTRNNO": txn_id, "UTRNNO_MQ": revision}


@pytest.fixture
def lake(spark, store) -> TransactionTable:
    initial_rows = [
        ("old", 1, 5, 7),
        ("old", 1, 5, 7),
        ("old", 2, None, None),
        ("old", None, 1, 7),
    ]
    table = TransactionTable(store, SPEC)
    table.load(spark.createDataFrame(initial_rows, SMALL_CARD_SCHEMA.struct))
    return table


@pytest.mark.parametrize(
    ("key_field", "kept"), [("HPAN", [0, 1]), ("UTRNNO", [0]), ("", [0, 1, 2, 3])]
)
def test_only_empty_string_counts_as_empty_key(spark, key_field, kept):
    validated = replace(SPEC, key_field=key_field).screen(
        messages(spark, MIXED_VALIDITY_RECORDS)
    )
    assert collect_sorted_rows(validated.kept("delivery_id"), "delivery_id") == [
        (delivery_id,) for delivery_id in kept
    ]


@pytest.mark.parametrize(
    "fault",
    [{"key_field": "hpan"}, {"file_format": "orc"}, {"on_reject": "skip"}],
    ids=str,
)
def test_rejects_invalid_options(fault):
    with pytest.raises(OptionError):
        replace(SPEC, **fault)


def test_rejected_messages_are_quarantined_once_with_payloads(spark, store):
    for _ in range(2):
        assert (
            importing.import_all(
                messages(spark, MIXED_VALIDITY_RECORDS), SPEC, store
            ).count()
            == 2
        )
    assert collect_sorted_rows(
        store.read(QUARANTINE), "delivery_id", "reason", "bad_fields", "payload"
    ) == [
        (3, "null_key", None, "{}"),
        (4, "wrong_type", "HPAN", '{"HPAN":1}'),
        (5, "no_payload", None, None),
    ]


def test_on_reject_drop_discards_rejected_messages(spark, store):
    records_df = importing.import_all(
        messages(spark, MIXED_VALIDITY_RECORDS), replace(SPEC, on_reject="drop"), store
    )
    assert (records_df.count(), store.read(QUARANTINE).count()) == (2, 0)


def test_on_reject_fail_raises_without_leaking_payload(spark, store):
    strict_spec = replace(SPEC, on_reject="fail")
    with pytest.raises(SparkRuntimeException, match="wrong_type HPAN") as exc_info:
        importing.import_all(
            messages(spark, [MIXED_VALIDITY_RECORDS[0], {"HPAN": 4000123}]),
            strict_spec,
            store,
        )
    assert "4000123" not in str(exc_info.value)
    assert not store.n_commits
    assert (
        importing.import_all(
            messages(spark, MIXED_VALIDITY_RECORDS[:3]), strict_spec, store
        ).count()
        == 2
    )


def test_failed_queue_writes_no_records_and_does_not_block_others(spark, store):
    deliveries = [
        delivery(n, payload, queue_name="AB"[n % 2])
        for n, payload in enumerate(MIXED_VALIDITY_RECORDS[:4])
    ]
    importing.import_valid_queues(
        make_dataframe(spark, "queue_messages", deliveries), SPEC, store
    )
    assert collect_sorted_rows(store.read(RECORDS), "queue_name", "delivery_id") == [
        ("A", 0)
    ]


def test_avro_files_embed_declared_schema(spark, store):
    importing.import_all(
        messages(spark, MIXED_VALIDITY_RECORDS),
        replace(SPEC, file_format="avro"),
        store,
    )
    assert store.read(RECORDS).columns == SMALL_CARD_SCHEMA.names
    files = list(Path(store.folder, RECORDS).rglob("part-*.avro"))
    assert files
    assert all(b'"name":"sample"' in file.read_bytes() for file in files)


def test_bounded_import_resumes_after_interruption_with_tied_timestamps(
    spark, store, stop_at_commit
):
    tied_deliveries = [
        delivery(n, {"HPAN": "1"}, received_ts=at(0.000001)) for n in (4, -1, 2, 9, 3)
    ]
    queue_df = make_dataframe(spark, "queue_messages", tied_deliveries)
    importing.import_next(queue_df, SPEC, store, limit=3)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        importing.import_next(queue_df, SPEC, store, limit=3)
    for _ in range(2):
        store = Store(spark, store.folder)
        importing.import_next(queue_df, SPEC, store, limit=3)
    actual = collect_sorted_rows(store.read(RECORDS), "run_no", "delivery_id")
    assert actual == [(1, -1), (1, 2), (1, 3), (2, 4), (2, 9)]


def test_rerun_overwrites_only_affected_partitions(spark, store):
    partition_cols = {"card": sanitize_partition_value(col("hpan"))}
    for payloads in (
        [
            None,
            make_transaction_version(1, 1, "a"),
            make_transaction_version(2, 1, "b"),
        ],
        [None, make_transaction_version(3, 1, "b")],
    ):
        records_df = importing.import_to_destinations(
            messages(spark, payloads), SPEC, partition_cols, store
        )
    assert collect_sorted_rows(records_df, "card", "utrnno") == [("a", 1), ("b", 3)]
    assert store.read(QUARANTINE).count() == 1


def test_partitions_are_readable_as_plain_parquet_after_rerun(spark, store):
    def run_import(*payloads: dict) -> None:
        partition_cols = {"card": col("hpan")}
        importing.import_to_destinations(
            messages(spark, payloads), SPEC, partition_cols, store
        )

    special_chars = "x/y=*{1,2} [%]"
    run_import(
        make_transaction_version(1, 1, "a"),
        make_transaction_version(2, 1, special_chars),
    )
    paths_before = set(Path(store.folder, RECORDS, "card=a").rglob("*"))
    run_import(make_transaction_version(3, 1, special_chars))
    parquet_df = spark.read.parquet(f"{store.folder}/{RECORDS}")
    assert collect_sorted_rows(parquet_df, "card", "utrnno") == [
        ("a", 1),
        (special_chars, 3),
    ]
    assert set(Path(store.folder, RECORDS, "card=a").rglob("*")) == paths_before


def test_replay_removes_only_recovered_records_from_quarantine(spark, store):
    payloads = [{"HPAN": 7}, {"HPAN": 1.5}, {"HPAN": "", "UTRNNO": "7"}, "junk"]
    rows_before = collect_sorted_rows(
        importing.quarantine_rejects(messages(spark, payloads), SPEC, store)
    )
    assert collect_sorted_rows(
        importing.replay_quarantine(SPEC, store), "delivery_id", "hpan"
    ) == [(0, "7")]
    assert collect_sorted_rows(store.read(QUARANTINE)) == rows_before[1:]
    assert importing.replay_quarantine(SPEC, store).isEmpty()


def test_merge_is_atomic_and_idempotent(spark, lake, stop_at_commit):
    payloads = [
        make_transaction_version(1, 6),
        make_transaction_version(1, 4),
        make_transaction_version(2, None),
        make_transaction_version(3, None),
        make_transaction_version(None, 1),
    ]
    rows_before = collect_sorted_rows(lake.read())
    stop_at_commit()
    with pytest.raises(InterruptedError):
        lake.merge(messages(spark, payloads))
    assert (
        collect_sorted_rows(
            TransactionTable(Store(spark, lake.store.folder), SPEC).read()
        )
        == rows_before
    )

    for _ in range(2):
        lake.merge(messages(spark, payloads))
        assert collect_sorted_rows(
            lake.read(), "utrnno", "utrnno_mq", "hpan", "last_change"
        ) == [
            (None, 1, "old", "loaded"),
            (1, 6, "new", "updated"),
            (2, None, "old", "loaded"),
            (3, None, "new", "inserted"),
        ]
    assert collect_sorted_rows(
        lake.store.read(QUARANTINE), "delivery_id", "reason"
    ) == [(4, "no_number")]
    assert collect_sorted_rows(lake.compact()) == [(None, 3, 3, 1), (7, 1, 1, 1)]


def test_merged_table_is_plain_parquet_and_reads_without_join(spark, lake, capsys):
    table_dir = Path(lake.store.folder, TRANSACTIONS)
    null_partition_files = set(table_dir.glob("switch_date=__HIVE*/*/part-*"))
    lake.merge(messages(spark, [{**make_transaction_version(1, 6), "SWITCH_DATE": 8}]))
    parquet_df = spark.read.parquet(str(table_dir))
    assert collect_sorted_rows(parquet_df, "utrnno", "switch_date") == [
        (None, 7),
        (1, 8),
        (2, None),
    ]
    assert set(table_dir.glob("switch_date=__HIVE*/*/part-*")) == null_partition_files
    lake.read().explain()
    assert "Join" not in capsys.readouterr().out
    lake.compact()
    assert len(list(table_dir.rglob("part-*"))) == 3


def test_append_new_is_idempotent(spark, lake):
    messages_df = messages(
        spark,
        [
            make_transaction_version(1, 5),
            make_transaction_version(1, 4, "first"),
            make_transaction_version(1, 4, "second"),
        ],
    )
    assert collect_sorted_rows(lake.append_new(messages_df), "hpan") == [("first",)]
    assert lake.append_new(messages_df).isEmpty()
    assert lake.read().count() == 5


def test_compaction_is_idempotent(lake):
    assert collect_sorted_rows(lake.compact()) == [(None, 1, 1, 1), (7, 3, 2, 1)]
    assert collect_sorted_rows(lake.compact()) == [(None, 1, 1, 1), (7, 2, 2, 1)]


def test_compaction_removes_only_exact_duplicates(spark, tmp_path):
    transactions = [
        (date, text)
        for date in (None, 0, -1, 20240231)
        for text in (None, "", " ", "a", "A")
    ]
    transactions += [transactions[0]] * 40 + transactions[7:12]
    rows = [
        {"switch_date": date, "cardholder_name": text} for date, text in transactions
    ]
    counts_before, counts_after = (
        Counter(date for date, _ in records)
        for records in (transactions, set(transactions))
    )
    stats_df = compact_lake(spark, write_tables(tmp_path, card_transactions=rows))
    assert set(collect_sorted_rows(stats_df)) == {
        (date, counts_before[date], counts_after[date], 1) for date in counts_before
    }
