"""Broker tests using directory-backed queues. The password and the messages are synthetic."""

from dataclasses import dataclass, field
from datetime import datetime

import pytest

from lakepost.brokers.clients import ClientBroker
from lakepost.brokers.credentials import Connection
from lakepost.brokers.endpoints import Endpoint, KafkaEndpoint
from lakepost.errors import OptionError
from lakepost.jobs import exporting
from lakepost.jobs.exchange import import_from_queue, relay_outbox
from lakepost.jobs.intake import ImportSpec
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.plans.streams import broker_exchange
from lakepost.sinks.store import Store
from tests.builders import (
    SMALL_CARD_SCHEMA,
    delivery,
    make_dataframe,
    collect_sorted_rows,
    write_tables,
)
from tests.folder_queue import FolderQueue

SCORES = [{"summary_id": -1, "transaction_scores": "a,b"}]
COMPLETE_RUN_MESSAGES = [
    "<scores><score>a;b</score></scores>",
    "<records_count>1</records_count>",
    "<final/>",
]


@dataclass(frozen=True)
class RecordingEndpoint(Endpoint):
    taken: list = field(default_factory=list)

    def send(self, messages_df) -> None:
        self.taken.extend(self.as_sent(messages_df).collect())


def test_resolves_secrets_from_credential_store(spark, tmp_path):
    provider_path = f"jceks://file{tmp_path}/secrets.jceks"
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = hadoop.conf.Configuration()
    hadoop_conf.set("hadoop.security.credential.provider.path", provider_path)
    provider = hadoop.security.alias.CredentialProviderFactory.getProviders(
        hadoop_conf
    )[0]
    password = spark.sparkContext._gateway.new_array(spark._jvm.char, len("made-up"))
    for index, character in enumerate("made-up"):
        password[index] = character
    provider.createCredentialEntry("broker", password)
    provider.flush()

    connection = Connection({"user": "me"}, {"password": "broker"}, provider_path)
    assert connection.resolve(spark) == {"user": "me", "password": "made-up"}
    assert "made-up" not in repr(connection)
    with pytest.raises(OptionError, match="unknown"):
        Connection({}, {"password": "unknown"}, provider_path).resolve(spark)


def test_acknowledges_only_committed_messages(
    spark, store, tmp_path, stop_at_commit, monkeypatch
):
    queue = FolderQueue(f"{tmp_path}/broker")
    payloads = ["junk", *['{"HPAN":"1"}'] * 6]
    queue.send(
        {"destination": "IN", "message_id": n, "payload": p}
        for n, p in enumerate(payloads)
    )
    broker = ClientBroker(
        FolderQueue, Connection({"folder": str(queue.folder)}), consumers=3
    )

    def run_import():
        queue.expire_leases()
        reopened_store = Store(spark, store.folder)
        return import_from_queue(
            broker, "IN", ImportSpec(SMALL_CARD_SCHEMA), reopened_store, limit=5
        )

    def raise_interrupted(*args):
        raise InterruptedError("stopped by the test")

    stop_at_commit()
    with pytest.raises(InterruptedError):
        run_import()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ClientBroker, "acknowledge", raise_interrupted)
        run_import()
    assert (len(queue.payloads("IN", "leased")), queue.payloads("IN", "done")) == (
        5,
        [],
    )

    assert run_import().count() == 2
    assert queue.payloads("IN", "done") == payloads
    records_df, quarantine_df = map(
        Store(spark, store.folder).read, ["records", "quarantine"]
    )
    assert collect_sorted_rows(records_df, "message_id") == [
        (str(n),) for n in range(1, 7)
    ]
    assert len(set(collect_sorted_rows(records_df, "delivery_id"))) == 6
    assert collect_sorted_rows(quarantine_df, "message_id", "payload") == [
        ("0", "junk")
    ]


def test_relay_preserves_order_and_resends_with_same_id(spark, store, stop_at_commit):
    exporting.export_run(
        make_dataframe(spark, "score_summaries", SCORES), SCORE_EXPORT, store
    )
    broker = RecordingEndpoint("any", Connection())
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        relay_outbox(store, broker)
    for _ in range(2):
        relay_outbox(Store(spark, store.folder), broker)
    assert [message.payload for message in broker.taken] == [
        COMPLETE_RUN_MESSAGES[n] for n in (0, 1, 1, 2)
    ]
    assert broker.taken[1] == broker.taken[2]


def test_converts_kafka_records_to_envelopes(spark):
    kafka_df = spark.sql("""
        SELECT binary('card-1') AS key, binary('{}') AS value, 'cards' AS topic, 2 AS partition,
               5L AS offset, timestamp_seconds(60) AS timestamp""")
    received_df = KafkaEndpoint("kafka", Connection()).as_received(kafka_df)
    assert collect_sorted_rows(
        received_df, "delivery_id", "message_id", "queue_name", "sent_ts", "payload"
    ) == [((2 << 48) + 5, "cards-2-5", "cards", datetime(1970, 1, 1, 0, 1), "{}")]
    key_as_id_df = KafkaEndpoint("kafka", Connection(), keys_are_ids=True).as_received(
        kafka_df
    )
    assert key_as_id_df.first().message_id == "card-1"


def test_exchange_reports_inbound_and_outbound_totals(spark, tmp_path):
    deliveries = map(delivery, range(3), [{"HPAN": "1"}, {"HPAN": ""}, None])
    tables_dir = write_tables(
        tmp_path / "tables", queue_messages=deliveries, score_summaries=SCORES
    )
    outbound = Endpoint("parquet", Connection({"path": f"{tmp_path}/queue"}))
    totals_df = broker_exchange(spark, tables_dir, outbound=outbound)
    assert collect_sorted_rows(totals_df) == [
        ("in", "IN.A", 3, 1),
        ("out", "OUT.SCORES", 3, 1),
    ]
    queued_messages = spark.read.parquet(f"{tmp_path}/queue").collect()
    assert sorted(message.payload for message in queued_messages) == sorted(
        COMPLETE_RUN_MESSAGES
    )
