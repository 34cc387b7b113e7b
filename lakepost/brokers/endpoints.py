"""Connectors for brokers that are accessed through a Spark data source.

``receive`` returns a stream that any streaming import can consume. Spark acknowledges input to a
source only after the micro-batch commits, so no message is acknowledged before it is durable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    lit,
    shiftleft,
    unix_micros,
)

from lakepost.brokers.credentials import Connection
from lakepost.functions import clock
from lakepost.sinks.outbox import OUTBOUND_COLUMNS
from lakepost.sources.queues import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class Endpoint:
    """A data source that reads envelopes or writes message_id, destination and payload columns."""

    source: str
    connection: Connection

    def receive(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of deliveries."""
        options = self.connection.resolve(spark)
        return spark.readStream.load(
            format=self.source, schema=ENVELOPE_SCHEMA, **options
        )

    def send(self, messages: DataFrame) -> None:
        """Send outbox rows to the broker in parallel from the executors."""
        options = self.connection.resolve(messages.sparkSession)
        self.as_sent(messages).write.save(format=self.source, mode="append", **options)

    def as_sent(self, messages: DataFrame) -> DataFrame:
        """Project outbox rows to the columns that the data source expects."""
        return messages.select(*OUTBOUND_COLUMNS)


@dataclass(frozen=True)
class KafkaEndpoint(Endpoint):
    """An endpoint that uses Spark's Kafka connector to read one topic or write to any topic.

    A received ``message_id`` is the record's topic, partition and offset, since many records may
    share a key. Set ``keys_are_ids`` only if the producer gives each message a unique key.
    """

    keys_are_ids: bool = False

    def receive(self, spark: SparkSession) -> DataFrame:
        options = self.connection.resolve(spark)
        return self.as_received(spark.readStream.load(format=self.source, **options))

    def as_received(self, records: DataFrame) -> DataFrame:
        """Map Kafka records to envelopes, deriving ``delivery_id`` from partition and offset."""
        record_id = concat_ws("-", "topic", "partition", "offset")
        null_string = lit(None).cast("string")
        return records.select(
            shiftleft(col("partition").cast("long"), 48) + col("offset"),
            (
                coalesce(col("key").cast("string"), record_id)
                if self.keys_are_ids
                else record_id
            ),
            "topic",
            null_string,
            null_string,
            clock.from_micros(unix_micros("timestamp")),
            clock.from_micros(unix_micros(current_timestamp())),
            lit(False),
            col("value").cast("string"),
        ).toDF(*ENVELOPE_SCHEMA.names)

    def as_sent(self, messages: DataFrame) -> DataFrame:
        return super().as_sent(messages).toDF("key", "topic", "value")
