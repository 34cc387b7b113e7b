"""Connector for brokers that have no Spark data source and retain messages until acknowledged.

Implement :class:`BrokerClient` as a wrapper around the broker's own library. Tasks use it to
connect in parallel, so messages flow directly between the broker and the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.pandas.types import to_arrow_schema

from lakepost.brokers.credentials import Connection
from lakepost.errors import require_positive
from lakepost.session import register_module_by_value
from lakepost.sinks.outbox import OUTBOUND_COLUMNS
from lakepost.sources.queues import ENVELOPE_SCHEMA

register_module_by_value(__name__)

_MESSAGES_PER_BATCH = 1000


class BrokerClient(Protocol):
    """A single broker connection, constructed with the connection options as keyword arguments."""

    def receive(self, queue: str, limit: int) -> Iterable[Mapping[str, Any]]:
        """Lease up to ``limit`` messages, which stay queued but hidden from other consumers.

        Each has a ``message_id``, a ``payload`` and a ``receipt``, and may include other envelope
        columns. The broker must redeliver a message if its receipt is never acknowledged.
        """

    def acknowledge(self, queue: str, receipts: list[str]) -> None:
        """Remove messages from the queue.

        Receipts may be stale, duplicated or issued to another connection.
        """

    def send(self, messages: list[Mapping[str, str]]) -> None:
        """Send each ``payload`` to its ``destination`` with its ``message_id``, or raise."""

    def close(self) -> None:
        """Close the connection."""


@dataclass(frozen=True)
class ClientBroker:
    """A broker accessed through a Python client, with ``consumers`` tasks receiving in parallel."""

    client: Callable[..., BrokerClient]
    connection: Connection
    consumers: int = 1

    def receive(
        self, spark: SparkSession, queue: str, limit: int, first_id: int
    ) -> DataFrame:
        """Return up to ``limit`` envelopes, each with its ``receipt``.

        Every evaluation consumes from the broker, so write the result and read only that copy.
        """
        require_positive(limit=limit, consumers=self.consumers)
        connect = self._connector(spark)
        n_consumers = min(self.consumers, limit)
        output_schema = ENVELOPE_SCHEMA.toNullable().add("receipt", StringType())
        arrow_schema = to_arrow_schema(output_schema)

        def consume(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for consumer_id in (
                i for batch in batches for i in batch["id"].to_pylist()
            ):
                delivery_ids = range(
                    first_id + consumer_id, first_id + limit, n_consumers
                )
                with closing(connect()) as client:
                    deliveries = zip(
                        delivery_ids, client.receive(queue, len(delivery_ids))
                    )
                    envelopes = (
                        _build_envelope(id_, queue, message)
                        for id_, message in deliveries
                    )
                    for envelope_batch in batched(envelopes, _MESSAGES_PER_BATCH):
                        yield pa.RecordBatch.from_pylist(
                            list(envelope_batch), arrow_schema
                        )

        return spark.range(n_consumers, numPartitions=n_consumers).mapInArrow(
            consume, output_schema
        )

    def acknowledge(self, received: DataFrame) -> None:
        """Acknowledge the received messages, removing them from their queues."""
        receipts = received.select("queue_name", "receipt")

        def acknowledge_by_queue(client: BrokerClient, rows: list[dict]) -> None:
            for queue in {row["queue_name"] for row in rows}:
                client.acknowledge(
                    queue, [r["receipt"] for r in rows if r["queue_name"] == queue]
                )

        self._for_each_batch(receipts, acknowledge_by_queue)

    def send(self, messages: DataFrame) -> None:
        """Send outbox rows to the broker in parallel from the executors."""
        self._for_each_batch(
            messages.select(*OUTBOUND_COLUMNS), lambda client, rows: client.send(rows)
        )

    def _for_each_batch(
        self, df: DataFrame, action: Callable[[BrokerClient, list[dict]], None]
    ) -> None:
        connect = self._connector(df.sparkSession)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batches:
                    action(client, batch.to_pylist())
                    yield pa.record_batch({"n_done": [batch.num_rows]})

        df.mapInArrow(process_partition, "n_done long").agg(F.sum("n_done")).collect()

    def _connector(self, spark: SparkSession) -> Callable[[], BrokerClient]:
        client_factory = self.client
        options = self.connection.resolve(spark)
        return lambda: client_factory(**options)


def _build_envelope(
    delivery_id: int, queue: str, message: Mapping[str, Any]
) -> dict[str, Any]:
    now = datetime.now(UTC).replace(tzinfo=None)
    metadata = {"delivery_id": delivery_id, "queue_name": queue, "received_ts": now}
    return {"redelivered": False, **message, **metadata}
