"""Transfer messages between a store and a broker, without message loss if interrupted."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lakepost.brokers.clients import ClientBroker
from lakepost.brokers.endpoints import Endpoint
from lakepost.jobs.importing import DEFAULT_LIMIT
from lakepost.jobs.intake import RECORDS, ImportSpec
from lakepost.sinks.outbox import OUTBOX_TABLE
from lakepost.sinks.store import Store

RECEIVED = "received"


def import_from_queue(
    broker: ClientBroker,
    queue: str,
    spec: ImportSpec,
    store: Store,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Import up to ``limit`` messages, and acknowledge them once they are committed.

    If the job fails before the commit, the broker redelivers the messages. If it fails after the
    commit, the next run acknowledges them before receiving more. Returns this run's records.
    """
    _process_pending_steps(store, RECEIVED, "acknowledged", broker.acknowledge)
    label = store.next_label("receive")
    first_id = store.noted("next_delivery_id", 0)
    with store.transaction(label) as txn:
        txn.write(received=broker.receive(store.spark, queue, limit, first_id))
        with spec.intake(txn.written(RECEIVED).drop("receipt")) as intake:
            records = spec.output(intake.kept("delivery_id", "message_id"))
            txn.write(records=records, quarantine=intake.quarantined())
        txn.note["next_delivery_id"] = first_id + limit
    _process_pending_steps(store, RECEIVED, "acknowledged", broker.acknowledge)
    return store.written_by(RECORDS, label)


def relay_outbox(store: Store, broker: Endpoint | ClientBroker) -> None:
    """Send pending outbox commits to the broker sequentially, in commit order.

    If sending is interrupted, that commit's messages are resent with the same message IDs.
    """
    _process_pending_steps(store, OUTBOX_TABLE, "relayed", broker.send)


def _process_pending_steps(
    store: Store, table: str, checkpoint_key: str, action: Callable[[DataFrame], None]
) -> None:
    """Call ``action`` on the rows each pending commit wrote to ``table``, checkpointing progress."""
    for commit in store.history(store.noted(checkpoint_key, 0)):
        if table in commit.tables:
            with store.transaction(f"{checkpoint_key}-{commit.label}") as txn:
                action(store.written_by(table, commit.label))
                txn.note[checkpoint_key] = commit.number + 1
