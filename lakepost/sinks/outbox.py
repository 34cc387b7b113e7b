"""The outbox table, which holds messages that are ready to be published to a queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, sha2, struct, to_json

from lakepost.sinks.store import Transaction

OUTBOX_TABLE = "outbox"

# Columns sent to the broker.
OUTBOUND_COLUMNS = ("message_id", "destination", "payload")


def with_destination_and_id(
    messages_df: DataFrame,
    queue: str | Column | None,
    txn: Transaction,
    key_cols: Sequence[str],
) -> DataFrame:
    """Add the ``destination`` queue and a ``message_id`` that consumers can deduplicate on.

    The ID depends only on the job's directory, the transaction label and ``key_cols``, which
    identify a message within the transaction, so a retry produces the same IDs.
    """
    key_json = to_json(struct(lit(txn.name).alias("step"), *key_cols))
    return messages_df.select(
        sha2(key_json, 256).alias("message_id"),
        lit(queue).cast("string").alias("destination"),
        "*",
    )
