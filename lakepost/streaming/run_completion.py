"""Monitor the outbound queues and emit a notice when each export run has fully arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from lakepost.functions.protocol import BatchGrammar
from lakepost.operators.ordered import (
    count_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from lakepost.operators.sent_runs import SENT_ORDER, classify_messages
from lakepost.sinks.store import Store, Transaction
from lakepost.streaming.job import (
    PARTITION_COLUMN,
    StreamJob,
    key_partition,
    make_upsert,
)
from lakepost.workspace import materialized

RUNS_TABLE = "runs"


class RunCompletionTracker(StreamJob):
    """Maintains the ``runs`` table and appends one row to ``notices`` when a run completes.

    A run completes at the first message where a final marker and a declared count have both been
    seen and the record count equals the latest declared count. The stream must arrive in send order.
    """

    def __init__(self, store: Store, grammar: BatchGrammar):
        super().__init__(store)
        self.grammar = grammar

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return classify_messages(stream_df, self.grammar)

    def process(self, batch_df: DataFrame, txn: Transaction) -> None:
        with (
            materialized(batch_df) as messages_df,
            materialized(
                _compute_run_progress(self._after_history(messages_df))
            ) as runs_df,
        ):
            updates_df = runs_df.drop("is_news").select("*", key_partition("run_id"))
            self.update(txn, RUNS_TABLE, updates_df, make_upsert(["run_id"]))
            newly_completed_df = runs_df.filter("is_news")
            txn.write(
                notices=newly_completed_df.select(
                    "run_id", "completed_id", "completed_ts"
                )
            )

    def _after_history(self, messages_df: DataFrame) -> DataFrame:
        """Add each run's stored state as a summary row whose null timestamp makes it sort first."""
        state_df = self.state(RUNS_TABLE)
        if state_df is None:
            state_types = {
                "completed_id": "long",
                "completed_ts": "timestamp_ntz",
                "n_after": "long",
            }
            return messages_df.withColumns(
                {name: lit(None).cast(dtype) for name, dtype in state_types.items()}
            )
        affected_runs_df = state_df.join(
            messages_df.select("run_id").distinct(), "run_id", "left_semi"
        )
        return messages_df.unionByName(
            affected_runs_df.drop(PARTITION_COLUMN), allowMissingColumns=True
        )


def _compute_run_progress(messages_df: DataFrame) -> DataFrame:
    """Compute each run's totals and find the message that completed it, if any."""
    declared_count = when(col("declared").isNotNull(), struct(*SENT_ORDER, "declared"))
    running_df = with_running_aggregates(
        messages_df,
        keys=["run_id"],
        order=SENT_ORDER,
        place=count_before(),
        records_before=sum_before(col("n_records")),
        final_before=max_before(col("is_final")),
        count_before=max_before(declared_count),
    )
    latest_count = greatest("count_before", declared_count)["declared"]
    count_matches = col("records_before") + col("n_records") == latest_count
    is_complete = greatest("final_before", "is_final") & count_matches
    stored_completion = struct(
        (-col("n_after")).alias("place"), "completed_id", "completed_ts"
    )
    new_completion = struct(
        "place",
        col("outbound_id").alias("completed_id"),
        col("sent_ts").alias("completed_ts"),
    )
    completion = F.min(
        when(col("completed_id").isNotNull(), stored_completion).when(
            is_complete, new_completion
        )
    )
    return running_df.groupBy("run_id").agg(
        F.sum("n_records").alias("n_records"),
        F.max(declared_count)["declared"].alias("declared"),
        F.max("is_final").alias("is_final"),
        completion["completed_id"].alias("completed_id"),
        completion["completed_ts"].alias("completed_ts"),
        (F.max("place") - completion["place"]).alias("n_after"),
        (completion.isNotNull() & F.max("completed_id").isNull()).alias("is_news"),
    )
