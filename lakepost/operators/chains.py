"""Trace follow-up messages to the root of their correlation chain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, when

from lakepost.operators.salting import HotKeys
from lakepost.operators.traffic import first_deliveries
from lakepost.sources.queues import ARRIVAL_ORDER
from lakepost.workspace import materialize

# A pointer is resolved once its ancestor is the root; ``orphaned`` is null until then.
_SETTLED = "orphaned IS NOT NULL"
_OPEN = "orphaned IS NULL"


def find_roots(messages: DataFrame) -> DataFrame:
    """Return each message's ``root_id``, hop count ``n_links``, and whether the root is ``orphaned``.

    A root has no link, links to itself or, if orphaned, links to a missing message. All three
    columns are null for messages whose chain leads into a cycle.

    Uses pointer jumping: each message adopts its ancestor's pointer, doubling the distance covered
    per iteration. Only follow-up messages take part, and each iteration writes only the pointers it
    updates. The loop stops when an iteration resolves nothing, as the rest must lead into cycles.
    """
    envelopes = messages.select("message_id", "correlation_id", *ARRIVAL_ORDER)
    parent_id = nullif(col("correlation_id"), col("message_id")).alias("link")
    links = materialize(
        first_deliveries(envelopes, ["message_id"]).select("message_id", parent_id),
        "links",
    )

    iterations = [materialize(_initial_pointers(links), "pointers")]
    n_unresolved = None
    while True:
        unresolved_df = iterations[-1].filter(_OPEN)
        hot_keys = HotKeys(unresolved_df, "ancestor")
        if hot_keys.n_rows in (0, n_unresolved):
            break
        n_unresolved = hot_keys.n_rows
        updated_df = _jump_pointers(
            unresolved_df, _latest_pointers(iterations), hot_keys
        )
        # Rebalance to keep the file count low, since every later iteration rereads these files.
        iterations.append(materialize(updated_df.hint("rebalance"), "pointers"))

    traced_df = _latest_pointers(iterations).select(
        "message_id",
        when(expr(_SETTLED), col("ancestor")).alias("root_id"),
        when(expr(_SETTLED), col("n_links")).alias("n_links"),
        "orphaned",
    )
    roots = links.filter("link IS NULL").select(
        "message_id", "message_id", lit(0), lit(False)
    )
    return traced_df.union(roots)


def _initial_pointers(links: DataFrame) -> DataFrame:
    """Build the initial ancestor pointer for each message that has a link."""
    parents = links.select(
        col("message_id").alias("link"), col("link").isNull().alias("parent_is_root")
    )
    is_orphan = col("parent_is_root").isNull()
    children = links.filter("link IS NOT NULL")
    joined_df = HotKeys(children, "link").join(children, parents, ["link"], "left")
    return joined_df.select(
        "message_id",
        when(is_orphan, col("message_id")).otherwise(col("link")).alias("ancestor"),
        (~is_orphan).cast("long").alias("n_links"),
        when(is_orphan | col("parent_is_root"), is_orphan).alias("orphaned"),
    )


def _latest_pointers(iterations: list[DataFrame]) -> DataFrame:
    """Return each message's pointer from the iteration that resolved it, or else the last one."""
    return reduce(
        DataFrame.union, (df.filter(_SETTLED) for df in iterations[:-1]), iterations[-1]
    )


def _jump_pointers(
    unresolved_df: DataFrame, pointers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Advance each unresolved pointer to the target of its ancestor's pointer."""
    ancestor_pointers = pointers.toDF(
        "ancestor", "next_ancestor", "more_links", "next_orphaned"
    )
    return hot_keys.join(
        unresolved_df, ancestor_pointers, ["ancestor"], "inner"
    ).select(
        "message_id",
        col("next_ancestor").alias("ancestor"),
        (col("n_links") + col("more_links")).alias("n_links"),
        col("next_orphaned").alias("orphaned"),
    )
