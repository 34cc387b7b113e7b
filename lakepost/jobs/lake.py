"""Upsert, append and compaction jobs for the card transactions lake table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, lit, struct, when

from lakepost.jobs.intake import ImportSpec, DecodedDeliveries, is_kept
from lakepost.operators.salting import HotKeys
from lakepost.session import ensure_min_partitions
from lakepost.sinks.store import TableOutput, Store, Transaction, get_partition_paths
from lakepost.sources.queues import ARRIVAL_ORDER
from lakepost.workspace import materialize

TRANSACTIONS = "transactions"

# Transaction key, version (higher is newer) and business date (the partition column).
NUMBER = "utrnno"
VERSION = "utrnno_mq"
DATE = "switch_date"


class TransactionTable:
    """A store's transactions table, partitioned by business date.

    Each change is one atomic commit, so an interrupted job leaves either the old or the new table.
    Change detection uses only transaction keys and versions. An append writes only the new rows;
    an upsert also rewrites the partitions that contain replaced rows. The table is always plain
    Parquet and needs no merge on read. ``last_change`` and ``delivery_id`` track row lineage.
    """

    def __init__(self, store: Store, spec: ImportSpec = ImportSpec()):
        self.store = store
        self.spec = spec

    def read(self) -> DataFrame:
        return self.store.read(TRANSACTIONS)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with_lineage_df = df.withColumns(
            {"last_change": lit("loaded"), "delivery_id": lit(None).cast("long")}
        )
        with self._transaction("load") as txn:
            txn.write(transactions=TableOutput(with_lineage_df, [DATE]))
            txn.replace(TRANSACTIONS)

    def compact(self, df: DataFrame | None = None) -> DataFrame:
        """Compact the table and drop exact duplicates, using ``df`` as its contents if given.

        Returns the row counts before and after, and the resulting file count, for each date.
        """
        df = self.read().select(*self.spec.schema.columns) if df is None else df
        counts_before = materialize(
            df.groupBy(DATE).agg(count("*").alias("n_before")), "date-counts"
        )
        self.load(df.distinct())
        counts_by_file = (
            self.read()
            .groupBy(DATE, "_metadata.file_path")
            .agg(count("*").alias("n_after"))
        )
        return (
            counts_before.unionByName(counts_by_file, allowMissingColumns=True)
            .groupBy(DATE)
            .agg(
                F.sum("n_before").alias("n_before"),
                F.sum("n_after").alias("n_after"),
                count("file_path").alias("n_files"),
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert each transaction's latest delivery, replacing stored rows if its version is newer.

        Null versions sort first. Version ties are broken by the highest ``delivery_id``.
        """
        spec = replace(self.spec, numbered_by=[NUMBER.upper()])
        with self._transaction("merge") as txn, spec.intake(
            ensure_min_partitions(messages)
        ) as decoded:
            changes_df = materialize(self._changes(decoded), "changes")
            updates_df = changes_df.filter(col("last_change") == "updated")
            affected_partitions = get_partition_paths(
                updates_df.select(inline("dates")), [DATE]
            )
            output_df = _get_delivery_records(
                decoded, changes_df.select("delivery_id", "last_change")
            )
            if affected_partitions:
                output_df = output_df.unionByName(
                    self._without(updates_df.select(NUMBER), affected_partitions)
                )
            rejected_df = decoded.newly_quarantined(self.store)
            txn.write(
                transactions=TableOutput(output_df, [DATE]), quarantine=rejected_df
            )
            txn.replace(TRANSACTIONS, affected_partitions)

    def append_new(self, messages: DataFrame) -> DataFrame:
        """Append the first delivery of each new transaction version and return those records."""
        spec = replace(self.spec, numbered_by=[NUMBER.upper(), VERSION.upper()])
        with self._transaction("append") as txn, spec.intake(
            ensure_min_partitions(messages)
        ) as decoded:
            earliest_df = _deduplicate_deliveries(
                decoded, [NUMBER, VERSION], F.min, ARRIVAL_ORDER
            )
            existing_df = self.read().select(NUMBER, VERSION).distinct()
            new_df = earliest_df.join(existing_df, [NUMBER, VERSION], "left_anti")
            change_type = lit("appended").alias("last_change")
            output_df = _get_delivery_records(
                decoded, new_df.select("delivery_id", change_type)
            )
            rejected_df = decoded.newly_quarantined(self.store)
            txn.write(
                transactions=TableOutput(output_df, [DATE]), quarantine=rejected_df
            )
        return txn.written(TRANSACTIONS)

    def _transaction(self, operation: str) -> AbstractContextManager[Transaction]:
        return self.store.transaction(self.store.next_label(operation))

    def _changes(self, decoded: DecodedDeliveries) -> DataFrame:
        """Return the inserts and updates to apply, with the ``dates`` of the rows they replace."""
        latest_df = _deduplicate_deliveries(
            decoded, [NUMBER], F.max, [f"record.{VERSION}", "delivery_id"]
        )
        # Wrap the date in a struct so that collect_set does not drop nulls.
        dates = collect_set(struct(DATE)).alias("dates")
        existing_df = (
            self.read().groupBy(NUMBER).agg(F.max(VERSION).alias("newest"), dates)
        )
        version = col(VERSION)
        existing_version = col("newest")
        is_newer = (version > existing_version) | (
            version.isNotNull() & existing_version.isNull()
        )
        change_type = when(col("dates").isNull(), "inserted").when(is_newer, "updated")
        joined_df = latest_df.join(existing_df, NUMBER, "left").withColumn(
            "last_change", change_type
        )
        return joined_df.filter(change_type.isNotNull())

    def _without(self, keys_df: DataFrame, partition_paths: Sequence[str]) -> DataFrame:
        """Read the given partitions, excluding transactions whose key is in ``keys_df``."""
        existing_df = self.store.read(TRANSACTIONS, partition_paths)
        excluded_df = keys_df.withColumn("gone", lit(True))
        joined_df = HotKeys(existing_df, NUMBER).join(
            existing_df, excluded_df, [NUMBER], "left"
        )
        return joined_df.filter(col("gone").isNull()).drop("gone")


def _deduplicate_deliveries(
    decoded: DecodedDeliveries,
    key_cols: Sequence[str],
    agg_fn: Callable[[Column], Column],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the key and order columns of one accepted delivery per key, selected by ``agg_fn``."""
    grouped = decoded.deliveries.filter(is_kept()).groupBy(
        *(f"record.{name}" for name in key_cols)
    )
    return grouped.agg(agg_fn(struct(*order_cols)).alias("chosen")).select(
        *key_cols, "chosen.*"
    )


def _get_delivery_records(
    decoded: DecodedDeliveries, changes_df: DataFrame
) -> DataFrame:
    joined_df = decoded.deliveries.join(changes_df, "delivery_id")
    return joined_df.select("record.*", "last_change", "delivery_id")
