"""Shared ingestion stage for import jobs: decode deliveries once and classify them by outcome."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    raise_error,
    when,
)

from lakepost.errors import require_one_of
from lakepost.formats import DATA_SOURCES
from lakepost.functions.sql_text import identifier
from lakepost.operators import decoding
from lakepost.schemas import CARD_NULLABLE, RecordSchema
from lakepost.sinks.store import TableOutput, Store
from lakepost.workspace import materialized

# Table names in an import's store.
RECORDS = "records"
QUARANTINE = "quarantine"
LEDGER = "ledger"

# Delivery outcomes. The last three are rejections.
KEPT = "kept"
EMPTY_KEY = "empty_key"
INVALID = "invalid"
NULL_KEY = "null_key"
NO_NUMBER = "no_number"

REJECT_POLICIES = ("quarantine", "drop", "fail")


@dataclass(frozen=True)
class ImportSpec:
    """Configuration for decoding, validating and writing an import's records.

    Records whose ``key_field`` is the empty string are dropped; whitespace-only and numeric keys
    are kept. A delivery is rejected if it is invalid, or if its key or any ``numbered_by`` field
    is null. If no key field is set, the key checks are skipped.

    ``on_reject`` controls how rejected deliveries are handled: ``quarantine`` them, ``drop`` them,
    or ``fail`` on the first one, in which case the transaction commits nothing.
    """

    schema: RecordSchema = CARD_NULLABLE
    key_field: str | None = "HPAN"
    file_format: str = "parquet"
    numbered_by: Sequence[str] = ()
    on_reject: str = "quarantine"

    def __post_init__(self) -> None:
        require_one_of("format", self.file_format, DATA_SOURCES)
        require_one_of("reject policy", self.on_reject, REJECT_POLICIES)
        decoding.validate_decodable_schema(self.schema)
        for name in self._deciding_fields:
            self.schema.field(name)

    def screen(
        self, messages: DataFrame, only: Collection[str] | None = None
    ) -> DecodedDeliveries:
        """Decode and classify JSON messages, for callers that read the result only once.

        ``only`` optionally lists the subset of fields that the caller needs.
        """
        selected_fields = None if only is None else {*only, *self._deciding_fields}
        return self.triage(decoding.decode(messages, self.schema, selected_fields))

    def intake(
        self, messages: DataFrame, only: Collection[str] | None = None
    ) -> AbstractContextManager[DecodedDeliveries]:
        """Like :meth:`screen`, but materialize the result for reuse across multiple outputs."""
        return self.screen(messages, only).held()

    def triage(self, decoded_df: DataFrame) -> DecodedDeliveries:
        """Add an ``outcome`` column that classifies each decoded row."""
        record = col("record")
        outcome = when(col("reason").isNotNull(), INVALID)
        if self.key_field:
            key = self.schema.field(self.key_field)
            outcome = outcome.when(record[key.column].isNull(), NULL_KEY)
            if key.is_string:
                outcome = outcome.when(record[key.column] == "", EMPTY_KEY)
        for name in self.numbered_by:
            outcome = outcome.when(
                record[self.schema.field(name).column].isNull(), NO_NUMBER
            )
        return DecodedDeliveries(
            decoded_df.withColumn("outcome", outcome.otherwise(KEPT)), self.on_reject
        )

    def output(
        self, records: DataFrame, partition_cols: Sequence[str] = ()
    ) -> TableOutput:
        """Build the output in the configured format. Avro files use exactly the declared schema."""
        if self.file_format != "avro":
            return TableOutput(records, partition_cols, self.file_format)
        field_exprs = (
            f"{identifier(f.column)} AS {identifier(f.name)}"
            for f in self.schema.fields
        )
        options = {"avroSchema": self.schema.document}
        return TableOutput(
            records.selectExpr(*field_exprs, *partition_cols),
            partition_cols,
            "avro",
            options,
        )

    @property
    def _deciding_fields(self) -> list[str]:
        return [name for name in (self.key_field, *self.numbered_by) if name]


@dataclass(frozen=True)
class DecodedDeliveries:
    """Decoded deliveries with their ``outcome``."""

    deliveries: DataFrame
    on_reject: str

    @contextmanager
    def held(self, payload_col: str = "payload") -> Iterator[DecodedDeliveries]:
        """Materialize deliveries for a ``with`` block, keeping raw payloads only for rejects."""
        pruned_df = self.deliveries.withColumn(
            payload_col, when(is_rejected(), col(payload_col))
        )
        with materialized(pruned_df) as deliveries:
            yield replace(self, deliveries=deliveries)

    def kept(self, *lineage_cols: str | Column) -> DataFrame:
        """Return the accepted records, with ``lineage_cols`` followed by the schema columns."""
        return self.deliveries.filter(is_kept()).select(*lineage_cols, "record.*")

    def quarantined(self) -> DataFrame:
        """Return the raw rejected deliveries with their ``reason`` and ``bad_fields``."""
        reason = coalesce("reason", "outcome")
        if self.on_reject == "fail":
            error_message = concat_ws(
                " ", lit("a delivery is rejected:"), reason, "bad_fields"
            )
            reason = coalesce(raise_error(error_message), reason)
        rejected_df = self.deliveries.filter(
            is_rejected() & lit(self.on_reject != "drop")
        )
        return rejected_df.withColumn("reason", reason).drop("record", "outcome")

    def newly_quarantined(self, store: Store) -> DataFrame:
        """Return rejects not yet quarantined in the store, for jobs that may reprocess input."""
        if not store.has_table(QUARANTINE):
            return self.quarantined()
        return self.quarantined().join(
            store.read(QUARANTINE), "delivery_id", "left_anti"
        )


def is_kept() -> Column:
    """Return a predicate matching deliveries whose records should be stored."""
    return col("outcome") == KEPT


def is_rejected() -> Column:
    """Return a predicate matching deliveries that are neither kept nor dropped for an empty key."""
    return ~col("outcome").isin(KEPT, EMPTY_KEY)


def outcome_counts() -> list[Column]:
    """Return aggregates for the total delivery count (``n_received``) and counts by outcome."""
    return [count("*").alias("n_received")] + [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (INVALID, NULL_KEY, EMPTY_KEY, KEPT)
    ]
