"""Export jobs that send one field of a dataset as batched XML messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lakepost.errors import OptionError, require_one_of, require_positive
from lakepost.functions import protocol, xml
from lakepost.operators.batching import (
    assign_batches,
    collect_batches,
    compute_shard_id,
)
from lakepost.operators.packing import pack_batches
from lakepost.schemas.records import get_message_field_name
from lakepost.session import run_concurrently
from lakepost.sinks.outbox import OUTBOX_TABLE, with_destination_and_id
from lakepost.sinks.store import Store
from lakepost.sources.datasets import SAMPLING_COLUMN, Dataset
from lakepost.workspace import materialized

# The order in which a consumer must receive the messages of a run.
DATA_PHASE, COUNT_PHASE, FINAL_PHASE = 1, 2, 3

SHARD_KEY = ("shard",)
MESSAGE_KEY = ("phase", "shard", "batch")
LINE_BREAK_MODES = ("keep", "space", "cut")

_ADDED_COLUMNS = {"shard", "batch", "ordinal", "element"}


@dataclass(frozen=True)
class ExportSpec:
    """Export configuration: which field to send and how to batch it into messages.

    ``order_by`` controls sharding and ordering. The shard is its first column modulo ``shards``;
    a non-integer column is hashed first. All its columns form the sort key within a shard, which
    should be unique. The default distributes records pseudo-randomly and requires rows from
    :meth:`lakepost.sources.datasets.Dataset.read_with_draw`.

    ``target_field`` is each record's tag, and defaults to the source field's name if null or empty.
    ``sanitize`` replaces commas with semicolons, as most consumers require. For single-line
    consumers, ``line_breaks`` replaces each break (``space``) or truncates the message at the first
    one (``cut``). Tags must be valid XML names unless ``loose_tags`` disables that check.
    """

    source_field: str
    root_tag: str
    shards: int
    batch_size: int
    target_field: str | None = None
    order_by: Sequence[str] = (SAMPLING_COLUMN,)
    queue: str | None = None
    null_mode: str = "literal"
    sanitize: bool = True
    line_breaks: str = "keep"
    loose_tags: bool = False

    def __post_init__(self) -> None:
        require_positive(shards=self.shards, batch_size=self.batch_size)
        require_one_of("null mode", self.null_mode, xml.NULL_FORMS)
        require_one_of("line break mode", self.line_breaks, LINE_BREAK_MODES)
        if not self.root_tag:
            raise OptionError("an export needs a root tag")
        if not self.loose_tags:
            for tag in filter(None, (self.root_tag, self.target_field)):
                xml.require_xml_name(tag)
        if conflicts := _ADDED_COLUMNS & {self.source_field, *self.order_by}:
            raise OptionError(
                f"an export adds the columns {sorted(conflicts)}; rename the dataset's"
            )

    def check_columns(self, columns: Sequence[str]) -> None:
        """Raise ``OptionError`` if the source field is not in ``columns``."""
        if self.source_field not in columns:
            raise OptionError(f"the dataset has no field {self.source_field!r}")

    def read(
        self, spark: SparkSession, dataset: Dataset, *extra_columns: str
    ) -> DataFrame:
        """Read the export's columns and ``extra_columns``, failing if any is missing or mistyped."""
        projected = dataset.only(
            {self.source_field, *self.order_by, *extra_columns} - {SAMPLING_COLUMN}
        )
        projected.check(spark)
        return (
            projected.read_with_draw(spark)
            if SAMPLING_COLUMN in self.order_by
            else projected.read(spark)
        )

    def sharded(self, records: DataFrame) -> DataFrame:
        """Add each record's ``shard``."""
        self.check_columns(records.columns)
        key = self.order_by[0]
        is_integer = isinstance(records.schema[key].dataType, IntegralType)
        numeric_key = col(key) if is_integer else xxhash64(key)
        return records.withColumn("shard", compute_shard_id(numeric_key, self.shards))

    def place(self, records: DataFrame, keys: Sequence[str] = SHARD_KEY) -> DataFrame:
        """Add each record's ``shard``, and its ``batch`` and ``ordinal`` within its key group."""
        return assign_batches(
            self.sharded(records), keys, self.order_by, self.batch_size
        )

    def render(self, records: DataFrame) -> DataFrame:
        """Add the XML ``element`` column. Call after shuffling, as it is larger than the field."""
        field = records.schema[self.source_field]
        return records.withColumn(
            "element", xml.element(field, self.target_field, self.null_mode)
        )

    def rewrite(self, markup: Column) -> Column:
        """Apply the configured line break handling and sanitization to the markup."""
        if self.line_breaks == "space":
            markup = xml.on_one_line(markup)
        elif self.line_breaks == "cut":
            markup = xml.first_line(markup)
        return xml.sanitize(markup) if self.sanitize else markup

    def messages(self, batches: DataFrame) -> DataFrame:
        """Convert each batch's ``items`` into ``n_records`` and ``payload``.

        In ``cut`` mode, ``n_whole`` counts the complete records before the first line break, and
        ``was_cut`` flags truncated messages.
        """
        elements = col("items.element")
        n_records = size("items").cast("long")
        columns = {"n_records": n_records}
        if self.line_breaks == "cut":
            first_multiline_pos = array_position(
                transform(elements, xml.has_line_break), True
            )
            columns["n_whole"] = when(
                first_multiline_pos > 0, first_multiline_pos - 1
            ).otherwise(n_records)
            columns["was_cut"] = first_multiline_pos > 0
        columns["payload"] = self.rewrite(
            xml.wrap_in_tag(array_join(elements, ""), self.root_tag)
        )
        return _with_phase(batches.withColumns(columns).drop("items"), DATA_PHASE)


def build_data_messages(
    records: DataFrame, spec: ExportSpec, keys: Sequence[str] = SHARD_KEY
) -> DataFrame:
    """Build one message per batch. All records in a message have the same ``keys`` values."""
    return spec.messages(collect_batches(spec.render(spec.place(records, keys)), keys))


def build_count_message(records: DataFrame) -> DataFrame:
    """Build the record count message, with ``n_records`` set to the same count."""
    count_df = records.agg(count("*").alias("n_records"))
    payload = protocol.build_count_payload(col("n_records"))
    return _build_control_message(
        count_df, COUNT_PHASE, payload, n_records=col("n_records")
    )


def build_final_message(spark: SparkSession) -> DataFrame:
    """Build the end-of-run marker message."""
    return _build_control_message(
        spark.range(1, numPartitions=1), FINAL_PHASE, lit(protocol.FINAL_MARKER)
    )


def send(
    store: Store,
    label: str,
    queue: str | Column | None,
    build_messages: Callable[[], DataFrame],
    message_key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Write messages to the outbox unless ``label`` is already committed. Return the stored rows."""
    if not store.is_done(label):
        with store.transaction(label) as txn:
            txn.write(
                outbox=with_destination_and_id(
                    build_messages(), queue, txn, message_key
                )
            )
    return store.written_by(OUTBOX_TABLE, label)


def export_data(
    records: DataFrame, spec: ExportSpec, store: Store, keys: Sequence[str] = SHARD_KEY
) -> DataFrame:
    """Send all records. Safe to retry after a failure: each message is sent exactly once."""
    message_key = [*keys, "batch"]
    return send(
        store,
        "data",
        spec.queue,
        lambda: build_data_messages(records, spec, keys),
        message_key,
    )


def export_fields(
    dataset: Dataset, specs: Sequence[ExportSpec], store: Store, evolving: bool = False
) -> DataFrame:
    """Send several fields in one transaction, tagging each message with its ``source_field``.

    All files are validated before anything is sent, and must contain the exported fields. With
    ``evolving``, older files may lack nullable fields but must be compatible with the full schema.
    """
    spark = store.spark

    def build_field_messages(spec: ExportSpec) -> DataFrame:
        records = (
            dataset.read_with_draw(spark) if evolving else spec.read(spark, dataset)
        )
        messages = build_data_messages(records, spec)
        field_name = get_message_field_name(records.schema[spec.source_field])
        return messages.withColumns(
            {"source_field": lit(field_name), "queue": lit(spec.queue)}
        )

    def build_all_messages() -> DataFrame:
        if evolving:
            dataset.check(spark, evolving)
        return reduce(
            DataFrame.unionByName, run_concurrently(spark, build_field_messages, specs)
        )

    return send(
        store,
        "data",
        col("queue"),
        build_all_messages,
        ["queue", "source_field", "shard", "batch"],
    )


def export_count(records: DataFrame, queue: str | None, store: Store) -> DataFrame:
    """Send the record count."""
    return send(store, "count", queue, lambda: build_count_message(records))


def export_final(queue: str | None, store: Store) -> DataFrame:
    """Send the end-of-run marker."""
    return send(store, "final", queue, lambda: build_final_message(store.spark))


def export_run(records: DataFrame, spec: ExportSpec, store: Store) -> DataFrame:
    """Send the data, count and final marker in order, resuming at the first uncommitted phase.

    The count covers the records sent, so it stays correct if the dataset grows before a retry.
    """
    sent_count_df = export_data(records, spec, store).agg(
        F.sum("n_records").alias("total")
    )
    count_payload = protocol.build_count_payload(coalesce("total", lit(0)))
    send(
        store,
        "count",
        spec.queue,
        lambda: _build_control_message(sent_count_df, COUNT_PHASE, count_payload),
    )
    export_final(spec.queue, store)
    return store.read(OUTBOX_TABLE)


def export_size_capped(
    records: DataFrame, spec: ExportSpec, max_bytes: int, store: Store
) -> DataFrame:
    """Send batches of at most ``max_bytes``, including the root tags.

    A record that exceeds the limit on its own is written to the ``oversize`` table. Returns both
    outbox and oversize messages.
    """
    if not store.is_done("data"):
        max_content_bytes = max_bytes - len(
            f"<{spec.root_tag}></{spec.root_tag}>".encode()
        )
        elements = spec.render(spec.sharded(records))
        packed = pack_batches(
            elements, SHARD_KEY, spec.order_by, spec.batch_size, max_content_bytes
        )
        n_bytes = octet_length("payload").cast("long")
        sized_messages = spec.messages(collect_batches(packed, SHARD_KEY)).withColumns(
            {"n_bytes": n_bytes, "oversize": n_bytes > max_bytes}
        )
        with store.transaction("data") as txn, materialized(sized_messages) as batches:
            messages = with_destination_and_id(batches, spec.queue, txn, MESSAGE_KEY)
            txn.write(
                outbox=messages.filter("NOT oversize"),
                oversize=messages.filter("oversize"),
            )
    return store.read(OUTBOX_TABLE).unionByName(store.read("oversize"))


def export_with_lineage(
    records: DataFrame, spec: ExportSpec, lineage_columns: Sequence[str], store: Store
) -> DataFrame:
    """Send all records and return their lineage: each record's message and position within it."""
    if not store.is_done("data"):
        batched = collect_batches(
            spec.render(spec.place(records)), SHARD_KEY, *lineage_columns
        )
        element = spec.rewrite(col("element")).alias("element")
        with store.transaction("data") as txn, materialized(batched) as batches:
            lineage = batches.select("shard", "batch", inline("items"))
            txn.write(
                outbox=with_destination_and_id(
                    spec.messages(batches), spec.queue, txn, MESSAGE_KEY
                ),
                places=lineage.select(
                    *lineage_columns, element, "shard", "batch", "ordinal"
                ),
            )
    return store.read("places")


def export_new_days(records: DataFrame, spec: ExportSpec, store: Store) -> DataFrame:
    """Incrementally export each ``run_day`` that has not been sent yet, and return the outbox.

    The messages and the ``days_sent`` table are committed atomically, so no day is sent twice.
    """
    if store.has_table("days_sent"):
        records = records.join(store.read("days_sent"), "run_day", "left_anti")
    with store.transaction(store.next_label("days")) as txn:
        messages = build_data_messages(records, spec, ["run_day", "shard"])
        txn.write(
            outbox=with_destination_and_id(
                messages, spec.queue, txn, ["run_day", *MESSAGE_KEY]
            )
        )
        messages_by_day = txn.written(OUTBOX_TABLE).groupBy("run_day")
        txn.write(days_sent=messages_by_day.agg(F.sum("n_records").alias("n_records")))
    return store.read(OUTBOX_TABLE)


def _with_phase(messages: DataFrame, phase: int) -> DataFrame:
    return messages.select(lit(phase).alias("phase"), "*")


def _build_control_message(
    single_row_df: DataFrame, phase: int, payload: Column, n_records: Column | int = 0
) -> DataFrame:
    message = single_row_df.select(
        lit(0).alias("shard"),
        lit(0).cast("long").alias("batch"),
        lit(n_records).cast("long").alias("n_records"),
        payload.alias("payload"),
    )
    return _with_phase(message, phase)
