"""Jobs that decode messages and diagnose decoding failures."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lakepost.functions.records import record_text
from lakepost.jobs import importing
from lakepost.operators import payload_profiles, stylesheets, xml_decoding
from lakepost.operators.decoding import decode_valid_records
from lakepost.plans import tables
from lakepost.plans.imports import CARD_IMPORT
from lakepost.schemas import CARD_NULLABLE, CARD_REQUIRED
from lakepost.session import ensure_min_partitions


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON messages into typed card records.

    This is the step shared by all imports, without key filtering or writes. Returns one row per
    valid delivery, with all fields concatenated in ``record_text``.
    """
    records_df = decode_valid_records(
        ensure_min_partitions(tables.read(spark, data_dir, "queue_messages")),
        CARD_NULLABLE,
    )
    text_col = record_text(CARD_NULLABLE).alias("record_text")
    return records_df.select(
        "delivery_id", "hpan", "utrnno", "utrnno_mq", "reqamt", text_col
    )


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each message that an import would reject, with the reason and invalid fields.

    This shows producers exactly what to fix. Payloads are written to a table and never logged.
    """
    messages_df = tables.read(spark, data_dir, "queue_messages")
    store = tables.new_store(spark, "rejects")
    rejected_df = importing.quarantine_rejects(messages_df, CARD_IMPORT, store)
    return rejected_df.select(
        "delivery_id", "queue_name", "reason", "bad_fields", "payload"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages, then recover those that only have value format errors.

    Quoted numbers and type-tagged values can be coerced unambiguously. Returns the recovered
    records, each with its count of repaired fields.
    """
    store = tables.new_store(spark, "replay-quarantine")
    importing.quarantine_rejects(
        tables.read(spark, data_dir, "queue_messages"), CARD_IMPORT, store
    )
    fields = (
        "hpan utrnno plastic_id trans_type switch_time reqamt respcode inst_id".split()
    )
    recovered_df = importing.replay_quarantine(CARD_IMPORT, store)
    return recovered_df.select("delivery_id", "n_repaired", *fields)


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields each message is missing under the all-required card schema.

    Shows what a producer must add before its queue can migrate to that schema.
    """
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    return payload_profiles.find_missing_fields(messages_df, CARD_REQUIRED)


def key_filter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the effect of the empty-key filter for each queue and candidate key field.

    Check this before choosing a key: a frequently empty or null one drops or rejects many records.
    """
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    return payload_profiles.profile_key_filters(messages_df, CARD_NULLABLE)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that producers send but that are not in the card schema.

    Decoding silently drops these fields. Reports how often and since when this has happened, per
    queue, field name and JSON type.
    """
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    return payload_profiles.profile_unknown_fields(messages_df, CARD_NULLABLE)


def propose_queue_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest schema that decodes each queue's messages without data loss.

    The resulting Avro schema can be passed directly to an import. It decodes faster than the full
    schema, and rejects any message missing a field that was previously always present.
    """
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "queue_messages"))
    return payload_profiles.infer_narrowest_schemas(messages_df, CARD_NULLABLE)


def charset_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message body to text using its charset, and report decoding failures.

    Invalid bytes are never replaced, since that could silently corrupt a name or address.
    """
    decoded_df = xml_decoding.with_body_text(
        tables.read(spark, data_dir, "xml_messages")
    )
    n_chars = length("body_text").cast("long").alias("n_chars")
    return decoded_df.select("message_no", "status", "body_text", n_chars)


def xml_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert XML messages in mixed charsets to a uniform JSON format.

    This lets JSON consumers read from both XML and JSON producers. Unreadable messages yield a
    null payload.
    """
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "xml_messages"))
    json_df = xml_decoding.to_json(messages_df, CARD_NULLABLE, "transaction")
    return json_df.select("message_no", "payload")


def stylesheet_transform(
    spark: SparkSession, data_dir: str, stylesheet: str | None = None
) -> DataFrame:
    """Transform each XML message with XSLT, by default into a summary with the card number masked.

    Use this for producers whose XML needs more than flat field extraction. ``status`` gives the
    reason when a message has no output.
    """
    stylesheet = (
        stylesheet
        or resources.files(__package__).joinpath("card_summary.xsl").read_text()
    )
    messages_df = ensure_min_partitions(tables.read(spark, data_dir, "xml_messages"))
    return stylesheets.transform(messages_df, stylesheet).select(
        "message_no", "status", "payload"
    )
