"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from lakepost.functions.globs import matches_glob
from lakepost.jobs import exporting
from lakepost.operators import xml_decoding
from lakepost.operators.completeness import compare_with_lake
from lakepost.operators.packing import pack_batches
from lakepost.plans import tables
from lakepost.plans.exports import SCORE_EXPORT
from lakepost.plans.imports import CARD_IMPORT
from lakepost.plans.lake import reconcile_queue_lake
from lakepost.sinks.store import TableOutput
from lakepost.sources import queues
from tests.builders import SMALL_CARD_SCHEMA


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("sliced")
def test_export_reads_two_columns_and_shuffles_once(spark, data_dir, plan_of):
    scores_df = tables.read(spark, data_dir, "score_summaries")
    plan = plan_of(exporting.build_data_messages(scores_df, SCORE_EXPORT))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {"summary_id", "transaction_scores"}
    assert "windowspecdefinition(_slice" in plan
    assert len(re.findall(r"^\(\d+\) \w*Exchange", plan, re.MULTILINE)) == 1
    assert "Python" not in plan


def test_decoding_parses_once_without_shuffle_or_python_udf(spark, data_dir, plan_of):
    plan = plan_of(
        CARD_IMPORT.screen(tables.read(spark, data_dir, "queue_messages")).kept()
    )
    assert plan.count("from_json(StructField(TRANS_TYPE") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_xml_import_parses_each_message_once(spark, data_dir, plan_of):
    messages_df = tables.read(spark, data_dir, "xml_messages")
    decoded_df = xml_decoding.decode(messages_df, CARD_IMPORT.schema, "transaction")
    plan = plan_of(CARD_IMPORT.triage(decoded_df).kept(), "simple")
    assert plan.count("EvalPython") == 1
    assert "json" not in plan.lower()


@pytest.mark.usefixtures("sliced")
def test_packing_does_not_send_element_text_to_python(spark, plan_of):
    elements_df = spark.range(500).selectExpr(
        "id % 2 AS key", "id", "repeat('x', id) AS element"
    )
    plan = plan_of(pack_batches(elements_df, ["key"], ["id"], 50, 4096))
    arrow_nodes = re.findall(r"^\(\d+\) \w*InArrow\nInput.*", plan, re.MULTILINE)
    assert len(arrow_nodes) == 3
    assert not any("element" in node for node in arrow_nodes)


def test_reconciliation_scans_lake_only_once(spark, data_dir):
    comparison_df = reconcile_queue_lake(spark, data_dir)
    assert not any("card_transactions" in file for file in comparison_df.inputFiles())


def test_count_prunes_all_columns(spark, data_dir, plan_of):
    cards_df = tables.read(spark, data_dir, "card_transactions")
    assert "ReadSchema: struct<>" in plan_of(exporting.build_count_message(cards_df))


def test_position_and_glob_filters_are_pushed_down(spark, data_dir, plan_of):
    consumed_df, _ = queues.take(tables.read(spark, data_dir, "queue_messages"), 10)
    assert re.search(r"PushedFilters: .*LessThan\(received_ts", plan_of(consumed_df))
    files_df = tables.read(spark, data_dir, "score_files")
    matched_df = files_df.filter(matches_glob(col("file_path"), "scores/dt=*/x"))
    assert "StringStartsWith(file_path,scores/dt=)" in plan_of(matched_df)


@pytest.mark.usefixtures("sliced")
def test_lake_comparison_splits_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    fields = [
        "'x' hpan",
        "if(id % 5 = 0, id, 7) utrnno",
        "1L utrnno_mq",
        "0 switch_date",
    ]
    queue_df, lake_df = (
        spark.range(40_000).selectExpr("id delivery_id", *fields) for _ in range(2)
    )
    comparison_df = compare_with_lake(queue_df, lake_df, SMALL_CARD_SCHEMA)
    partition_counts = (
        comparison_df.groupBy("status", spark_partition_id()).count().collect()
    )
    assert {row.status for row in partition_counts} == {"same"}
    assert sum(row["count"] for row in partition_counts) == 40_000
    assert max(row["count"] for row in partition_counts) < 10_000


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = spark.range(80_000).selectExpr(
        "id", "if(id % 1000 = 0, 'cold', 'hot') AS folder"
    )
    with store.transaction("write") as txn:
        txn.write(table=TableOutput(df, ["folder"]))
    by_partition = store.read("table").groupBy("folder")
    file_counts = dict(
        by_partition.agg(count_distinct("_metadata.file_path")).collect()
    )
    assert file_counts["cold"] == 1
    assert file_counts["hot"] > 2
