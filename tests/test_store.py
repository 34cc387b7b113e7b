"""Tests for atomic, exactly-once transactions across multiple tables."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.sql.functions import col, explode, lit

from lakepost.errors import OptionError
from lakepost.files import Location
from lakepost.session import tuned
from lakepost.sinks.store import (
    SUPERSEDED,
    TableOutput,
    Store,
    sanitize_partition_value,
)
from lakepost.workspace import CACHE_BYTES_CONFIG_KEY, materialized, get_shared_dir
from tests.builders import collect_sorted_rows


def make_numbers_df(spark, *values: int):
    return spark.range(1, numPartitions=1).select(explode(lit(list(values))).alias("n"))


def partition_by_parity(df):
    return TableOutput(df.withColumn("odd", col("n") % 2), ["odd"])


def read_without_store(store: Store, table_dir: str) -> list[tuple]:
    """Read column ``n`` directly from the Parquet files, as an external reader would."""
    return collect_sorted_rows(
        store.spark.read.parquet(f"{store.folder}/{table_dir}"), "n"
    )


def test_interrupted_transaction_has_no_effect_and_can_be_retried(
    spark, store, stop_at_commit
):
    def append_value(target: Store, value: int) -> None:
        with target.transaction(f"add-{value}") as txn:
            txn.write(
                flat=make_numbers_df(spark, value),
                filed=partition_by_parity(make_numbers_df(spark, value)),
            )
            txn.note["last"] = value

    def read_committed_state() -> tuple:
        reopened = Store(spark, store.folder)
        tables = (
            collect_sorted_rows(reopened.read(name), "n") for name in ("flat", "filed")
        )
        return *tables, reopened.noted("last")

    append_value(store, 1)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        append_value(store, 3)
    assert read_committed_state() == ([(1,)], [(1,)], 1)
    append_value(Store(spark, store.folder), 3)
    assert read_committed_state() == ([(1,), (3,)], [(1,), (3,)], 3)
    assert (
        read_without_store(store, "flat")
        == read_without_store(store, "filed")
        == [(1,), (3,)]
    )


def test_partition_and_table_overwrites_retain_superseded_files(spark, store):
    with store.transaction("first") as txn:
        txn.write(table=partition_by_parity(make_numbers_df(spark, 1, 1, 2, 3)))
    with store.transaction("by-folder") as txn:
        txn.write(table=partition_by_parity(make_numbers_df(spark, 5)))
        txn.replace("table", ["odd=1"])
    assert (
        collect_sorted_rows(store.read("table"), "n")
        == read_without_store(store, "table")
        == [(2,), (5,)]
    )
    assert collect_sorted_rows(store.read("table", ["odd=1", "odd=7"]), "n") == [(5,)]
    assert store.read("table", []).isEmpty()
    with store.transaction("whole") as txn:
        txn.write(table=partition_by_parity(make_numbers_df(spark, 7)))
        txn.replace("table")
    assert (
        collect_sorted_rows(store.read("table"), "n")
        == read_without_store(store, "table")
        == [(7,)]
    )
    assert read_without_store(store, f"{SUPERSEDED}/table") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_overwrite_interrupted_after_commit_marker_is_rolled_forward(
    spark, store, monkeypatch
):
    def overwrite_with(value: int) -> None:
        with store.transaction(f"set-{value}") as txn:
            txn.write(table=make_numbers_df(spark, value))
            txn.replace("table")

    overwrite_with(1)
    reader = Store(spark, store.folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", Mock(side_effect=InterruptedError))
        overwrite_with(2)
    assert (
        collect_sorted_rows(reader.read("table"))
        == read_without_store(store, "table")
        == [(2,)]
    )
    assert collect_sorted_rows(store.read("table")) == [(2,)]


def test_uncommitted_writes_stay_invisible_while_other_transactions_commit(
    spark, store
):
    with store.transaction("first") as txn:
        txn.write(slow=make_numbers_df(spark, 1))
    with store.transaction("outer") as outer_txn:
        outer_txn.write(slow=make_numbers_df(spark, 2))
        for label in ("inner", "second inner"):
            with store.transaction(label) as inner_txn:
                inner_txn.write(quick=make_numbers_df(spark, 3))
        assert collect_sorted_rows(Store(spark, store.folder).read("slow")) == [(1,)]
    assert collect_sorted_rows(Store(spark, store.folder).read("slow")) == [(1,), (2,)]


def test_opening_store_reads_one_commit_marker_regardless_of_history(
    spark, store, monkeypatch
):
    for index in range(37):
        with store.transaction(f"step/{index}") as txn:
            txn.note[f"last-{index % 2}"] = index
        assert Store(spark, store.folder).n_commits == index + 1
    read_text_spy = create_autospec(Location.read_text, side_effect=Location.read_text)
    monkeypatch.setattr(Location, "read_text", read_text_spy)
    reopened = Store(spark, store.folder)
    assert (reopened.noted("last-0"), reopened.noted("last-1")) == (36, 35)
    assert reopened.is_done("step/3") and not reopened.is_done("step/37")
    assert read_text_spy.call_count == 1


def test_writes_requested_number_of_files_per_partition(spark, store):
    df = partition_by_parity(make_numbers_df(spark, *range(200))).rows
    with store.transaction("write") as txn:
        txn.write(table=TableOutput(df, ["odd"], files_per_folder=3))
    partition_dirs = Path(store.folder, "table").glob("odd=*")
    assert [len(list(path.rglob("part-*"))) for path in partition_dirs] == [3, 3]


def test_transaction_is_committed_only_once(store):
    with store.transaction("once"):
        pass
    with pytest.raises(OptionError), store.transaction("once"):
        pass


def test_second_concurrent_writer_fails(spark, store):
    concurrent_store = Store(spark, store.folder)
    with store.transaction("mine"):
        pass
    with pytest.raises(FileExistsError), concurrent_store.transaction("theirs"):
        pass
    assert [commit.label for commit in Store(spark, store.folder).history()] == ["mine"]


def test_rejects_change_of_partition_columns(spark, store):
    with store.transaction("flat") as txn:
        txn.write(table=make_numbers_df(spark, 1))
    with pytest.raises(OptionError), store.transaction("filed") as txn:
        txn.write(table=partition_by_parity(make_numbers_df(spark, 2)))


def test_sanitized_partition_values_are_short_safe_and_distinct(spark):
    values = [
        "IN.A",
        "in.a",
        "007",
        "..",
        "a/b",
        "_x",
        "a\n",
        "ё",
        "x" * 5000,
        "x" * 5001,
    ]
    sanitized = (
        spark.range(1)
        .select(*(sanitize_partition_value(lit(value)) for value in values))
        .first()
    )
    assert sanitized[:3] == ("IN.A", "in.a", "007")
    assert all(name.startswith("~") and len(name) == 65 for name in sanitized[3:])
    assert len(set(sanitized)) == len(values)


def test_tuning_respects_user_settings_and_restores_config(spark, configure):
    configure("spark.sql.codegen.maxFields", "77")
    original_conf = spark.conf.getAll
    with tuned(spark):
        with tuned(spark):
            assert spark.conf.get("spark.sql.codegen.maxFields") == "77"
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("limit", "is_staged"), [("1000000", False), ("10", True)])
def test_only_small_inputs_are_cached(spark, configure, limit, is_staged):
    configure(CACHE_BYTES_CONFIG_KEY, limit)
    with materialized(spark.range(1000)) as df:
        assert (bool(df.inputFiles()), df.is_cached) == (is_staged, not is_staged)
        assert df.count() == 1000


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(OptionError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
