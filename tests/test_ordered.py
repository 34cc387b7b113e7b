"""Test running aggregates, batches and panes on keys that span many tasks against Python loops."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from lakepost.functions import clock
from lakepost.operators import ordered
from lakepost.operators import panes as pane_search
from lakepost.operators.batching import assign_batches, collect_batches
from lakepost.operators.packing import pack_batches
from lakepost.operators.panes import assign_panes, find_panes
from lakepost.operators.slices import Slices
from lakepost.session import SMALL_INPUT_SETTING
from tests.builders import at, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("sliced")


def make_skewed_rows(count: int) -> list[dict]:
    """Generate rows ordered by ``id``, with about half sharing one hot key."""
    rng = Random(count)
    keys = ["hot"] * 6 + [None, "", "\0", "ё", '"', "hot "]
    return [
        {
            "key": rng.choice(keys),
            "id": n,
            "value": rng.choice([None, rng.randrange(99)]),
        }
        for n in range(-count // 2, count // 2)
    ]


def make_shuffled_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        pa.Table.from_pylist(Random(0).sample(rows, len(rows)))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_cover_exactly_the_preceding_rows(spark, keys):
    rows = make_skewed_rows(400)
    value_col = col("value")
    values_by_key, expected = defaultdict(list), []
    for row in rows:
        preceding = values_by_key[row["key"] if keys else None]
        non_null = [value for value in preceding if value is not None]
        min_max = min(non_null, default=None), max(non_null, default=None)
        expected.append((row["id"], len(preceding), sum(non_null), *min_max))
        preceding.append(row["value"])

    aggregates = {
        "n": ordered.count_before(),
        "total": ordered.sum_before(value_col),
        "least": ordered.min_before(value_col),
        "most": ordered.max_before(value_col),
    }
    actual_df = ordered.with_running_aggregates(
        make_shuffled_df(spark, rows), keys, ["id"], **aggregates
    )
    assert collect_sorted_rows(actual_df, "id", *aggregates) == expected


def test_single_key_is_distributed_evenly_across_partitions(spark):
    df = spark.range(80_000).withColumn("key", lit("only"))
    by_partition = (
        Slices.even(df, ["key"], ["id"]).distribute(df).groupBy(spark_partition_id())
    )
    sizes = [row["count"] for row in by_partition.count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize(
    ("n", "found"), [(-1, None), (0, None), (1, -50), (63, 12), (999, 49)]
)
@pytest.mark.parametrize("small_rows", ["0", "50000"], ids=["sliced", "not sliced"])
def test_get_nth_sort_key(spark, configure, small_rows, n, found):
    configure(SMALL_INPUT_SETTING, small_rows)
    sort_key = ordered.get_nth_sort_key(
        make_shuffled_df(spark, make_skewed_rows(100)), ["id"], n
    )
    assert (sort_key and sort_key.id) == found


@pytest.mark.parametrize("size", [1, 7, 60, 1000])
@pytest.mark.parametrize("small_rows", ["0", "100"], ids=["probed", "not probed"])
def test_only_last_batch_per_key_is_partial(spark, configure, small_rows, size):
    configure(SMALL_INPUT_SETTING, small_rows)
    rows = make_skewed_rows(400)
    key_counts = Counter()
    expected = []
    for row in rows:
        expected.append(
            (
                row["id"],
                key_counts[row["key"]] // size,
                key_counts[row["key"]] % size + 1,
            )
        )
        key_counts[row["key"]] += 1
    batched_df = assign_batches(make_shuffled_df(spark, rows), ["key"], ["id"], size)
    assert collect_sorted_rows(batched_df, "id", "batch", "ordinal") == expected


@pytest.mark.parametrize("rows_per_tie", [1, 3])
def test_hot_key_spans_partitions_without_splitting_batches(
    spark, configure, rows_per_tie
):
    # AQE would coalesce partitions this small, hiding how the rows were distributed.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(80_001).selectExpr(
        "0 key", f"id div {rows_per_tie} time", "'' element"
    )
    batches_df = collect_batches(assign_batches(df, ["key"], ["time"], 50), ["key"])
    actual = collect_sorted_rows(
        batches_df.select("batch", F.size("items"), spark_partition_id())
    )
    assert [row[:2] for row in actual] == [*((n, 50) for n in range(1600)), (1600, 1)]
    assert max(Counter(row[2] for row in actual).values()) < 500


def test_tied_rows_get_unique_batch_positions(spark):
    df = spark.range(300).selectExpr("0 AS key", "id % 7 AS tied")
    batched_df = assign_batches(df, ["key"], ["tied"], 10)
    assert collect_sorted_rows(batched_df, "batch", "ordinal") == [
        (n // 10, n % 10 + 1) for n in range(300)
    ]


@pytest.mark.parametrize(("max_records", "max_bytes"), [(1, 999), (4, 90), (500, 4000)])
def test_packing_is_greedy_across_slices(spark, max_records, max_bytes):
    rows = [
        {**row, "element": f"{row['id']}:" + "ё" * (row["value"] or 0)}
        for row in make_skewed_rows(400)
    ]
    batches_by_key, expected = defaultdict(list), {}
    for row in rows:
        batches = batches_by_key[row["key"]]
        size = len(row["element"].encode())
        if (
            not batches
            or len(batches[-1]) == max_records
            or sum(batches[-1]) + size > max_bytes
        ):
            batches.append([])
        batches[-1].append(size)
        expected[row["element"]] = len(batches) - 1, len(batches[-1])
    packed_df = pack_batches(
        make_shuffled_df(spark, rows), ["key"], ["id"], max_records, max_bytes
    )
    assert {
        row.element: (row.batch, row.ordinal) for row in packed_df.collect()
    } == expected


@pytest.mark.parametrize("lookahead", [3, 1000])
def test_each_pane_starts_at_first_unassigned_row(spark, lookahead):
    rng, delay = Random(0), timedelta(seconds=10)
    events = [("busy", at(rng.randrange(-30, 80) / 2)) for _ in range(80)]
    events += [("quiet", at(second)) for second in (0, 0, 9.999999, 10, 25, 35, 10**6)]
    pane_starts, expected = defaultdict(list), []
    for key, time in sorted(events):
        if not pane_starts[key] or time >= pane_starts[key][-1] + delay:
            pane_starts[key].append(time)
        expected.append((key, time, len(pane_starts[key]) - 1, pane_starts[key][-1]))

    events_df = spark.createDataFrame(events, "key string, time timestamp_ntz")
    panes_df = find_panes(events_df, ["key"], "time", delay, lookahead=lookahead)
    assigned_df = assign_panes(events_df, panes_df, ["key"], "time", delay)
    assert (
        collect_sorted_rows(assigned_df, "key", "time", "pane_no", "pane_start")
        == expected
    )


@pytest.mark.parametrize("pause_minutes", [7, 45], ids=["short pauses", "long pauses"])
def test_pass_count_does_not_grow_with_number_of_gaps(
    spark, monkeypatch, pause_minutes
):
    rng, minute = np.random.default_rng(0), 60 * 10**6
    burst_starts = np.cumsum(
        rng.integers(25 * minute, 26 * minute, 40) + pause_minutes * minute
    )
    event_micros = np.sort(
        (burst_starts[:, None] + rng.integers(0, 25 * minute, (40, 15_000))).ravel()
    )
    expected = [int(event_micros[0])]
    for timestamp in event_micros.tolist():
        if timestamp >= expected[-1] + 10 * minute:
            expected.append(timestamp)

    follow_chains_spy = Mock(wraps=pane_search._follow_chains)
    monkeypatch.setattr(pane_search, "_follow_chains", follow_chains_spy)
    micros_df = spark.createDataFrame(pa.table({"at": event_micros}))
    events_df = micros_df.select(
        lit("busy").alias("key"), clock.from_micros(col("at")).alias("time")
    )
    panes_df = find_panes(events_df, ["key"], "time", timedelta(minutes=10))
    actual_df = panes_df.select("pane_no", clock.to_micros(col("pane_start")))
    assert collect_sorted_rows(actual_df) == list(enumerate(expected))
    assert follow_chains_spy.call_count <= 3
