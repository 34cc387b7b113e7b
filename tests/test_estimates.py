"""Tests for sketches and models against exact counts and holdout data. Generated rows are synthetic."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from lakepost.plans import audits, models, streams
from lakepost.schemas import CARD_NULLABLE
from tests import brute_force
from tests.builders import at, delivery, read_rows, collect_sorted_rows, write_tables


def test_lag_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(0)
    lags = {
        "busy": sorted(rng.randrange(-999, 10**7) for _ in range(20_000)),
        "one": [-1],
    }
    queue_lag_pairs = [
        (queue, lag) for queue, queue_lags in lags.items() for lag in queue_lags
    ]
    deliveries = [
        delivery(
            n, None, queue_name=queue, sent_ts=at(n) - timedelta(milliseconds=lag + 0.5)
        )
        for n, (queue, lag) in enumerate(queue_lag_pairs)
    ]
    deliveries.append(delivery(-1, None, queue_name="untimed"))
    tables_dir = write_tables(tmp_path, queue_messages=deliveries)
    actual = collect_sorted_rows(audits.delivery_lag_quantiles(spark, tables_dir))

    assert [row[:2] for row in actual] == [
        (q, rank) for q in lags for rank in (500, 900, 990, 999)
    ]
    for queue, per_mille, n_lags, lag in actual:
        ranks = range(
            bisect_left(lags[queue], lag) + 1, bisect_right(lags[queue], lag) + 1
        )
        assert n_lags == len(lags[queue])
        assert any(
            abs(lag_rank - n_lags * per_mille / 1000) <= 1 + n_lags / 2000
            for lag_rank in ranks
        )


def test_cardinality_estimates_are_within_five_percent(spark, tmp_path):
    transactions = [
        {"utrnno": n, "hpan": str(n % 900), "token": "", "resp": 0}
        for n in range(20_000)
    ]
    transactions += [{}, {"token": " "}]
    result_df = audits.field_cardinalities(
        spark, write_tables(tmp_path, card_transactions=transactions)
    )
    assert sorted(CARD_NULLABLE.columns) == [
        row[0] for row in collect_sorted_rows(result_df)
    ]
    for column, n_non_null, n_distinct in collect_sorted_rows(result_df):
        values = [txn[column] for txn in transactions if column in txn]
        assert n_non_null == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_detects_hot_keys_among_many_rare_keys(spark, tmp_path):
    counts = {"third": 10_000, "": 300, "cool": 149, None: 5000}
    values = [
        *Counter(counts).elements(),
        *map(str, range(30_000 - sum(counts.values()))),
    ]
    Random(0).shuffle(values)
    tables_dir = write_tables(
        tmp_path, card_transactions=[{"atmid": value} for value in values]
    )
    assert collect_sorted_rows(audits.hot_batch_keys(spark, tables_dir)) == [
        ("atmid", value, pytest.approx(counts[value], abs=75), 30_000)
        for value in ("", "third")
    ]


def test_active_terminal_estimates_are_within_five_percent(spark, tmp_path):
    terminals_by_window = {
        -900: [None],
        0: ["", "a", "A", None, "a"],
        900: [str(n) for n in range(6000)],
        86_400: [str(n) for n in range(4000, 8000)],
        90_000: [None],
    }
    arrivals = [
        (start, terminal)
        for start, terminals in terminals_by_window.items()
        for terminal in terminals
    ]
    deliveries = [
        delivery(n, None, terminal_id=terminal, received_ts=at(start + n % 900))
        for n, (start, terminal) in enumerate(arrivals)
    ]
    cumulative_ids, expected = set(), []
    for start, terminals in terminals_by_window.items():
        active_ids = set(terminals) - {None}
        cumulative_ids |= active_ids
        estimates = (
            pytest.approx(len(ids), rel=0.05) for ids in (active_ids, cumulative_ids)
        )
        expected.append((at(start), len(terminals), *estimates))
    tables_dir = write_tables(tmp_path, queue_messages=deliveries)
    assert (
        collect_sorted_rows(streams.stream_active_terminals(spark, tables_dir))
        == expected
    )


def test_clusters_separate_message_types(spark, tmp_path):
    rng, field_names = Random(0), CARD_NULLABLE.names
    field_groups = [field_names[start : start + 20] for start in (0, 30, 60)]
    payloads = [
        dict.fromkeys(rng.sample(field_groups[n % 3], 19), "x") for n in range(150)
    ]
    payloads += ["{}", '{"HPAN":null,"other":1}', None, "[]", '{"HPAN":1,"HPAN":1}']
    deliveries = list(map(delivery, range(len(payloads)), payloads))
    actual = collect_sorted_rows(
        models.message_shape_clusters(
            spark, write_tables(tmp_path, queue_messages=deliveries)
        )
    )

    assert [row[0] for row in actual] == list(range(152))
    records = (
        brute_force.parse_strict_json_object(message["payload"])
        for message in deliveries[:152]
    )
    features = np.array(
        [[record.get(name) is not None for name in field_names] for record in records]
    )
    clusters = np.array([row[2] for row in actual])
    for delivery_id, n_fields, cluster, distance in actual:
        centroid = features[clusters == cluster].mean(axis=0)
        assert n_fields == features[delivery_id].sum()
        assert distance == pytest.approx(
            ((features[delivery_id] - centroid) ** 2).sum()
        )
    assert set(clusters) <= set(range(6))
    assert len({(clusters[n], n % 3) for n in range(150)}) == len(set(clusters[:150]))


def test_stores_cluster_centroids(spark, tmp_path, new_stores):
    deliveries = map(
        delivery,
        range(4),
        [{"TRANS_TYPE": 1}] * 3 + [{"TRANS_TYPE": 1, "SWITCH_DATE": 2}],
    )
    models.message_shape_clusters(
        spark, write_tables(tmp_path, queue_messages=deliveries), k=1
    )
    assert collect_sorted_rows(new_stores[0].read("mean_shapes")) == [
        (0, 4, [1.0, 0.25] + [0.0] * 86)
    ]


def test_forecast_learns_daily_and_weekly_seasonality_without_leakage(spark, tmp_path):
    def make_txn(timestamp: datetime, inst_id: str | None = "") -> dict:
        switch_date = int(f"{timestamp:%Y%m%d}")
        switch_time = int(f"{timestamp:%H%M%S}")
        return {
            "inst_id": inst_id,
            "switch_date": switch_date,
            "switch_time": switch_time,
        }

    def get_volume(timestamp: datetime) -> int:
        return (4 if 8 <= timestamp.hour < 20 else 0) * (
            1 if timestamp.weekday() >= 5 else 3
        )

    def run_forecast(subdir: str, transactions: list[dict]) -> list[tuple]:
        tables_dir = write_tables(tmp_path / subdir, card_transactions=transactions)
        return collect_sorted_rows(models.import_volume_forecast(spark, tables_dir))

    hours = [datetime(2024, 4, 1) + timedelta(hours=n) for n in range(28 * 24)]
    training_hours = hours[: 21 * 24]
    holdout_hours = hours[21 * 24 :]
    ignored_rows = [
        {},
        make_txn(hours[0], None),
        make_txn(hours[-1], "new"),
        make_txn(datetime(2024, 3, 31)),
    ]
    ignored_rows += [
        {**make_txn(hours[0]), "switch_time": time}
        for time in (-1, 60, 6000, 240000, None)
    ]
    actual = run_forecast(
        "all", [make_txn(t) for t in hours for _ in range(get_volume(t))] + ignored_rows
    )
    training_only = run_forecast(
        "training", [make_txn(t) for t in training_hours for _ in range(get_volume(t))]
    )

    assert actual == [
        ("", t, get_volume(t), pytest.approx(get_volume(t), rel=0.1))
        for t in holdout_hours
    ]
    assert [row[3] for row in actual] == [row[3] for row in training_only]


def test_forecast_beats_hourly_mean_baseline_on_holdout_week(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    training_counts = Counter()
    for txn in read_rows(tables_dir, "card_transactions"):
        if (
            20240401 <= (txn["switch_date"] or 0) <= 20240421
            and txn["switch_time"] is not None
        ):
            training_counts[txn["inst_id"], txn["switch_time"] // 10000] += 1
    model_error = baseline_error = 0
    for inst_id, hour, actual, forecast in collect_sorted_rows(
        models.import_volume_forecast(spark, tables_dir)
    ):
        model_error += (actual - forecast) ** 2
        baseline_error += (actual - training_counts[inst_id, hour.hour] / 21) ** 2
    assert model_error < baseline_error


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores, dtype=float).rank(na_option="top")
    is_positive = np.array(labels)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_decline_model_learns_rule_and_scores_edge_cases(spark, tmp_path, new_stores):
    rng, transactions = Random(0), []
    for txn_id in range(600):
        amount = rng.randrange(1000)
        balance = rng.randrange(1000)
        response = {
            "respcode": "51" if amount > balance else "00",
            "switch_date": 20240421 + txn_id % 2,
        }
        transactions.append(
            {"utrnno": txn_id, "reqamt": amount, "card_abal": balance, **response}
        )
    holdout_row = {"switch_date": 20240422, "respcode": "0"}
    transactions += [
        holdout_row,
        holdout_row,
        {**holdout_row, "utrnno": -1, "reqamt": -(2**63), "merchant": 1},
    ]
    transactions += [
        {},
        {**holdout_row, "respcode": ""},
        {**holdout_row, "switch_date": None},
    ]
    tables_dir = write_tables(tmp_path, card_transactions=transactions)
    scored_rows = collect_sorted_rows(models.score_and_export(spark, tables_dir))

    txn_ids, _, labels, scores = zip(*scored_rows)
    assert txn_ids == (None, None, -1, *range(1, 600, 2))
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores)
    assert compute_roc_auc(scores, labels) > 0.97

    assert LogisticRegressionModel.load(
        f"{new_stores[0].folder}/model"
    ).coefficients.numNonzeros()
    outbox_xml = "".join(
        payload
        for (payload,) in collect_sorted_rows(new_stores[0].read("outbox"), "payload")
    )
    assert sorted(map(float, re.findall("refusal:([^<]*)", outbox_xml))) == sorted(
        scores
    )


def test_decline_model_beats_amount_baseline_on_holdout_days(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    baseline_rows = [
        (txn["reqamt"], txn["respcode"] != "00")
        for txn in read_rows(tables_dir, "card_transactions")
        if txn["respcode"] and (txn["switch_date"] or 0) >= 20240422
    ]
    scored_rows = collect_sorted_rows(
        models.score_and_export(spark, tables_dir), "score", "refused"
    )
    assert len(scored_rows) == len(baseline_rows)
    assert compute_roc_auc(*zip(*scored_rows)) > compute_roc_auc(*zip(*baseline_rows))
