"""Test model accuracy on held-out data and check for data leakage into training."""

import json
import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyline.models import anomalies
from tallyline.models.anomalies import unusual_transactions
from tallyline.models.gas_estimates import GasModel, gas_estimator
from tallyline.models.price_forecast import gas_price_forecast
from tallyline.models.scam_scoring import scam_address_scoring
from tallyline.models.segments import contract_usage_segments
from tallyline.storage.locations import Location
from tests.builders import (
    AUGUST_2017,
    DAY_SECONDS,
    contract,
    scam,
    transaction,
    write_ledger,
    write_odd_ledger,
)
from tests.compare import query_typed_lines, to_sorted_tuples

CONTRACT_CALL_FILTER = (
    "gas > 0 AND to_address <> '' AND to_address IN (SELECT address FROM contracts)"
)


def load_fit_artifacts(output_dir: Path) -> tuple[str, dict]:
    [report_path] = output_dir.glob("*/quality.json")
    return str(report_path.parent / "model"), json.loads(report_path.read_text())


def mean_log_error(predicted, actual):
    return np.abs(
        np.log(np.asarray(predicted, float) / np.asarray(actual, float))
    ).mean()


def test_scam_scores_achieve_high_auc_on_held_out_addresses(
    spark, large_sample_dir, tmp_path
):
    pdf = scam_address_scoring(spark, large_sample_dir, str(tmp_path)).toPandas()
    recipients = query_typed_lines(
        large_sample_dir,
        "SELECT to_address, to_address IN (FROM listed), to_address[-1] IN ('0', '1', '2', '3')"
        " FROM valued WHERE gas + gas_price IS NOT NULL AND to_address <> ''"
        " GROUP BY 1 HAVING count(*) >= 3",
    )
    assert sorted(zip(pdf.address, pdf.listed, pdf.held_out)) == sorted(
        tuple(row.values()) for row in recipients
    )
    positive_scores, negative_scores = (
        pdf.score[pdf.held_out & (pdf.listed == label)] for label in (True, False)
    )
    auc = (
        np.sign(positive_scores.to_numpy()[:, None] - negative_scores.to_numpy()).mean()
        + 1
    ) / 2
    model_path, metrics = load_fit_artifacts(tmp_path)
    assert pdf.score.between(0, 1).all() and auc > 0.9
    assert metrics["held_out_area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(model_path).stages


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rng = random.Random(12)
    values = [rng.choice([0, -1, 10 ** rng.randrange(20)]) for _ in range(300)]
    lines = [
        transaction(to_address=f"0x{n % 48:02x}", value=v) for n, v in enumerate(values)
    ]

    def score_addresses(dir_name, scam_addresses):
        ledger_dir = write_ledger(
            tmp_path / dir_name,
            transactions=lines,
            scams=list(map(scam, scam_addresses)),
        )
        return dict(
            to_sorted_tuples(
                scam_address_scoring(spark, ledger_dir).select("address", "score")
            )
        )

    train = ["0x0a", "0x1b", "0x2c"]
    scores_a = score_addresses("one", [*train, "0x00"])
    scores_b = score_addresses("other", [*train, "0x11", "0x22"])
    assert scores_a == pytest.approx(scores_b)
    assert set(score_addresses("none to learn from", ["0x00"]).values()) == {0.0}


def test_forecast_beats_previous_day_baseline(spark, large_sample_dir, tmp_path):
    pdf = (
        gas_price_forecast(spark, large_sample_dir, str(tmp_path))
        .orderBy("day")
        .toPandas()
    )
    days = query_typed_lines(
        large_sample_dir,
        "SELECT time::DATE AS day, list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS price"
        " FROM dated WHERE gas_price > 0 GROUP BY 1 ORDER BY 1",
    )
    expected = [
        (day["day"], day["price"], prev_day["price"])
        for prev_day, day in zip(days, days[1:])
    ]
    assert list(zip(pdf.day, pdf.actual, pdf.previous)) == expected[-(len(days) // 5) :]
    error, baseline_error = (
        mean_log_error(pdf[column], pdf.actual) for column in ("forecast", "previous")
    )
    model_path, metrics = load_fit_artifacts(tmp_path)
    assert error < 0.95 * baseline_error
    assert metrics["mean_log_error"] == pytest.approx(error)
    assert metrics["mean_log_error_of_previous_day"] == pytest.approx(baseline_error)
    assert PipelineModel.load(model_path).stages


def test_forecast_does_not_leak_same_day_or_future_prices(spark, tmp_path):
    def run_forecast(dir_name, prices):
        lines = [
            transaction(
                gas_price=price, block_timestamp=AUGUST_2017 + 2 * day * DAY_SECONDS
            )
            for day, price in enumerate(prices)
        ]
        result = gas_price_forecast(
            spark, write_ledger(tmp_path / dir_name, transactions=lines)
        )
        return [row.forecast for row in result.orderBy("day").collect()]

    prices = random.Random(13).choices(range(50, 90), k=40)
    before = run_forecast("before", prices)
    after = run_forecast("after", prices[:35] + [10**37] * 5)
    assert len(before) == 8 and before[:4] == after[:4] and before[4] != after[4]
    assert all(0 < forecast < float("inf") for forecast in after)
    assert run_forecast("constant", [7] * 5) == [7.0]


def test_gas_estimates_beat_median_baseline(spark, sample_dir, tmp_path):
    pdf = gas_estimator(spark, sample_dir, str(tmp_path)).orderBy("line_no").toPandas()
    calls = query_typed_lines(
        sample_dir,
        f"SELECT line_no, gas, hash FROM dated WHERE {CONTRACT_CALL_FILTER} ORDER BY 1",
    )
    held_out = [call for call in calls if call["hash"].endswith(tuple("0123"))]
    train_median = np.median([call["gas"] for call in calls if call not in held_out])
    assert list(zip(pdf.line_no, pdf.gas)) == [
        (c["line_no"], c["gas"]) for c in held_out
    ]
    error = mean_log_error(pdf.predicted_gas, pdf.gas)
    model_path, metrics = load_fit_artifacts(tmp_path)
    assert error < 0.5 * mean_log_error(train_median, pdf.gas)
    assert metrics["mean_log_error"] == pytest.approx(error)

    unseen_df = spark.createDataFrame(
        [("0xnew", "0x00000000", 2)], ["address", "method", "words"]
    )
    assert (
        21_000
        < GasModel(Location(spark, model_path)).predict(unseen_df).first().predicted_gas
        < 10**6
    )


def test_held_out_gas_does_not_affect_estimates(spark, tmp_path):
    def estimate_gas(dir_name, train_gas, held_out_gas):
        lines = [transaction(hash="0xf", gas=gas) for gas in train_gas]
        lines.append(transaction(hash="0x0", gas=held_out_gas))
        ledger_dir = write_ledger(
            tmp_path / dir_name, transactions=lines, contracts=[contract("0xto")] * 2
        )
        return [row.predicted_gas for row in gas_estimator(spark, ledger_dir).collect()]

    assert estimate_gas("low", [100, 400], 1) == pytest.approx([200])
    assert estimate_gas("high", [100, 400], 10**9) == pytest.approx([200])
    assert estimate_gas("untrained", [], 5) == [None]


def test_segments_form_compact_clusters(spark, sample_dir, tmp_path):
    pdf = (
        contract_usage_segments(spark, sample_dir, str(tmp_path))
        .orderBy("address")
        .toPandas()
    )
    usage = query_typed_lines(
        sample_dir,
        "SELECT count(*), avg(gas), avg((value = 0)::INT) FROM tx"
        f" WHERE value IS NOT NULL AND {CONTRACT_CALL_FILTER} GROUP BY to_address ORDER BY to_address",
    )
    assert np.allclose(
        pdf[["n", "mean_gas", "zero_share"]], [list(row.values()) for row in usage]
    )

    features = np.column_stack([np.log(pdf.n), np.log(pdf.mean_gas), pdf.zero_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.45 * (features**2).sum()
    )
    _, scaler, k_means = PipelineModel.load(load_fit_artifacts(tmp_path)[0]).stages
    assert (len(scaler.std), len(k_means.clusterCenters())) == (3, 5)


def test_contracts_with_identical_features_share_a_segment(spark, tmp_path):
    lines = [transaction(to_address=address) for address in "ab"]
    ledger_dir = write_ledger(
        tmp_path, transactions=lines, contracts=list(map(contract, "ab"))
    )
    assert [
        row.segment for row in contract_usage_segments(spark, ledger_dir).collect()
    ] == [0, 0]


def test_anomalies_are_relative_to_sender_baseline(spark, tmp_path):
    rng = random.Random(14)

    def make_tx(tx_hash, sender, value, gas=21_000):
        return transaction(
            hash=tx_hash, from_address=sender, value=value, gas=gas, gas_price=20
        )

    lines = [make_tx(f"s{n}", "small", rng.randint(90, 110)) for n in range(30)]
    lines += [
        make_tx(f"w{n}", "whale", rng.randint(90, 110) * 10**6) for n in range(30)
    ]
    lines += [make_tx("whale-sized", "small", 10**8)] * 20
    lines += [
        make_tx("heavy", "whale", 10**8, gas=42_000),
        make_tx("first", "newcomer", 10**30),
        None,
    ]
    lines += [make_tx("modest", "another newcomer", 10**5)]
    result = unusual_transactions(spark, write_ledger(tmp_path, transactions=lines))
    assert to_sorted_tuples(result.select("place", "hash", "reason", "basis")) == [
        (1, "whale-sized", "high_value", "own"),
        (2, "heavy", "high_gas", "own"),
        (3, "first", "high_value", "pooled"),
    ]


def leave_one_out_deviations(transactions, feature):
    """Yield (line_no, deviation score), recomputing the sender or global baseline without that line."""
    log_values = [
        (row, math.log(row[feature])) for row in transactions if row[feature] > 0
    ]
    by_day = defaultdict(list)
    by_sender = defaultdict(dict)
    for row, x in log_values:
        by_day[row["day"]].append(x if feature == "gas_price" else 0)
    for row, x in log_values:
        by_sender[row["from_address"]][row["line_no"]] = x - np.mean(by_day[row["day"]])
    samples = [list(sender_values.values()) for sender_values in by_sender.values()]
    pooled_variance = sum(np.var(xs) * len(xs) for xs in samples) / sum(
        len(xs) - 1 for xs in samples
    )
    all_values = {
        line_no: x
        for sender_values in by_sender.values()
        for line_no, x in sender_values.items()
    }
    for sender_values in by_sender.values():
        baseline = (
            sender_values
            if len(sender_values) > anomalies.MIN_BASELINE_SAMPLES
            else all_values
        )
        for line_no, x in sender_values.items():
            others = [other for key, other in baseline.items() if key != line_no]
            n = len(others)
            prior_weight = anomalies.PRIOR_WEIGHT
            variance = (np.var(others) * n + prior_weight * pooled_variance) / (
                n - 1 + prior_weight
            )
            stddev = max(math.sqrt(variance), anomalies.MIN_STDDEV)
            yield line_no, abs(x - np.mean(others)) / (stddev * math.sqrt(1 + 1 / n))


def test_anomaly_scores_match_leave_one_out_reference(spark, tmp_path):
    ledger_dir = write_odd_ledger(tmp_path)
    transactions = query_typed_lines(
        ledger_dir,
        "SELECT line_no, from_address, time::DATE AS day, value, gas, gas_price FROM valued"
        " WHERE gas + gas_price IS NOT NULL AND hash <> '' AND from_address <> ''"
        " QUALIFY row_number() OVER (PARTITION BY hash ORDER BY (received_at, line_no) DESC) = 1",
    )
    expected = defaultdict(float)
    for feature in anomalies.FEATURES:
        for line_no, score in leave_one_out_deviations(transactions, feature):
            expected[line_no] = max(expected[line_no], score)

    ranked = (
        unusual_transactions(spark, ledger_dir, threshold=0).orderBy("place").collect()
    )
    assert {row.line_no: row.score for row in ranked} == pytest.approx(
        dict(expected), abs=1e-6
    )
    assert len(ranked) > 500 and ranked == sorted(
        ranked, key=lambda row: (-row.score, row.line_no)
    )
