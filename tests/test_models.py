"""Tests that models beat their baselines on holdout data, with no leakage into training."""

from collections import Counter
from datetime import timedelta
from math import log
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, get_json_object, when

from spyhop.functions.periods import utc_day
from spyhop.models import (
    anomalies,
    appraisal,
    forecast,
    recommendations,
    segments,
    spam,
    wash_risk,
)
from spyhop.models.quality import metrics_table
from spyhop.models.quality import MAX_ITERATIONS, convergence_table, report_convergence
from spyhop.schemas import CONTRACT
from spyhop.sources.inputs import read_input
from tests.brute_force import group_by, month, parties, wash_groups
from tests.builders import create_input_df, read_rows, trade
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def trades(spark, larger_sample_dir):
    return read_input(spark, larger_sample_dir, "trades")


@pytest.fixture(scope="module")
def rows(larger_sample_dir) -> list[dict]:
    """Return the sample trades as dicts, adding ``age`` in days before the latest trade date."""
    raw_rows = read_rows(larger_sample_dir, "trades")
    last_day = max(row["block_time"] for row in raw_rows).date()
    return [
        row | {"age": (last_day - row["block_time"].date()).days} for row in raw_rows
    ]


def in_last_days(rows: list[dict], days: int):
    return utc_day() > max(row["block_time"] for row in rows).date() - timedelta(
        days=days
    )


def quality(spark, model_dir) -> dict:
    return dict(metrics_table(spark, str(model_dir)).read().collect())


def roc_area(scores_and_labels: list[tuple]) -> float:
    positives, negatives = (
        np.array([s for s, label in scores_and_labels if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_wash_risk_model_meets_auc_threshold_without_leakage(
    spark, trades, rows, tmp_path
):
    previous_month, last_month = sorted(set(map(month, rows)))[-2:]
    scored = collect_sorted_rows(wash_risk.wash_risk_model(trades, str(tmp_path / "a")))
    active = {
        w for row in rows if month(row) == previous_month for w in parties(row)
    } - {None}
    flagged = {
        w
        for row, *_ in wash_groups(rows)
        if month(row) == last_month
        for w in parties(row)
    }
    assert [(w, outcome) for w, _, outcome in scored] == [
        (w, w in flagged) for w in sorted(active)
    ]
    auc = roc_area([row[1:] for row in scored])
    assert auc > 0.8
    assert quality(spark, tmp_path / "a")["roc_area"] == pytest.approx(auc, abs=0.01)

    perturbed_df = trades.unionByName(trades.filter(utc_day() >= last_month))
    rescored = collect_sorted_rows(
        wash_risk.wash_risk_model(perturbed_df, str(tmp_path / "b"))
    )
    assert [row[1] for row in rescored] == pytest.approx(
        [row[1] for row in scored], abs=1e-6
    )


def test_wash_risk_defaults_to_even_odds_without_training_months(spark, tmp_path):
    trade_rows = [trade("2024-01-05", "a", None), trade("2024-02-05", "a", "b")]
    scored_df = wash_risk.wash_risk_model(
        create_input_df(spark, "trades", trade_rows), str(tmp_path)
    )
    assert collect_sorted_rows(scored_df) == [("a", 0.5, False)]


def test_spam_model_meets_auc_threshold_without_leakage(
    spark, larger_sample_dir, tmp_path
):
    history_df = read_input(spark, larger_sample_dir, "holding_history")
    scored = collect_sorted_rows(
        spam.spam_collection_model(history_df, str(tmp_path / "a"))
    )
    for address, label, split, _ in scored:
        split_if_labelled = "test" if address[-1] in "0123" else "train"
        assert split == ("unlabelled" if label is None else split_if_labelled)
    auc = roc_area(
        [(score, label) for _, label, split, score in scored if split == "test"]
    )
    assert auc > 0.85
    assert quality(spark, tmp_path / "a")["roc_area"] == pytest.approx(auc, abs=0.01)

    is_holdout = get_json_object("contract", "$.address").rlike("[0-3]$")
    perturbed_df = history_df.withColumn("is_spam", col("is_spam") != is_holdout)
    rescored = collect_sorted_rows(
        spam.spam_collection_model(perturbed_df, str(tmp_path / "b"))
    )
    assert [row[3] for row in rescored] == pytest.approx(
        [row[3] for row in scored], abs=1e-6
    )


def test_sale_price_model_beats_baseline_without_leakage(spark, trades, rows, tmp_path):
    priced_rows = [
        row for row in rows if row[CONTRACT] is not None and row["amount_usd"]
    ]
    sales = [row for row in priced_rows if row["number_of_items"] == 1]
    train_rows = [row for row in sales if row["age"] >= 14]
    by_contract = group_by(train_rows, lambda row: row[CONTRACT])
    median_prices = {
        contract: median(
            row["amount_usd"] for row in by_contract.get(contract, train_rows)
        )
        for contract in {row[CONTRACT] for row in sales}
    }
    predictions_df = appraisal.sale_price_model(trades, str(tmp_path / "a"))
    prices = collect_sorted_rows(
        predictions_df, CONTRACT, "amount_usd", "predicted_usd"
    )
    assert len(prices) == len(sales) - len(train_rows)
    errors = {
        "log_error": fmean(
            abs(log(predicted / actual)) for _, actual, predicted in prices
        ),
        "baseline_log_error": fmean(
            abs(log(median_prices[c] / actual)) for c, actual, _ in prices
        ),
    }
    assert errors["log_error"] < 0.9 * errors["baseline_log_error"]
    assert quality(spark, tmp_path / "a") == pytest.approx(errors, rel=1e-3)

    inflated_amount = col("amount_usd") * when(in_last_days(rows, 14), 50).otherwise(1)
    rescored_df = appraisal.sale_price_model(
        trades.withColumn("amount_usd", inflated_amount), str(tmp_path / "b")
    )
    assert np.allclose(
        collect_sorted_rows(rescored_df, "predicted_usd"),
        collect_sorted_rows(predictions_df, "predicted_usd"),
    )


def test_activity_forecast_beats_baseline_without_leakage(
    spark, trades, rows, tmp_path
):
    counts = Counter((row[CONTRACT], row["block_time"].date()) for row in rows)
    active_days = Counter(
        c for c, _ in {(r[CONTRACT], r["age"]) for r in rows if r["age"] >= 7}
    )
    active_contracts = {
        contract for contract, days in active_days.items() if days >= 14
    } - {None}
    result = collect_sorted_rows(
        forecast.collection_activity_forecast(trades, str(tmp_path / "a"))
    )
    assert Counter(row[0] for row in result) == dict.fromkeys(active_contracts, 7)
    assert all(
        actual == counts[c, day] and predicted >= 0
        for c, day, actual, predicted in result
    )
    errors = {
        "error": sum(abs(predicted - actual) for _, _, actual, predicted in result),
        "baseline_error": sum(
            abs(counts[c, d - timedelta(days=7)] - n) for c, d, n, _ in result
        ),
    }
    assert errors["error"] < 0.85 * errors["baseline_error"]
    assert quality(spark, tmp_path / "a") == errors

    perturbed_df = trades.unionByName(trades.filter(in_last_days(rows, 7)))
    rescored = collect_sorted_rows(
        forecast.collection_activity_forecast(perturbed_df, str(tmp_path / "b"))
    )
    assert [row[3] for row in rescored] == [row[3] for row in result]


def check_recommendations(result: list[tuple], rows: list[dict]) -> dict[str, int]:
    """Assert that each eligible buyer gets a full list of new collections, and return hit counts."""
    last_day = max(row["block_time"] for row in rows).date()
    purchases = {
        (row["buyer"], row[CONTRACT], (last_day - row["block_time"].date()).days < 14)
        for row in rows
        if None not in (row["buyer"], row[CONTRACT])
    }
    train_by_buyer = group_by(
        [(b, c) for b, c, is_holdout in purchases if not is_holdout],
        lambda pair: pair[0],
    )
    buyer_counts = Counter(
        contract for pairs in train_by_buyer.values() for _, contract in pairs
    )
    by_popularity = sorted(
        buyer_counts, key=lambda contract: (-buyer_counts[contract], contract)
    )
    recs_by_buyer = group_by(result, lambda row: row[0])
    baseline_hits = 0
    eligible_buyers = {
        buyer for buyer, pairs in train_by_buyer.items() if len(pairs) >= 3
    }
    assert recs_by_buyer.keys() <= eligible_buyers
    for buyer in eligible_buyers:
        recs = recs_by_buyer.get(buyer, [])
        candidates = [
            contract
            for contract in by_popularity
            if (buyer, contract, False) not in purchases
        ]
        assert [rank for _, rank, _, _ in recs] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len({contract for _, _, contract, _ in recs} & set(candidates)) == len(
            recs
        )
        assert all(
            hit == ((buyer, contract, True) in purchases)
            for _, _, contract, hit in recs
        )
        baseline_hits += sum(
            (buyer, contract, True) in purchases for contract in candidates[:10]
        )
    return {"hits": sum(row[3] for row in result), "baseline_hits": baseline_hits}


def test_recommendations_beat_baseline_without_leakage(spark, trades, rows, tmp_path):
    result = collect_sorted_rows(
        recommendations.collection_recommendations(trades, str(tmp_path / "a"))
    )
    hits = check_recommendations(result, rows)
    assert hits["hits"] > 1.5 * hits["baseline_hits"]
    assert quality(spark, tmp_path / "a") == hits

    perturbed_contract = when(in_last_days(rows, 14), "craze").otherwise(col(CONTRACT))
    perturbed_df = trades.withColumn(CONTRACT, perturbed_contract)
    rescored_df = recommendations.collection_recommendations(
        perturbed_df, str(tmp_path / "b")
    )
    assert [row[:3] for row in collect_sorted_rows(rescored_df)] == [
        row[:3] for row in result
    ]


def test_less_frequently_bought_collections_influence_recommendations(spark, tmp_path):
    def make_purchases(buyer: str, contracts: str) -> list[dict]:
        return [
            trade("2024-01-01", "s", buyer, contract=contract) for contract in contracts
        ]

    rows = [row for n in range(6) for row in make_purchases(f"art{n}", "abcdefgh")]
    rows += [row for n in range(6) for row in make_purchases(f"game{n}", "mnopqrst")]
    rows += make_purchases("one", "xxyyzz" + "abcdefg") + make_purchases(
        "other", "xxyyzz" + "mnopqrs"
    )
    rows += [
        row
        for n in range(6)
        for cohort in ("art", "game")
        for row in make_purchases(f"{cohort}{n}", "xyz")
    ]
    rows.append(trade("2024-02-01", "s", "later"))
    result_df = recommendations.collection_recommendations(
        create_input_df(spark, "trades", rows), str(tmp_path)
    )
    top_ranked_df = result_df.filter("place = 1 AND address IN ('one', 'other')")
    assert collect_sorted_rows(top_ranked_df, "address", CONTRACT) == [
        ("one", "h"),
        ("other", "t"),
    ]


def test_training_reports_convergence(spark, trades, tmp_path, caplog):
    segments.wallet_segments(trades, str(tmp_path / "model"))
    assert convergence_table(spark, str(tmp_path / "model")).read().first()["converged"]
    report_convergence(spark, str(tmp_path), MAX_ITERATIONS)
    assert collect_sorted_rows(convergence_table(spark, str(tmp_path)).read()) == [
        (MAX_ITERATIONS, False)
    ]
    assert "had not converged" in caplog.text


def test_segments_form_compact_clusters_and_assign_new_wallets(
    spark, trades, rows, tmp_path
):
    model_dir = str(tmp_path / "model")
    result = collect_sorted_rows(segments.wallet_segments(trades, model_dir))
    assert {row[0]: row[1] for row in result if row[1]} == Counter(
        row["buyer"] for row in rows if row["buyer"] is not None
    )
    features, labels = np.log1p([row[1:6] for row in result]), np.array(
        [row[6] for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((features - centroids[labels]) ** 2).sum() < 0.2 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.95

    new_wallet_df = spark.createDataFrame(
        [("new", *result[0][1:6])], ["address", *segments.FEATURE_COLUMNS]
    )
    assert (
        segments.assign_segments(new_wallet_df, model_dir).first()["segment"]
        == result[0][6]
    )


@pytest.mark.parametrize("wallets", [0, 1])
def test_segments_handle_fewer_wallets_than_clusters(spark, tmp_path, wallets):
    trades_df = create_input_df(
        spark, "trades", [trade("2024-01-01", None, "a")] * wallets
    )
    result_df = segments.wallet_segments(trades_df, str(tmp_path / "model"))
    assert collect_sorted_rows(result_df, "address", "segment") == [("a", 0)] * wallets


def test_injected_price_manipulators_rank_among_top_anomalies(spark, trades, rows):
    contract = Counter(row[CONTRACT] for row in rows).most_common(1)[0][0]
    timestamps = [f"2024-02-02 10:{minute:02}" for minute in range(40)]
    anomalous_trades = [
        trade(ts, "pump", "dump", 9e5, token=ts, contract=contract) for ts in timestamps
    ]
    combined_df = trades.unionByName(create_input_df(spark, "trades", anomalous_trades))
    scores_df = anomalies.wallet_anomaly_scores(
        combined_df, create_input_df(spark, "blacklist", [])
    )
    top_anomalies_df = scores_df.orderBy(desc("anomaly_score")).limit(5)
    main_signals = dict(collect_sorted_rows(top_anomalies_df, "address", "main_signal"))
    assert main_signals["pump"] == main_signals["dump"] == "pricing"
