"""Tests for model accuracy on holdout data and for target leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from swapmill.functions.ids import last_byte
from swapmill.models.flow import FLOW_SOURCES, classify_senders
from swapmill.models.forecast import forecast_swaps
from swapmill.models.gas import BASE_GAS, predict_gas
from swapmill.models.segments import SEGMENT_PROFILES, segment_signers
from swapmill.queries import estimates
from swapmill.sources.tables import Dataset
from tests.rows import (
    address_of,
    utc_ts,
    hash_of,
    make_label,
    collect_dicts,
    swap,
    collect_tuples,
    write_dataset,
)

FORECAST_START = utc_ts("24 00:00")


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def any_scale(spark, request, data_root):
    return Dataset(spark, data_root / request.param)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_gas_model_halves_baseline_mae(spark, request, folder):
    dataset = Dataset(spark, request.getfixturevalue(folder))
    predictions_df, metrics = predict_gas(
        dataset.raw_swaps, dataset.gas, dataset.pools, dataset.labels
    )
    predictions_pdf = predictions_df.toArrow().to_pandas()
    test, train = (
        predictions_pdf[predictions_pdf.subset == name] for name in ("test", "train")
    )
    mae = (test.gas_used - test.predicted_gas).abs().mean()
    baseline_mae = (test.gas_used - train.gas_used.median()).abs().mean()
    assert all(tx_hash[-1] % 5 == 0 for tx_hash in test.tx_hash)
    assert mae <= baseline_mae / 2
    assert metrics["test_error"] == pytest.approx(mae)
    assert metrics["baseline_error"] == pytest.approx(baseline_mae, rel=0.01)


def test_holdout_gas_does_not_leak_into_predictions(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    factor = F.when(last_byte("tx_hash") % 5 == 0, 9).otherwise(1)
    before, after = (
        collect_tuples(
            predict_gas(
                dataset.raw_swaps, gas_df, dataset.pools, dataset.labels
            ).rows.drop("gas_used")
        )
        for gas_df in (
            dataset.gas,
            dataset.gas.withColumn("gas_used", F.col("gas_used") * factor),
        )
    )
    assert before == after


def test_flow_model_reaches_90_percent_accuracy_without_label_leakage(spark, large_dir):
    dataset = Dataset(spark, large_dir)
    predictions_df, metrics = classify_senders(dataset.raw_swaps, dataset.labels)
    test_results = collect_tuples(
        predictions_df.where("subset = 'test'"),
        "known_flow",
        "known_flow = predicted_flow",
    )
    assert (
        len(test_results) >= 100
        and np.mean([is_correct for _, is_correct in test_results]) >= 0.9
    )
    for flow in FLOW_SOURCES:
        accuracy = np.mean(
            [
                is_correct
                for known_flow, is_correct in test_results
                if known_flow == flow
            ]
        )
        assert accuracy >= 0.5 and metrics[f"{flow} accuracy"] == pytest.approx(
            accuracy
        )

    perturbed_label = F.when(last_byte("address") % 5 == 0, "Aggregator").otherwise(
        F.col("flow_source")
    )
    perturbed_df, _ = classify_senders(
        dataset.raw_swaps, dataset.labels.withColumn("flow_source", perturbed_label)
    )
    prediction_cols = ["sender", "predicted_flow", "confidence"]
    assert collect_tuples(perturbed_df, *prediction_cols) == collect_tuples(
        predictions_df, *prediction_cols
    )


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_example(spark, tmp_path, examples):
    train_id = b"\x01"
    data_dir = write_dataset(
        tmp_path,
        raw_swaps=[swap("a", tx_hash=train_id, sender=train_id), swap("b")],
        tx_gas=[{"tx_hash": train_id, "gas_used": 90_000}] * examples,
        address_labels=[make_label("a", "EOA", False, address=train_id)] * examples,
    )
    expected_gas = 90_000 if examples else BASE_GAS
    assert (
        collect_tuples(estimates.predict_missing_gas(spark, data_dir), "predicted_gas")
        == [(expected_gas,)] * 2
    )
    for row in collect_dicts(estimates.classify_flow_source(spark, data_dir)):
        assert row["predicted_flow"] in FLOW_SOURCES and 0 <= row["confidence"] <= 1
    assert collect_tuples(estimates.signer_segments(spark, data_dir), "segment") == [
        (0,)
    ]


def test_segments_have_low_inertia_and_profiles_are_stored(store, any_scale):
    segments_pdf = segment_signers(store, any_scale.raw_swaps).toArrow().to_pandas()
    features = np.log(segments_pdf[["swaps", "pool_count", "senders", "active_days"]])
    centroids = features.groupby(segments_pdf.segment).mean()
    sq_distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids.to_numpy()]
    )
    assigned_sq_distances = (
        (features - centroids.loc[segments_pdf.segment].to_numpy()) ** 2
    ).sum(axis=1)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0) + 1e-12) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    sizes = segments_pdf.segment.value_counts()
    expected_profiles = [
        (segment, sizes[segment], *centroid)
        for segment, *centroid in centroids.itertuples()
    ]
    np.testing.assert_allclose(
        collect_tuples(store.table(SEGMENT_PROFILES).read()), expected_profiles
    )


def test_segments_do_not_depend_on_row_order(spark, store, sample_dir):
    swaps_df = Dataset(spark, sample_dir).raw_swaps
    shuffled_df = swaps_df.repartition(5, "amount0")
    assert collect_tuples(segment_signers(store, swaps_df)) == collect_tuples(
        segment_signers(store, shuffled_df)
    )


def test_forecast_beats_mean_baseline_with_enough_history(any_scale):
    forecast_df, metrics = forecast_swaps(
        any_scale.raw_swaps, any_scale.pools, FORECAST_START
    )
    hourly_rows = collect_dicts(forecast_df)
    target_pools = [
        address
        for (address,) in collect_tuples(
            any_scale.pools.where("is_target"), "pool_address"
        )
    ]
    history_df = any_scale.raw_swaps.where(F.col("block_time") < FORECAST_START)
    history_counts = dict(collect_tuples(history_df.groupBy("pool_address").count()))
    hourly_means = {
        address: history_counts.get(address, 0) / 720 for address in target_pools
    }
    mse = np.mean(
        [(row["actual_swaps"] - row["forecast_swaps"]) ** 2 for row in hourly_rows]
    )
    baseline_mse = np.mean(
        [
            (row["actual_swaps"] - hourly_means[row["pool_address"]]) ** 2
            for row in hourly_rows
        ]
    )
    assert len(hourly_rows) == 168 * len(target_pools)
    assert mse < baseline_mse * (
        1 if 720 * sum(hourly_means.values()) >= 10_000 else 1.15
    )
    assert metrics == pytest.approx(
        {"forecast_error": mse, "baseline_error": baseline_mse}
    )


def test_future_swaps_do_not_leak_into_forecast(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    with_future, without_future = (
        collect_tuples(
            forecast_swaps(swaps_df, dataset.pools, FORECAST_START).rows.drop(
                "actual_swaps"
            )
        )
        for swaps_df in (
            dataset.raw_swaps,
            dataset.raw_swaps.where(F.col("block_time") < FORECAST_START),
        )
    )
    assert with_future == without_future


def test_only_injected_anomalies_are_flagged_for_review(spark, tmp_path):
    rng = random.Random(6)

    def make_random_swap(tx, log_index=0, scale=1.0, rate=2.0):
        amount_in = int(scale * rng.lognormvariate(12, 0.5))
        return swap(
            tx,
            log_index,
            amount0=amount_in,
            amount1=-int(amount_in * rate * rng.gauss(1, 0.005)),
        )

    swaps = [make_random_swap(n) for n in range(200)] + [
        make_random_swap("route", n) for n in range(30)
    ]
    swaps += [
        make_random_swap("size", scale=1e4),
        make_random_swap("rate", rate=3),
        make_random_swap("one_sided", rate=0),
    ]
    swaps += [make_random_swap("gas"), make_random_swap("gas_price")]
    gas_by_tx = {n: (int(rng.gauss(1e5, 5e3)), 1000) for n in range(150)}
    gas_by_tx |= {"gas": (900_000, 1000), "gas_price": (100_000, 10**6)}
    token = address_of("T0")
    data_dir = write_dataset(
        tmp_path,
        raw_swaps=swaps,
        tx_gas=[
            {"tx_hash": hash_of(tx), "gas_used": used, "gas_price": price}
            for tx, (used, price) in gas_by_tx.items()
        ],
        tokens=[{"address": token, "decimals": 3}],
        token_prices=[
            {
                "price_date": utc_ts("10 00").date(),
                "token_address": token,
                "price_usd": 1,
            }
        ],
    )
    scores = collect_dicts(estimates.swap_anomaly_scores(spark, data_dir))
    expected_reasons = ("size", "rate", "route", "gas", "gas_price", "one_sided")
    assert len(scores) == 206 and all(math.isfinite(row["score"]) for row in scores)
    assert {
        row["tx_hash"]: row["main_reason"] for row in scores if row["needs_review"]
    } == {hash_of(reason).hex(): reason for reason in expected_reasons}
