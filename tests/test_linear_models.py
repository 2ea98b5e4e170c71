"""Tests for linear model jobs against brute-force references and baseline forecasts on held-out windows."""

import json

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from barcast.models.registry import ModelRegistry
from barcast.models.regressors import SmoothingRidge
from barcast.plans import modelling, requests, retraining, training
from barcast.plans import shared_sql as sql
from barcast.plans.requests_sql import IN_REQUESTED_RANGE, VALID_REQUESTS
from barcast.plans.retraining_sql import RETRAIN_DATASET_BUILD
from barcast.sinks.workspace import Workspace
from barcast.streaming.landing import stream_retrain_trigger
from tests.brute_force import (
    EMPTY_WINDOWS,
    load_examples,
    is_majority,
    mse,
    window_mean_mse,
    load_prepared_examples,
    price_mse,
    ridge,
    fit_smoothing_ridge,
    load_latest_models,
    load_train_spans,
)
from tests.support import index_by_key, to_records, run_sql, write_tables


def approx_or_none(expected):
    return None if expected is None else pytest.approx(expected, rel=1e-7, abs=1e-12)


def load_saved_models(spark, out_dir, stage):
    return index_by_key(
        Workspace(spark, out_dir)
        .ledger("model_registry")
        .read()
        .where(f"stage = '{stage}'"),
        "symbol",
    )


def assert_only_winners_are_staged(spark, data_dir, out_dir, results):
    for row in results.values():
        assert row["staged"] == (
            row["production_mse"] is None or row["production_mse"] > row["new_mse"]
        )
    assert load_saved_models(spark, out_dir, "staging").keys() == {
        symbol for symbol in results if results[symbol]["staged"]
    }
    production = index_by_key(
        ModelRegistry(Workspace(spark, out_dir), data_dir).latest("production"),
        "model_id",
    )
    assert production.keys() == {
        row["model_id"] for row in load_latest_models(data_dir, "production").values()
    }


def test_training_run(spark, data_dir, out_dir):
    results = index_by_key(training.training_run(spark, data_dir, out_dir), "symbol")
    windows = load_prepared_examples(data_dir, "symbol", "split_name")
    spans = load_train_spans(data_dir)
    models = load_saved_models(spark, out_dir, "trained")
    production = load_latest_models(data_dir, "production")

    assert results.keys() == {
        symbol
        for symbol, split in windows
        if split == "test" and (symbol, "train") in windows
    }
    for symbol, row in results.items():
        for split in ("train", "eval", "test"):
            assert row[f"{split}_windows"] == len(
                windows.get((symbol, split), EMPTY_WINDOWS)
            )
        test, mse_scale = windows[symbol, "test"], spans[symbol] ** 2
        assert row["new_mse"] == approx_or_none(mse(test, models[symbol]) * mse_scale)
        assert row["production_mse"] == approx_or_none(
            mse(test, production[symbol]) * mse_scale if symbol in production else None
        )
    test_windows = {symbol: windows[symbol, "test"] for symbol in results}
    assert is_majority(
        mse(test, models[symbol]) <= window_mean_mse(test)
        for symbol, test in test_windows.items()
    )
    assert_only_winners_are_staged(spark, data_dir, out_dir, results)


def test_training_does_not_leak_test_prices(spark, market, tmp_path):
    bars = sorted(
        (row for row in market["price_bars"] if row["symbol"] == "BETA"),
        key=lambda row: row["bar_time"],
    )
    models = []
    for name, tail in {
        "same": bars[-100:],
        "other": [{**row, "open_price": 9.0} for row in bars[-100:]],
    }.items():
        folder = write_tables(
            tmp_path / name, price_bars=bars[:-100] + tail, model_store=[]
        )
        training.training_run(spark, folder, f"{folder}/out")
        models.append(load_saved_models(spark, f"{folder}/out", "trained")["BETA"])
    for column in ("scaler_min", "scaler_max", "intercept", "weights"):
        assert models[0][column] == models[1][column]


def test_per_symbol_ridge(spark, data_dir, out_dir):
    results = index_by_key(
        modelling.per_symbol_ridge(spark, data_dir, out_dir), "symbol"
    )
    windows = load_prepared_examples(data_dir, "symbol", "split_name")
    spans = load_train_spans(data_dir)
    saved = load_saved_models(spark, out_dir, "trained")

    assert (
        results.keys()
        == saved.keys()
        == {symbol for symbol, split in windows if split == "train"}
    )
    for symbol, row in results.items():
        train = windows[symbol, "train"]
        test = windows.get((symbol, "test"), EMPTY_WINDOWS)
        model = ridge(train, 0.01)
        assert (row["train_windows"], row["test_windows"]) == (len(train), len(test))
        assert row["test_mse"] == approx_or_none(
            mse(test, model) * spans[symbol] ** 2 if len(test) else None
        )
        np.testing.assert_allclose(
            saved[symbol]["weights"], model["weights"], atol=1e-8
        )


def test_hyperparameter_search(spark, data_dir, out_dir):
    trials = index_by_key(
        modelling.hyperparameter_search(spark, data_dir, out_dir), "trial_no"
    )
    windows = load_prepared_examples(data_dir, "split_name")
    train = windows["train",]
    held_out = windows["eval",]

    assert sorted(trials) == list(range(30))
    assert len({row["params"] for row in trials.values()}) == 30
    assert {(row["train_windows"], row["eval_windows"]) for row in trials.values()} == {
        (len(train), len(held_out))
    }
    best = min(trials.values(), key=lambda row: (row["val_mse"], row["trial_no"]))
    assert [row for row in trials.values() if row["is_best"]] == [best]
    assert to_records(Workspace(spark, out_dir).table("best_parameters").read()) == [
        best
    ]
    assert best["val_mse"] == approx_or_none(
        mse(held_out, fit_smoothing_ridge(train, **json.loads(best["params"])))
    )
    assert best["val_mse"] <= max(
        np.mean((held_out[:, -1] - held_out[:, -2]) ** 2), window_mean_mse(held_out)
    )


def test_epoch_training(spark, data_dir, out_dir):
    loss_curve = index_by_key(
        modelling.epoch_training(spark, data_dir, out_dir, run_id=1), "epoch"
    )
    windows = load_prepared_examples(data_dir, "split_name")
    train = windows["train",]
    held_out = windows["eval",]

    model = {"intercept": 0.0, "weights": np.zeros(50)}
    best = None
    for epoch in range(1, 46):
        errors = model["intercept"] + train[:, :-1] @ model["weights"] - train[:, -1]
        model = {
            "intercept": model["intercept"] - 0.01 * 2 * errors.mean(),
            "weights": model["weights"]
            - 0.01 * 2 * errors @ train[:, :-1] / len(train),
        }
        assert loss_curve[epoch]["train_mse"] == approx_or_none(mse(train, model))
        assert loss_curve[epoch]["eval_mse"] == approx_or_none(mse(held_out, model))
        if best is None or mse(held_out, model) < mse(held_out, best):
            best = {**model, "epoch": epoch}
        if epoch - best["epoch"] == 3:
            break
    assert len(loss_curve) == epoch
    assert [epoch_no for epoch_no, row in loss_curve.items() if row["is_best"]] == [
        best["epoch"]
    ]
    workspace = Workspace(spark, out_dir)
    saved = workspace.run("epoch_training", 1).table("model").read().first()
    np.testing.assert_allclose(saved.weights, best["weights"])
    assert workspace.read_log().where("entry_key LIKE '%mse%'").count() == 2 * epoch


def assert_forecasts_beat_window_means(data_dir, forecasts_df):
    forecasts = index_by_key(forecasts_df, "bar_id")
    query = f"""
        SELECT bar_id, symbol, price, scaler_min + {sql.SCALER_RANGE} * list_avg(features) AS plain
        FROM {sql.PREPARED_WINDOWS} WHERE split_name = 'test' AND list_count(features) = 50 AND scaled NOTNULL"""
    windows = index_by_key(run_sql(data_dir, query), "bar_id")
    assert forecasts.keys() == windows.keys()
    error_reductions = dict.fromkeys((row["symbol"] for row in windows.values()), 0.0)
    for bar_id, row in windows.items():
        assert forecasts[bar_id]["actual"] == row["price"]
        error_reductions[row["symbol"]] += (row["plain"] - row["price"]) ** 2 - (
            forecasts[bar_id]["forecast"] - row["price"]
        ) ** 2
    assert is_majority(reduction >= 0 for reduction in error_reductions.values())


def test_pooled_forecaster(spark, data_dir):
    assert_forecasts_beat_window_means(
        data_dir, modelling.pooled_forecaster(spark, data_dir)
    )


def test_pooled_forecaster_with_mllib_regression(spark, awkward_dir):
    assert_forecasts_beat_window_means(
        awkward_dir, modelling.pooled_forecaster(spark, awkward_dir, kind="linear")
    )


def test_pooled_forecaster_accepts_custom_estimator_and_logs_params(
    spark, awkward_dir, out_dir
):
    tree = DecisionTreeRegressor(maxDepth=2)
    forecasts = to_records(
        modelling.pooled_forecaster(spark, awkward_dir, out_dir, kind=tree)
    )
    assert (
        1 <= len({row["forecast"] for row in forecasts if row["symbol"] == "BUSY"}) <= 4
    )
    logged = dict(
        Workspace(spark, out_dir)
        .read_log()
        .select("entry_key", "entry_value")
        .collect()
    )
    assert (logged["model"], logged["maxDepth"]) == ("DecisionTreeRegressor", "2")


def test_pooled_forecaster_uses_best_params_from_search(spark, awkward_dir, out_dir):
    best = (
        modelling.hyperparameter_search(spark, awkward_dir, out_dir)
        .where("is_best")
        .first()
    )
    modelling.pooled_forecaster(spark, awkward_dir, out_dir)
    logged = dict(
        Workspace(spark, out_dir)
        .read_log()
        .select("entry_key", "entry_value")
        .collect()
    )
    assert {name: float(logged[name]) for name in ("penalty", "decay")} == json.loads(
        best.params
    )


def test_pooled_forecaster_rejects_unknown_kind(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown kind"):
        modelling.pooled_forecaster(spark, awkward_dir, kind="tea leaves")


def test_rolling_retrain_backtest(spark, data_dir):
    results = index_by_key(
        modelling.rolling_retrain_backtest(spark, data_dir), "symbol", "test_year"
    )
    windows = load_examples(
        data_dir,
        sql.windows(sql.SPLIT_BARS, "open_price"),
        "open_price",
        "symbol",
        "year(bar_time)",
    )
    prior_windows = {
        key: [
            rows
            for other_key, rows in windows.items()
            if other_key[0] == key[0] and other_key < key
        ]
        for key in windows
    }

    assert results.keys() == {key for key in windows if prior_windows[key]}
    for key, row in results.items():
        train = np.vstack(prior_windows[key])
        test = windows[key]
        assert (row["train_windows"], row["test_windows"]) == (len(train), len(test))
        assert row["model_mse"] == approx_or_none(
            mse(test, fit_smoothing_ridge(train, **vars(SmoothingRidge())))
        )
        assert row["baseline_mse"] == approx_or_none(window_mean_mse(test))
    assert is_majority(
        row["model_mse"] <= row["baseline_mse"] for row in results.values()
    )


def test_requested_training_runs(spark, data_dir, out_dir):
    results = index_by_key(
        requests.requested_training_runs(spark, data_dir, out_dir), "run_id"
    )
    saved = index_by_key(
        Workspace(spark, out_dir).ledger("served_requests").read(), "run_id"
    )
    request_bars_sql = f"""(
        SELECT bar_id, run_id AS symbol, bar_time, open_price AS price
        FROM {VALID_REQUESTS} AS asked JOIN {sql.BARS} AS bars ON {IN_REQUESTED_RANGE})"""
    request_windows_sql = sql.windows(
        sql.prepared_splits(sql.split(request_bars_sql)), "scaled", "symbol, split_name"
    )
    windows = load_examples(
        data_dir, request_windows_sql, "scaled", "symbol", "split_name"
    )
    valid_requests = index_by_key(run_sql(data_dir, f"FROM {VALID_REQUESTS}"), "run_id")

    assert (
        results.keys()
        == index_by_key(run_sql(data_dir, "FROM train_requests"), "run_id").keys()
    )
    meets_baseline = []
    for run_id, row in results.items():
        train, test = (
            windows.get((run_id, split), EMPTY_WINDOWS) for split in ("train", "test")
        )
        expected = (
            ("too_short", len(train), len(test), None)
            if run_id in valid_requests
            else ("invalid", None, None, None)
        )
        if len(train) and len(test):
            span = saved[run_id]["scaler_max"] - saved[run_id]["scaler_min"] or 1
            expected = (
                "trained",
                len(train),
                len(test),
                approx_or_none(mse(test, saved[run_id]) * span**2),
            )
            meets_baseline.append(mse(test, saved[run_id]) <= window_mean_mse(test))
        assert tuple(row.values()) == (run_id, *expected)
    assert is_majority(meets_baseline)


def test_retrain_run(spark, data_dir, out_dir):
    results = index_by_key(retraining.retrain_run(spark, data_dir, out_dir), "symbol")
    windows = load_examples(data_dir, f"({RETRAIN_DATASET_BUILD})", "label", "symbol")
    base_models = load_latest_models(data_dir, "trained")
    saved = load_saved_models(spark, out_dir, "retrained")

    assert (
        results.keys()
        == saved.keys()
        == {symbol for symbol in base_models if (symbol,) in windows}
    )
    for symbol, row in results.items():
        assert (row["base_model_id"], row["window_count"]) == (
            base_models[symbol]["model_id"],
            len(windows[symbol,]),
        )
        assert row["mse_before"] == approx_or_none(
            mse(windows[symbol,], base_models[symbol])
        )
        assert row["mse_after"] == approx_or_none(mse(windows[symbol,], row))
        assert row["mse_after"] <= row["mse_before"]
        assert row["weights"] == saved[symbol]["weights"]
    assert is_majority(row["mse_after"] < row["mse_before"] for row in results.values())


def test_retraining_can_reuse_stored_scalers(spark, awkward_dir, out_dir):
    results = index_by_key(
        retraining.retrain_run(spark, awkward_dir, out_dir, keep_scalers=True), "symbol"
    )
    unscaled_sql = f"""(
        SELECT symbol, pos, [scaler_min + {sql.SCALER_RANGE} * cell FOR cell IN features] AS features,
            scaler_min + {sql.SCALER_RANGE} * label AS price
        FROM ({RETRAIN_DATASET_BUILD}))"""
    prices = load_examples(awkward_dir, unscaled_sql, "price", "symbol")
    base_models = load_latest_models(awkward_dir, "trained")
    assert len(results) > 5
    for symbol, saved in load_saved_models(spark, out_dir, "retrained").items():
        assert (saved["scaler_min"], saved["scaler_max"]) == (
            base_models[symbol]["scaler_min"],
            base_models[symbol]["scaler_max"],
        )
        mse_scale = (saved["scaler_max"] - saved["scaler_min"] or 1) ** 2
        assert results[symbol]["mse_before"] * mse_scale == approx_or_none(
            price_mse(prices[symbol,], base_models[symbol])
        )
        assert results[symbol]["mse_after"] * mse_scale == approx_or_none(
            price_mse(prices[symbol,], saved)
        )


def test_history_refit_and_compare(spark, data_dir, out_dir):
    results = index_by_key(
        retraining.history_refit_and_compare(spark, data_dir, out_dir), "symbol"
    )
    merged_sql = f"(FROM {sql.MERGED_BARS} WHERE symbol IN (SELECT symbol FROM {sql.VALID_LINES}))"
    splits_sql = f"""(
        SELECT symbol, open_price, split_name = 'test' AS is_test,
            row_number() OVER (PARTITION BY symbol, split_name = 'test' ORDER BY bar_time) - 1 AS pos
        FROM {sql.split(merged_sql, order="bar_time")})"""
    windows = load_examples(
        data_dir,
        sql.windows(splits_sql, "open_price", "symbol, is_test"),
        "open_price",
        "symbol",
        "is_test",
    )
    models = load_saved_models(spark, out_dir, "trained")
    production = load_latest_models(data_dir, "production")

    assert results.keys() == {
        symbol for symbol, is_test in windows if is_test and (symbol, False) in windows
    }
    for symbol, row in results.items():
        test = windows[symbol, True]
        assert row["test_windows"] == len(test)
        assert row["new_mse"] == approx_or_none(price_mse(test, models[symbol]))
        assert row["production_mse"] == approx_or_none(
            price_mse(test, production[symbol]) if symbol in production else None
        )
    assert is_majority(
        row["new_mse"] <= window_mean_mse(windows[symbol, True])
        for symbol, row in results.items()
    )
    assert_only_winners_are_staged(spark, data_dir, out_dir, results)


def test_stream_retrain_trigger(spark, data_dir, out_dir):
    results = index_by_key(stream_retrain_trigger(spark, data_dir, out_dir), "symbol")
    windows = load_examples(data_dir, f"({RETRAIN_DATASET_BUILD})", "label", "symbol")
    splits = {
        symbol: np.split(rows, [int(len(rows) * 0.8)])
        for (symbol,), rows in windows.items()
        if len(rows) > 1
    }
    production = load_latest_models(data_dir, "production")

    assert results.keys() == splits.keys()
    for symbol, (train, held_out) in splits.items():
        row = results[symbol]
        assert (row["fit_windows"], row["check_windows"]) == (len(train), len(held_out))
        assert row["new_mse"] == approx_or_none(
            mse(held_out, fit_smoothing_ridge(train, **vars(SmoothingRidge())))
        )
        assert row["production_mse"] == approx_or_none(
            mse(held_out, production[symbol]) if symbol in production else None
        )
    assert is_majority(
        results[symbol]["new_mse"] <= window_mean_mse(held_out)
        for symbol, (_, held_out) in splits.items()
    )
    assert_only_winners_are_staged(spark, data_dir, out_dir, results)
