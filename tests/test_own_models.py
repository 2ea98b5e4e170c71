"""Tests for custom steps and models in the training job, and for promoting retrained models to production."""

import json
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from barcast.models.registry import ModelRegistry
from barcast.models.searches import SeriesSearch
from barcast.plans import (
    custom,
    modelling,
    promotion,
    retraining,
    serving,
    steps,
    training,
)
from barcast.plans.retraining_sql import RETRAIN_DATASET_BUILD, SCALED_LANDED
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table
from tests.brute_force import (
    load_examples,
    is_majority,
    mse,
    load_prepared_examples,
    ridge,
    load_latest_models,
    load_train_spans,
)
from tests.market import daily_bars, numbered
from tests.support import (
    assert_same_rows,
    index_by_key,
    dying_in,
    to_records,
    run_sql,
    write_tables,
)

PENALTIES = [{"regParam": 10.0}, {"regParam": 0.0}]


@pytest.fixture(scope="module")
def cycles_dir(spark, tmp_path_factory):
    """Write two noisy sine series, long enough to have windows in every split, and an empty model store."""
    rng = np.random.default_rng(0)
    days = np.arange(700)
    periods = {"A": 3, "B": 40}
    prices = {
        symbol: 50 + 9 * np.sin(days / period) + rng.normal(size=700)
        for symbol, period in periods.items()
    }
    bars = numbered(
        [bar for symbol in prices for bar in daily_bars(symbol, prices[symbol])],
        "bar_id",
    )
    return write_tables(
        tmp_path_factory.mktemp("cycles"), price_bars=bars, model_store=[]
    )


class MedianChange:
    """Model that forecasts a lagged value plus the median change over that lag, computed with a pandas UDF."""

    def fit(self, features, label, setting):
        @F.pandas_udf("double")
        def median(changes: pd.Series) -> float:
            return changes.median()

        return median(label - features[50 - setting["lag"]])

    def output(self, features, state, setting):
        return features[50 - setting["lag"]] + state


def test_training_with_custom_step_and_series_model_tunes_evaluates_and_stages(
    spark, cycles_dir, out_dir
):
    def filter_symbol_b(bars):
        return bars.where("symbol = 'B'")

    options = {
        "step": filter_symbol_b,
        "model": MedianChange(),
        "settings": [{"lag": 50}, {"lag": 1}],
    }
    (result,) = to_records(
        training.training_run(spark, cycles_dir, out_dir, run_id=1, **options)
    )
    windows = load_prepared_examples(cycles_dir, "symbol", "split_name")
    train, test = (np.diff(windows["B", split][:, -2:]) for split in ("train", "test"))
    errors = (test - np.median(train)) * load_train_spans(cycles_dir)["B"]
    assert result["new_mse"] == pytest.approx(np.mean(errors**2))

    workspace = Workspace(spark, out_dir)
    assert (
        workspace.run("training", 1)
        .table("trials")
        .read()
        .where("eval_mse > 0")
        .count()
        == 2
    )
    (staged,) = to_records(workspace.ledger("staged_models").read())
    assert json.loads(staged["params"]) == {"lag": 1}
    assert json.loads(staged["model"]) == {"state": pytest.approx(np.median(train))}


@pytest.mark.parametrize("model", [custom.ExponentialSmoothing(), MedianChange()])
def test_each_non_null_symbol_with_train_windows_gets_trial_with_window_counts(
    spark, uneven_dir, model
):
    run = Workspace(spark).run("job")
    splits = steps.store_grouped_splits(
        run, read_table(spark, uneven_dir, "price_bars")
    )
    SeriesSearch(model, [{"alpha": 0.5, "lag": 1}]).fit(run, splits)
    stat_columns = (
        "scaler_min",
        "scaler_max",
        "train_windows",
        "eval_windows",
        F.isnull("eval_mse"),
    )
    assert sorted(
        run.table("trials").read().select("symbol", *stat_columns).collect()
    ) == [
        ("ENDLESS", 10, 500, 439, 21, False),
        ("GAP", 10, 500, 439, 0, True),
        ("SHORT", 10, 80, 20, 0, True),
        ("TWICE", 10, 255, 439, 21, False),
        ("WHOLE", 10, 500, 439, 21, False),
    ]


@pytest.mark.parametrize("pooled", [False, True])
def test_custom_models_without_weights_score_uploads(
    spark, cycles_dir, tmp_path, out_dir, pooled
):
    model, setting = (
        (LinearRegression(), PENALTIES[1]) if pooled else (MedianChange(), {"lag": 1})
    )
    options = {"out_dir": out_dir, "run_id": 1, "model": model, "settings": [setting]}
    training.training_run(spark, cycles_dir, symbols=["B"], **options)
    upload_dir = tmp_path / "uploads"
    prices = np.linspace(45, 55, 50).round(2)
    upload_dir.mkdir()
    for symbol in "AB":
        (upload_dir / f"{symbol}.csv").write_text(
            "\n".join(["Open", *map(str, prices), "null", "50"])
        )
    forecasts = index_by_key(
        training.score_with_run(
            spark, cycles_dir, upload_dir=str(upload_dir), **options
        ),
        "pos",
    )

    run = Workspace(spark, out_dir).run("training", 1)
    scaler_min = run.table("models").read().first().scaler_min
    span = load_train_spans(cycles_dir)["B"]
    train = load_prepared_examples(cycles_dir, "symbol", "split_name")["B", "train"]
    scaled = (prices - scaler_min) / span
    if pooled:
        output = (
            np.append(1, scaled)
            @ np.linalg.lstsq(np.insert(train[:, :-1], 0, 1, axis=1), train[:, -1])[0]
        )
    else:
        output = scaled[-1] + np.median(np.diff(train[:, -2:]))
    assert {pos: row["forecast"] for pos, row in forecasts.items()} == {
        50: pytest.approx(scaler_min + span * output),
        51: None,
    }
    assert [
        (row["symbol"], row["reason"])
        for row in to_records(run.table("upload_refusals").read())
    ] == [("A", "no_model")]
    with pytest.raises(ValueError, match="other parameters"):
        training.score_with_run(spark, cycles_dir, out_dir, run_id=1)


def test_custom_pooled_regressor_is_tuned_and_trained(spark, cycles_dir):
    results = index_by_key(
        training.training_run(
            spark, cycles_dir, model=LinearRegression(), settings=PENALTIES
        ),
        "symbol",
    )
    model = ridge(load_prepared_examples(cycles_dir, "split_name")["train",], penalty=0)
    windows = load_prepared_examples(cycles_dir, "symbol", "split_name")
    for symbol, span in load_train_spans(cycles_dir).items():
        assert results[symbol]["train_windows"] == len(windows[symbol, "train"])
        assert results[symbol]["new_mse"] == pytest.approx(
            mse(windows[symbol, "test"], model) * span**2
        )


def test_hyperparameter_search_accepts_custom_regressor(spark, cycles_dir):
    options = {"estimator": LinearRegression(), "settings": PENALTIES}
    trials = to_records(modelling.hyperparameter_search(spark, cycles_dir, **options))
    windows = load_prepared_examples(cycles_dir, "split_name")
    (best_trial,) = (trial for trial in trials if trial["is_best"])
    assert len(trials) == 2 and json.loads(best_trial["params"]) == PENALTIES[1]
    assert best_trial["val_mse"] == pytest.approx(
        mse(windows["eval",], ridge(windows["train",], penalty=0))
    )


@pytest.mark.parametrize("kind", ["gbt", "forest"])
def test_tree_models_fit_cyclical_series(spark, cycles_dir, kind):
    forecasts = modelling.pooled_forecaster(spark, cycles_dir, kind=kind).toPandas()
    assert (
        np.mean((forecasts.actual - forecasts.forecast) ** 2)
        < forecasts.actual.var() / 5
    )


def test_exponential_smoothing_uses_codegen_and_matches_reference_exactly(
    spark, capsys
):
    values = np.random.default_rng(0).normal(size=50).tolist()
    windows = [
        values,
        [None, *values[1:]],
        [*values[1:], None],
        [np.inf, *values[1:]],
        None,
    ]
    df = spark.createDataFrame(
        [(window,) for window in windows], "values array<double>"
    )
    levels = df.select(
        custom.ExponentialSmoothing().output(
            F.col("values"), F.lit(0.0), {"alpha": 0.25}
        )
    )
    expected = reduce(lambda level, feature: 0.25 * feature + 0.75 * level, values)
    assert [level for (level,) in levels.collect()] == [
        expected,
        None,
        None,
        np.inf,
        None,
    ]
    levels.explain()
    assert "*(1) Project" in capsys.readouterr().out


def test_custom_linear_model_is_released_and_served(
    spark, cycles_dir, tmp_path, out_dir
):
    alpha = index_by_key(
        custom.custom_model_run(spark, cycles_dir, out_dir, run_id=1), "symbol"
    )["B"]["alpha"]
    model = index_by_key(
        Workspace(spark, out_dir).run("training", 1).table("models").read(), "symbol"
    )["B"]
    promotion.model_release(spark, cycles_dir, out_dir)
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "B.csv").write_text("Open\n" + "50\n" * 49 + "54\n0\n")
    (result,) = to_records(
        serving.upload_scoring(
            spark, cycles_dir, out_dir, upload_dir=str(tmp_path / "uploads")
        )
    )
    bias = model["state"] * (model["scaler_max"] - model["scaler_min"])
    assert alpha < 1 and result["forecast"] == pytest.approx(50 + 4 * alpha + bias)


def test_retrained_models_are_validated_released_once_and_used_for_forecasts(
    spark, awkward_dir, out_dir
):
    with dying_in("released"):
        retraining.retrain_and_release(spark, awkward_dir, out_dir)
    registry = ModelRegistry(Workspace(spark, out_dir), awkward_dir)
    models_before_retry = registry.models()
    results = index_by_key(
        retraining.retrain_and_release(spark, awkward_dir, out_dir), "symbol"
    )
    assert_same_rows(registry.models(), models_before_retry)

    windows = load_examples(
        awkward_dir, f"({RETRAIN_DATASET_BUILD})", "label", "symbol"
    )
    prices_sql = f"""
        SELECT symbol, list(price ORDER BY pos) AS prices, scaler_min, scaler_max FROM {SCALED_LANDED} GROUP BY ALL"""
    landed = index_by_key(run_sql(awkward_dir, prices_sql), "symbol")
    production_models = index_by_key(registry.latest("production"), "symbol")
    base_models, champions = (
        load_latest_models(awkward_dir, stage) for stage in ("trained", "production")
    )
    candidates_sql = "FROM model_store WHERE stage IN ('staging', 'production') ORDER BY stored_at, model_id"
    latest_candidates = {
        row["symbol"]: row for row in to_records(run_sql(awkward_dir, candidates_sql))
    }
    assert results.keys() == {
        symbol
        for (symbol,), examples in windows.items()
        if symbol in base_models and len(examples) > 1
    }
    assert any(row["staged"] for row in results.values())
    improved = []
    for symbol, row in results.items():
        train, validation = np.split(
            windows[symbol,], [int(len(windows[symbol,]) * 0.8)]
        )
        champion_mse = (
            mse(validation, champions[symbol]) if symbol in champions else None
        )
        assert (row["fit_windows"], row["check_windows"]) == (
            len(train),
            len(validation),
        )
        assert (row["new_mse"], row["production_mse"]) == pytest.approx(
            (mse(validation, row), champion_mse)
        )
        assert row["staged"] == (champion_mse is None or champion_mse > row["new_mse"])
        improved.append(mse(train, row) < mse(train, base_models[symbol]))

        expected_model = (
            row | landed[symbol] if row["staged"] else latest_candidates[symbol]
        )
        scaler_min = expected_model["scaler_min"]
        span = expected_model["scaler_max"] - expected_model["scaler_min"] or 1
        output = (
            expected_model["intercept"]
            + (np.array(landed[symbol]["prices"][-50:]) - scaler_min)
            / span
            @ expected_model["weights"]
        )
        assert row["next_forecast"] == pytest.approx(scaler_min + span * output)
        assert production_models[symbol]["weights"] == expected_model["weights"]
    assert is_majority(improved)
