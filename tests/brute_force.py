"""Naive reference implementations of the model computations, using windows built by DuckDB."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from barcast.plans import shared_sql as sql
from tests.support import index_by_key, to_records, run_sql

EMPTY_WINDOWS = np.zeros((0, 51))


def load_examples(
    data_dir: str, windows_sql: str, label_col: str, *key_cols: str
) -> dict[tuple, np.ndarray]:
    """Return each key's complete windows in order, as rows of 50 features followed by the label."""
    query = f"""
        SELECT {", ".join(key_cols)}, list_append(features, {label_col}) AS example FROM {windows_sql}
        WHERE list_count(example) = 51 ORDER BY pos"""
    grouped = defaultdict(list)
    for row in to_records(run_sql(data_dir, query)):
        *key, example = row.values()
        grouped[tuple(key)].append(example)
    return {key: np.array(rows) for key, rows in grouped.items()}


def load_prepared_examples(data_dir: str, *key_cols: str) -> dict[tuple, np.ndarray]:
    return load_examples(data_dir, sql.PREPARED_WINDOWS, "scaled", *key_cols)


def load_train_spans(data_dir: str) -> dict[str, float]:
    rows = to_records(
        run_sql(
            data_dir,
            f"SELECT DISTINCT symbol, {sql.SCALER_RANGE} AS span FROM {sql.PREPARED}",
        )
    )
    return {row["symbol"]: row["span"] for row in rows}


def load_latest_models(data_dir: str, stage: str) -> dict[str, dict]:
    return index_by_key(run_sql(data_dir, f"FROM {sql.latest_models(stage)}"), "symbol")


def mse(windows: np.ndarray, model: dict) -> float:
    return float(
        np.mean(
            (windows[:, -1] - model["intercept"] - windows[:, :-1] @ model["weights"])
            ** 2
        )
    )


def price_mse(prices: np.ndarray, model: dict) -> float:
    """Return a model's MSE on unscaled price windows, applying the model's own scaler."""
    scaler_range = model["scaler_max"] - model["scaler_min"] or 1
    return mse((prices - model["scaler_min"]) / scaler_range, model) * scaler_range**2


def window_mean_mse(windows: np.ndarray) -> float:
    return float(np.mean((windows[:, -1] - windows[:, :-1].mean(axis=1)) ** 2))


def ridge(windows: np.ndarray, penalty: float) -> dict:
    design_matrix = np.column_stack([np.ones(len(windows)), windows[:, :-1]])
    penalty_matrix = np.sqrt(penalty) * np.eye(51)[1:]
    solution = np.linalg.lstsq(
        np.vstack([design_matrix, penalty_matrix]),
        np.append(windows[:, -1], np.zeros(50)),
    )[0]
    return {"intercept": solution[0], "weights": solution[1:]}


def fit_smoothing_ridge(windows: np.ndarray, penalty: float, decay: float) -> dict:
    lag_diffs = windows[:, :49] - windows[:, [49]]
    label_diffs = windows[:, 50] - windows[:, 49]
    smoothing = np.array([decay ** (49 - i) for i in range(50)])
    prior = (smoothing / smoothing.sum())[:49]
    penalty_matrix = np.sqrt(penalty * (lag_diffs**2).sum() / 49) * np.eye(49)
    weights = (
        prior
        + np.linalg.lstsq(
            np.vstack([lag_diffs, penalty_matrix]),
            np.append(label_diffs - lag_diffs @ prior, [0] * 49),
        )[0]
    )
    return {"intercept": 0.0, "weights": np.append(weights, 1 - weights.sum())}


def lstm_forward(layers: list[dict], features: np.ndarray) -> np.ndarray:
    """Run a standard LSTM forward pass, with ``layers`` given as rows of the ``network_layers`` table."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    *lstm_layers, dense_layer = sorted(layers, key=lambda layer: layer["layer_no"])
    sequence = [column[:, None] for column in features.T]
    for layer in lstm_layers:
        kernel = np.reshape(layer["kernel"], (layer["input_size"], -1))
        recurrent_kernel = np.reshape(layer["recurrent_kernel"], (layer["units"], -1))
        h = c = np.zeros((len(features), layer["units"]))
        for step, x in enumerate(sequence):
            i, f, g, o = np.split(
                x @ kernel + h @ recurrent_kernel + layer["bias"], 4, axis=1
            )
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            sequence[step] = h = sigmoid(o) * np.tanh(c)
    return sequence[-1] @ np.array(dense_layer["kernel"]) + dense_layer["bias"][0]


def is_majority(flags) -> bool:
    return bool(np.mean(list(flags)) > 0.5)
