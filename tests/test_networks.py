"""Tests for the recurrent network's computations and its training and inference jobs."""

import math
import time
import tracemalloc

import numpy as np
import pytest
from barcast.models.network_registry import NetworkRegistry
from barcast.plans.modelling import pooled_forecaster
from barcast.plans.retraining_sql import RETRAIN_DATASET_BUILD
from barcast.plans.shared_sql import SCALER_RANGE
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table
from tests.brute_force import (
    lstm_forward,
    load_prepared_examples,
)
from tests.market import daily_bars, numbered
from tests.support import to_records, write_tables

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def network_mse(layers, windows):
    return np.mean((lstm_forward(layers, windows[:, :-1]) - windows[:, -1]) ** 2)


def load_saved_layers(spark, out_dir, run_id):
    return to_records(
        Workspace(spark, out_dir).run("network", run_id).table("network").read()
    )


def load_network_stages(spark, out_dir):
    return dict(
        NetworkRegistry(Workspace(spark, out_dir), "unused")
        .stages()
        .select("network_id", "stage")
        .collect()
    )


def measure_peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def wait_for_table(table):
    deadline = time.monotonic() + 120
    while not table.exists():
        assert time.monotonic() < deadline, "the table was not written meanwhile"
        time.sleep(0.1)


@pytest.fixture(scope="module")
def waves_dir(spark, market, tmp_path_factory):
    """Write a dataset of sine-wave prices, which a network can learn but a window-mean baseline cannot track."""
    bars = [
        bar
        for period, symbol in enumerate(["ALFA", "BETA", "GAMA", "DELT"], 4)
        for bar in daily_bars(
            symbol, [50 + 10 * math.sin(day / period) for day in range(800)]
        )
    ]
    tables = {name: market[name] for name in ("score_uploads", "network_layers")} | {
        "model_store": []
    }
    return write_tables(
        tmp_path_factory.mktemp("waves"), price_bars=numbered(bars, "bar_id"), **tables
    )


def test_pooled_forecaster_supports_network_kind(spark, waves_dir):
    forecasts = to_records(pooled_forecaster(spark, waves_dir, kind="network"))
    assert len(forecasts) == len(
        load_prepared_examples(waves_dir, "split_name")["test",]
    )
    assert all(35 < row["forecast"] < 65 for row in forecasts)
