"""Tests for streaming jobs across multiple micro-batches, including recovery from a mid-batch failure."""

import os
import random
import threading
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.plans.landing_sql import LANDED_QUARANTINE
from barcast.plans.serving_sql import UPLOAD_RESPONSES
from barcast.sinks.workspace import Workspace
from barcast.streaming import (
    bars,
    bars_sql,
    landing,
    landing_sql,
    serving,
    serving_sql,
    ticks,
    ticks_sql,
)
from tests.market import WEEKDAYS, bar, make_bar_csv, numbered, random_walk
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    dying_in,
    limit_group_rows,
    run_sql,
    write_tables,
)


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def in_order(rows, *sort_columns):
    return split_into_thirds(
        sorted(rows, key=lambda row: [row[column] for column in sort_columns])
    )


def shuffle_into_thirds(rows):
    return split_into_thirds(random.Random(1).sample(rows, len(rows)))


@pytest.fixture
def feed_dir(tmp_path):
    return str(tmp_path / "feed")


@pytest.fixture
def with_a_stop(spark, feed_dir, out_dir):
    def run_with_failure(job, failing_table, **tables):
        """Run a job on three input batches, injecting a failure when the second writes to ``failing_table``."""

        def write_batch(batch_index):
            for table, batches in tables.items():
                add_file(feed_dir, table, batches[batch_index])

        write_batch(0)
        job(spark, feed_dir, out_dir)
        write_batch(1)
        with dying_in(failing_table):
            job(spark, feed_dir, out_dir)
        write_batch(2)
        return job(spark, feed_dir, out_dir)

    return run_with_failure


def test_bar_dedup(spark, market, with_a_stop, feed_dir, out_dir):
    batches = in_order(market["price_bars"], "received_at", "bar_id")
    result = with_a_stop(bars.stream_bar_dedup, "repeatable_bars", price_bars=batches)
    assert_same_rows(result, run_sql(feed_dir, bars_sql.STREAM_BAR_DEDUP))

    workspace = Workspace(spark, out_dir).within("stream_bar_dedup")
    late_ids = {
        row["bar_id"]
        for row in market["price_bars"]
        if row["received_at"] - row["bar_time"] > timedelta(30)
    }
    assert (
        index_by_key(workspace.ledger("late_bars").read(), "bar_id").keys() == late_ids
    )
    min_bar_time = (
        workspace.table("repeatable_bars").read(1).agg(F.min("bar_time")).first()[0]
    )
    assert timedelta(25) < batches[0][-1]["received_at"] - min_bar_time <= timedelta(30)


def test_bar_upsert(market, with_a_stop, feed_dir):
    result = with_a_stop(
        bars.stream_bar_upsert,
        "current_bars",
        price_bars=shuffle_into_thirds(market["price_bars"]),
    )
    assert_same_rows(result, run_sql(feed_dir, bars_sql.STREAM_BAR_UPSERT))


def test_lag_windows(spark, market, with_a_stop, feed_dir, out_dir):
    batches = in_order(market["price_bars"], "received_at", "bar_time", "bar_id")
    with limit_group_rows(spark, 350):
        result = with_a_stop(bars.stream_lag_windows, "tails", price_bars=batches)
    assert_same_rows(result, run_sql(feed_dir, bars_sql.STREAM_LAG_WINDOWS))
    tails = bars.get_tails_table(
        Workspace(spark, out_dir).within("stream_lag_windows")
    ).read()
    assert tails.groupBy("symbol").count().agg(F.max("count")).first()[0] == 50


def test_bar_scoring(market, with_a_stop, feed_dir):
    add_file(feed_dir, "model_store", market["model_store"])
    batches = in_order(market["price_bars"], "received_at", "bar_time", "bar_id")
    result = with_a_stop(bars.stream_bar_scoring, "forecasts", price_bars=batches)
    assert_same_rows(result, run_sql(feed_dir, bars_sql.STREAM_BAR_SCORING))


def test_tick_bars(spark, market, with_a_stop, feed_dir, out_dir):
    batches = in_order(market["trade_ticks"], "received_at")
    duplicate_tick = {
        **batches[0][-1],
        "tick_id": -1,
        "traded_at": batches[0][-1]["received_at"],
        "price": 1.0,
    }
    batches[0].append(duplicate_tick)
    batches[1].insert(0, duplicate_tick)
    result = with_a_stop(ticks.stream_tick_bars, "hourly_bars", trade_ticks=batches)
    assert_same_rows(result, run_sql(feed_dir, ticks_sql.STREAM_TICK_BARS))

    delays = {
        row["tick_id"]: row["received_at"] - row["traded_at"]
        for row in market["trade_ticks"]
    }
    late_ticks = (
        Workspace(spark, out_dir).within("stream_tick_bars").ledger("late_ticks").read()
    )
    assert index_by_key(late_ticks, "tick_id").keys() == {
        tick_id for tick_id in delays if delays[tick_id] > timedelta(minutes=10)
    }


def test_drift_monitor(market, with_a_stop, feed_dir):
    add_file(feed_dir, "price_bars", market["price_bars"])
    result = with_a_stop(
        ticks.stream_drift_monitor,
        "daily_drift",
        trade_ticks=shuffle_into_thirds(market["trade_ticks"]),
    )
    assert_same_rows(result, run_sql(feed_dir, ticks_sql.STREAM_DRIFT_MONITOR))


def test_landing_ingest(spark, market, with_a_stop, feed_dir, out_dir):
    result = with_a_stop(
        landing.stream_landing_ingest,
        "bars",
        landed_files=shuffle_into_thirds(market["landed_files"]),
    )
    assert_same_rows(result, run_sql(feed_dir, landing_sql.STREAM_LANDING_INGEST))
    quarantine = (
        Workspace(spark, out_dir).within("stream_landing_ingest").ledger("quarantine")
    )
    assert_same_rows(quarantine.read(), run_sql(feed_dir, LANDED_QUARANTINE))


def test_upload_scoring_pins_models_at_first_start(
    spark, market, with_a_stop, awkward_dir, out_dir
):
    newer_models = [
        {**row, "model_id": 5000 + row["model_id"], "intercept": 9.0}
        for row in market["model_store"]
    ]
    feeds = {
        "score_uploads": shuffle_into_thirds(market["score_uploads"]),
        "model_store": [market["model_store"], newer_models, []],
    }
    result = with_a_stop(serving.stream_upload_scoring, "forecasts", **feeds)
    assert_same_rows(result, run_sql(awkward_dir, serving_sql.STREAM_UPLOAD_SCORING))

    rejected_uploads = (
        Workspace(spark, out_dir)
        .within("stream_upload_scoring")
        .ledger("refusals")
        .read()
    )
    statement = f"SELECT upload_id, status AS reason FROM ({UPLOAD_RESPONSES}) WHERE status <> 'ok'"
    assert_same_rows(
        rejected_uploads.select("upload_id", "reason"), run_sql(awkward_dir, statement)
    )


def test_forecast_accuracy(market, with_a_stop, feed_dir):
    feeds = {
        name: shuffle_into_thirds(market[name])
        for name in ("forecast_log", "price_bars")
    }
    result = with_a_stop(serving.stream_forecast_accuracy, "accuracy", **feeds)
    assert_same_rows(result, run_sql(feed_dir, serving_sql.STREAM_FORECAST_ACCURACY))


def test_retrain_trigger(spark, market, with_a_stop, feed_dir, awkward_dir):
    add_file(feed_dir, "model_store", market["model_store"])
    batches = shuffle_into_thirds(market["landed_files"])
    result = with_a_stop(
        landing.stream_retrain_trigger, "model_registry", landed_files=batches
    )
    assert_same_rows(result, landing.stream_retrain_trigger(spark, awkward_dir))


def test_only_symbols_with_new_rows_are_retrained(spark, market, feed_dir, out_dir):
    prices = random_walk(random.Random(3), 80)
    landed_at = market["landed_files"][0]["landed_at"]
    file_specs = [
        ("A.csv", prices),
        ("B.csv", prices),
        ("C.csv", prices),
        ("A.csv", prices[:70]),
        ("C.csv", [""] * 80),
    ]
    file_rows = [
        {"file_name": name, "landed_at": landed_at, "file_text": make_bar_csv(values)}
        for name, values in file_specs
    ]
    files = numbered(file_rows, "file_id")
    write_tables(feed_dir, model_store=[], landed_files=files[:3])
    add_file(feed_dir, "landed_files", files[3:])

    result = landing.stream_retrain_trigger(spark, feed_dir, out_dir, files_per_batch=1)
    assert index_by_key(result, "symbol").keys() == {"A", "B"}
    versions = (
        Workspace(spark, out_dir)
        .ledger("model_registry")
        .read()
        .where("stage = 'trained'")
    )
    assert dict(versions.groupBy("symbol").count().collect()) == {
        "A": 2,
        "B": 1,
        "C": 1,
    }


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, out_dir
):
    """The stream fails after all of the batch's writes have completed, so the replay must skip them."""
    for job, table, statement in [
        (ticks.stream_tick_bars, "hourly_bars", ticks_sql.STREAM_TICK_BARS),
        (ticks.stream_drift_monitor, "daily_drift", ticks_sql.STREAM_DRIFT_MONITOR),
        (bars.stream_lag_windows, "tails", bars_sql.STREAM_LAG_WINDOWS),
    ]:
        with dying_in(table, finished=True):
            job(spark, awkward_dir, out_dir)
        assert_same_rows(
            job(spark, awkward_dir, out_dir), run_sql(awkward_dir, statement)
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (bars.stream_bar_dedup, bars_sql.STREAM_BAR_DEDUP),
        (bars.stream_lag_windows, bars_sql.STREAM_LAG_WINDOWS),
        (bars.stream_bar_scoring, bars_sql.STREAM_BAR_SCORING),
    ],
    ids=["dedup", "windows", "scoring"],
)
def test_out_of_order_micro_batches_match_single_batch_result(
    spark, market, feed_dir, out_dir, job, statement
):
    add_file(feed_dir, "model_store", market["model_store"])
    for batch in shuffle_into_thirds(market["price_bars"]):
        add_file(feed_dir, "price_bars", batch)
    assert_same_rows(
        job(spark, feed_dir, out_dir, files_per_batch=1), run_sql(feed_dir, statement)
    )
    backlog = Workspace(spark, out_dir).within(job.__name__).table("backlog").read()
    assert backlog.select("batch_no").distinct().count() == 3


def test_every_priced_tick_is_counted_or_recorded_as_late_regardless_of_read_order(
    spark, market, feed_dir, out_dir
):
    for batch in shuffle_into_thirds(market["trade_ticks"]):
        add_file(feed_dir, "trade_ticks", batch)
    result = ticks.stream_tick_bars(spark, feed_dir, out_dir, files_per_batch=1)
    assert_same_rows(result, run_sql(feed_dir, ticks_sql.STREAM_TICK_BARS))

    late_ticks = (
        Workspace(spark, out_dir).within("stream_tick_bars").ledger("late_ticks").read()
    )
    priced_count = run_sql(
        feed_dir, "SELECT DISTINCT tick_id FROM trade_ticks WHERE NOT isnan(price)"
    ).num_rows
    assert (
        result.agg(F.sum("tick_count")).first()[0]
        + late_ticks.where("price IS NOT NULL").count()
        == priced_count
    )


def test_duplicate_arriving_after_state_eviction_is_recorded_as_out_of_order(
    spark, feed_dir, out_dir
):
    old_bar, recent_bar, duplicate_bar = numbered(
        [bar("A", WEEKDAYS[day], 1.0) for day in (0, 100, 0)], "bar_id"
    )
    bars.stream_bar_dedup(
        spark, write_tables(feed_dir, price_bars=[old_bar, recent_bar]), out_dir
    )
    result = bars.stream_bar_dedup(
        spark, write_tables(feed_dir, price_bars=[duplicate_bar]), out_dir
    )
    out_of_order_bars = (
        Workspace(spark, out_dir)
        .within("stream_bar_dedup")
        .ledger("out_of_order_bars")
        .read()
    )
    assert (
        index_by_key(result, "bar_id").keys(),
        index_by_key(out_of_order_bars, "bar_id").keys(),
    ) == ({1, 2}, {3})


@pytest.mark.parametrize(
    "job",
    [
        bars.stream_bar_dedup,
        bars.stream_bar_upsert,
        bars.stream_lag_windows,
        serving.stream_forecast_accuracy,
    ],
)
def test_single_bar_batch_does_not_rewrite_other_rows(
    spark, market, feed_dir, out_dir, job
):
    job(
        spark,
        write_tables(
            feed_dir,
            price_bars=market["price_bars"],
            forecast_log=market["forecast_log"],
        ),
        out_dir,
    )
    existing_files = set(Path(out_dir).rglob("*.parquet"))
    max_received_at = max(row["received_at"] for row in market["price_bars"])
    job(
        spark,
        write_tables(
            feed_dir, price_bars=[{"bar_id": -1, **bar("BETA", max_received_at, 1.0)}]
        ),
        out_dir,
    )
    new_files = set(Path(out_dir).rglob("*.parquet")) - existing_files
    written_rows = [
        row for path in new_files for row in pq.read_table(path).to_pylist()
    ]
    assert 1 <= len(written_rows) <= 2 and {row["symbol"] for row in written_rows} == {
        "BETA"
    }


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def ingest(spark, folder, out_dir):
    return partial(
        landing.stream_landing_ingest, spark, "unused", out_dir, landing_dir=str(folder)
    )


def test_overwritten_file_is_reingested_once(folder, ingest):
    (folder / "A [1].csv").write_text(make_bar_csv([1.5]))
    (folder / "B.csv").write_text(make_bar_csv([9.5]))
    with dying_in("bars"):
        ingest()
    (folder / "A [1].csv").write_text(make_bar_csv([2.5, 3.5]))
    for files_per_batch in (1, None):
        loaded_bars = ingest(files_per_batch=files_per_batch)
        assert sorted(row.open_price for row in loaded_bars.collect()) == [
            1.5,
            2.5,
            3.5,
            9.5,
        ]


def test_continuous_ingest_loads_new_files_regardless_of_modification_time(
    spark, folder, ingest, out_dir
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    assert ingest().count() == 0
    loaded_files = (
        Workspace(spark, out_dir).within("stream_landing_ingest").ledger("loaded_files")
    )
    (folder / "ALFA.csv").write_text(make_bar_csv([1.5, 2.5]))
    ingest_thread = threading.Thread(target=lambda: ingest(continuous=True))
    ingest_thread.start()
    try:
        wait_until(lambda: any(query.recentProgress for query in spark.streams.active))
        backdated_file = folder.parent / "ALFA.csv"
        last_year = time.time() - 365 * 86_400
        backdated_file.write_text(make_bar_csv([3.5]))
        os.utime(backdated_file, (last_year, last_year))
        (folder / "ALFA_again.csv").hardlink_to(backdated_file)
        wait_until(lambda: loaded_files.version == 3)
    finally:
        for query in spark.streams.active:
            query.stop()
        ingest_thread.join()
    assert sorted(ingest().select("symbol", "open_price").collect()) == [
        ("ALFA", 1.5),
        ("ALFA", 2.5),
        ("ALFA", 3.5),
    ]
