"""Tests for persisted job outputs, failure recovery, idempotency and running jobs in sequence."""

import csv
import json
import threading
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import merge_entries
from barcast.operators.drift import find_anomalies
from barcast.operators.groups import Groups
from barcast.plans import (
    charts_sql,
    datasets,
    drift,
    drift_sql,
    forecasts,
    history,
    history_sql,
    landing,
    profiles,
    profiles_sql,
    promotion,
    requests,
    retraining,
    serving,
    splits,
    tracking,
    tracking_sql,
    training,
    validation,
    validation_sql,
)
from barcast.plans.shared_sql import BARS, PREPARED
from barcast.plans.steps import TRAINING_SCHEMA
from barcast.sinks.workspace import Workspace
from tests.market import HEADER, make_bar_csv, daily_bars, numbered
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    dying_in,
    to_records,
    run_sql,
    write_tables,
)


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in Path(folder).rglob("part-*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("job", "ledgers"),
    [
        (landing.landed_csv_ingest, ["landed_bars", "landed_quarantine"]),
        (serving.upload_scoring, ["upload_forecasts", "upload_refusals"]),
        (validation.landed_drift_alerts, ["landed_alert_outbox"]),
        (tracking.failed_step_alerts, ["step_alert_outbox"]),
        (tracking.run_log_latest, ["run_entries"]),
        (history.bars_as_of, ["bar_deliveries"]),
        (forecasts.test_split_forecast, ["archived_scalers"]),
        (promotion.evaluate_and_promote, ["model_registry"]),
        (retraining.retrain_run, ["model_registry", "landed_quarantine"]),
        (requests.requested_training_runs, ["served_requests"]),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, workspace, job, ledgers):
    first_result = job(spark, awkward_dir, workspace.folder).toArrow()
    row_counts = [workspace.ledger(name).read().count() for name in ledgers]
    assert all(row_counts)
    assert_same_rows(job(spark, awkward_dir, workspace.folder), first_result)
    assert [workspace.ledger(name).read().count() for name in ledgers] == row_counts


def test_missing_input_column_raises(spark, awkward_dir, tmp_path):
    bars = pq.read_table(f"{awkward_dir}/price_bars.parquet")
    pq.write_table(bars.drop_columns("open_price"), tmp_path / "price_bars.parquet")
    with pytest.raises(ValueError, match="lacks the columns open_price"):
        datasets.data_preparation_run(spark, str(tmp_path))


def test_preparation_partitions_by_split_saves_scalers_and_logs_row_counts(
    spark, awkward_dir, workspace
):
    with dying_in("scalers"):
        datasets.data_preparation_run(spark, awkward_dir, workspace.folder, run_id=1)
    result = datasets.data_preparation_run(
        spark, awkward_dir, workspace.folder, run_id=1
    )

    run = workspace.run("data_preparation", 1)
    (folder,) = run.table("splits").folders()
    eval_rows = spark.read.parquet(f"{folder}/split_name=eval").count()
    assert eval_rows == result.where("split_name = 'eval'").count()
    scalers_sql = f"SELECT DISTINCT symbol, scaler_min, scaler_max FROM {PREPARED} WHERE scaler_min NOTNULL"
    assert_same_rows(run.table("scalers").read(), run_sql(awkward_dir, scalers_sql))
    logged = dict(workspace.read_log().select("entry_key", "entry_value").collect())
    assert (logged["start_date"], logged["eval_rows"]) == ("2002-01-01", str(eval_rows))


def test_failed_training_run_alerts_then_resumes_and_serves_forecasts(
    spark, awkward_dir, workspace
):
    kwargs = {"spark": spark, "data_dir": awkward_dir, "out_dir": workspace.folder}
    with dying_in("staged"):
        training.training_run(**kwargs, run_id=9000, symbols=["ALFA", "EPSI"])
    alerts = to_records(tracking.failed_step_alerts(**kwargs).where("run_id = 9000"))
    assert [(row["step_name"], row["error_line"]) for row in alerts] == [
        ("staged", "Stopped: stopped in staged")
    ]

    results = index_by_key(
        training.training_run(**kwargs, run_id=9000, symbols=["ALFA", "EPSI"]), "symbol"
    )
    assert results.keys() == {"ALFA", "EPSI"} and results["EPSI"]["staged"]
    run = workspace.run("training", 9000)
    for step in (
        "bars",
        "splits",
        "profile",
        "anomalies",
        "models",
        "forecasts",
        "verdicts",
        "staged",
    ):
        assert (
            len(run.table(step).folders()) == 1 and not run.table(step).read().isEmpty()
        )
    stored = index_by_key(workspace.ledger("model_registry").read(), "symbol", "stage")
    assert tracking.failed_step_alerts(**kwargs).where("run_id = 9000").isEmpty()

    upload_dir = Path(workspace.folder, "uploads")
    upload_dir.mkdir()
    (upload_dir / "EPSI.csv").write_text("Open\n" + "40\n" * 51)
    assert serving.upload_scoring(**kwargs, upload_dir=str(upload_dir)).isEmpty()
    promotion.model_release(**kwargs)
    (prediction,) = to_records(
        serving.upload_scoring(**kwargs, upload_dir=str(upload_dir))
    )
    assert (prediction["model_id"], prediction["forecast"]) == (
        stored["EPSI", "staging"]["model_id"],
        pytest.approx(40),
    )


def test_training_run_reports_match_standalone_jobs(spark, awkward_dir, workspace):
    training.training_run(spark, awkward_dir, workspace.folder, run_id=1, charts=True)

    def read_output(step):
        return workspace.run("training", 1).table(step).read()

    for result, query in [
        (
            read_output("profile").select("symbol", "statistics.*"),
            profiles_sql.TRAINING_PROFILE_PUBLISH,
        ),
        (
            read_output("anomalies").select(
                "symbol", "kind", "pos", "observed", "expected"
            ),
            drift_sql.ANOMALY_REPORT,
        ),
        (read_output("train_chart"), charts_sql.REFINED_LINE_CHART),
        (read_output("train_histogram"), charts_sql.REFINED_HISTOGRAM),
        (read_output("train_boxplot"), charts_sql.REFINED_BOXPLOT),
    ]:
        assert_same_rows(result, run_sql(awkward_dir, query))
    assert (
        read_output("raw_chart").agg(F.sum("bar_count")).first()[0]
        == read_output("bars").count()
    )


def test_anomalies_from_run_profile_match_those_from_train_rows(
    spark, uneven_dir, workspace
):
    training.training_run(spark, uneven_dir, workspace.folder, run_id=1)
    run = workspace.run("training", 1)
    expected = find_anomalies(
        Groups(("symbol",), run.table("splits").read()), "price"
    ).toArrow()
    assert {(None, "mean_drift", -1), ("ENDLESS", "outlier", 41)} <= index_by_key(
        expected, "symbol", "kind", "pos"
    ).keys()
    assert_same_rows(
        run.table("anomalies").read().select(expected.column_names), expected
    )


def test_model_release_is_atomic_and_idempotent(spark, awkward_dir, workspace):
    registry = ModelRegistry(workspace, awkward_dir)
    models_before = registry.models()
    with dying_in("model_registry"):
        promotion.model_release(spark, awkward_dir, workspace.folder)
    assert_same_rows(registry.models(), models_before)

    assert (
        not promotion.model_release(spark, awkward_dir, workspace.folder)
        .where("old_stage <> new_stage")
        .isEmpty()
    )
    assert (
        promotion.model_release(spark, awkward_dir, workspace.folder)
        .where("old_stage <> new_stage")
        .isEmpty()
    )
    assert_same_rows(registry.models().drop("stage"), models_before.drop("stage"))


def test_republishing_profile_overwrites_only_same_run(spark, awkward_dir, workspace):
    def publish(run_id, end):
        return profiles.training_profile_publish(
            spark, awkward_dir, workspace.folder, run_id, end=end
        )

    def read_profile(run_id):
        return (
            workspace.run("training_profile", run_id)
            .table("profile")
            .read()
            .select("symbol", "statistics.*")
        )

    full_profile = publish(1, "2022-12-31")
    _ = publish(2, "2022-12-31")
    partial_profile = publish(2, "2019-09-01")
    assert_same_rows(read_profile(1), full_profile)
    assert_same_rows(read_profile(2), partial_profile)
    document = read_json_lines(workspace.run("training_profile", 1).folder)[0]
    assert (document["run_id"], document["schema"]) == (1, TRAINING_SCHEMA)


@pytest.mark.parametrize("profile_run_id", [None, 1])
def test_anomaly_report_persists_column_type_mismatch(
    spark, awkward_dir, tmp_path, workspace, profile_run_id
):
    profiles.training_profile_publish(spark, awkward_dir, workspace.folder, run_id=1)
    string_price_bars = run_sql(
        awkward_dir,
        "SELECT * REPLACE (open_price::VARCHAR AS open_price) FROM price_bars",
    )
    pq.write_table(string_price_bars, tmp_path / "price_bars.parquet")
    anomalies = drift.anomaly_report(
        spark, str(tmp_path), workspace.folder, run_id=4, profile_run_id=profile_run_id
    )
    assert_same_rows(anomalies, run_sql(awkward_dir, drift_sql.ANOMALY_REPORT))

    stored = read_json_lines(workspace.run("anomaly_report", 4).folder)
    assert {document["run_id"] for document in stored} == {4} and len(
        stored
    ) == anomalies.count() + 1
    (mismatch,) = (
        document for document in stored if document["kind"] == "type_mismatch"
    )
    assert (
        mismatch["column_name"],
        mismatch["expected_type"],
        mismatch["found_type"],
    ) == ("price", "double", "string")


def test_baseline_check_uses_published_profile_without_price_history(
    spark, awkward_dir, tmp_path, workspace
):
    profiles.training_profile_publish(spark, awkward_dir, workspace.folder, run_id=1)
    data_dir = write_tables(
        tmp_path / "in",
        landed_files=to_records(run_sql(awkward_dir, "FROM landed_files")),
    )
    findings = validation.published_baseline_check(
        spark, data_dir, workspace.folder, run_id=2, profile_run_id=1
    )
    assert_same_rows(
        findings, run_sql(awkward_dir, validation_sql.PUBLISHED_BASELINE_CHECK)
    )
    stored = read_json_lines(workspace.run("baseline_check", 2).folder)
    assert {
        (document["run_id"], document["profile_run_id"]) for document in stored
    } == {(2, 1)}


def test_empty_file_produces_manifest_row_alert_and_response(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "ALFA_100% empty.csv").touch()
    (manifest_row,) = landing.landed_file_manifest(
        spark, awkward_dir, landing_dir=str(tmp_path)
    ).collect()
    (alert,) = validation.landed_drift_alerts(
        spark, awkward_dir, landing_dir=str(tmp_path)
    ).collect()
    (response,) = serving.upload_responses(
        spark, awkward_dir, upload_dir=str(tmp_path)
    ).collect()
    assert (
        manifest_row.symbol,
        manifest_row.status,
        alert.reason,
        response.status,
    ) == ("ALFA", "empty", "no_data", "too_short")


def test_export_preserves_unusual_symbols_in_dataset_names(spark, tmp_path, workspace):
    symbols = ["^GSPC", "EURUSD=X", "a/b", "W" * 150]
    dates = {"start_date": "2019-01-01", "end_date": "2020-01-01"}
    train_requests = numbered(
        [{"symbol": symbol, **dates} for symbol in [*symbols, "W" * 300]], "run_id"
    )
    bars = numbered(
        [bar for symbol in symbols for bar in daily_bars(symbol, [1.0])], "bar_id"
    )
    data_dir = write_tables(
        tmp_path / "in", price_bars=bars, train_requests=train_requests
    )
    requests.history_export(spark, data_dir, workspace.folder)
    logged = index_by_key(workspace.ledger("history_export_log").read(), "symbol")
    assert len(logged) == 5 and all(
        any(Path(row["path"]).glob("*.csv")) for row in logged.values()
    )
    for symbol in symbols:
        assert (
            unquote(Path(logged[symbol]["path"]).name)
            == f"dataset={symbol}_stock_data_2019-01-01_2020-01-01.csv"
        )


def test_exported_datasets_are_sorted_by_time(spark, awkward_dir, workspace):
    for _ in range(2):
        exports = index_by_key(
            requests.history_export(spark, awkward_dir, workspace.folder),
            "dataset_name",
        )
    logged = to_records(workspace.ledger("history_export_log").read())
    assert len({row["path"] for row in logged}) == 2 * len(exports)

    bars = to_records(run_sql(awkward_dir, f"FROM {BARS} ORDER BY bar_time, bar_id"))
    for dataset in logged:
        parts = [
            path.read_text().splitlines()
            for path in sorted(Path(dataset["path"]).glob("*.csv"))
        ]
        assert {lines[0] for lines in parts} == {HEADER}
        actual = [
            (
                datetime.fromisoformat(timestamp),
                *(float(field) if field else None for field in fields),
            )
            for lines in parts
            for timestamp, *fields in csv.reader(lines[1:])
        ]
        assert actual == [
            (bar["bar_time"], *(bar[column] for column in VALUE_COLUMNS))
            for bar in bars
            if bar["symbol"] == dataset["symbol"]
            and dataset["start_date"] <= bar["bar_time"].date() < dataset["end_date"]
        ]
    assert any(
        row["path"].endswith("=ALFA_stock_data_2002-01-01_2022-12-31.csv")
        for row in logged
    )


def test_bar_upsert_is_order_independent_and_recovers_from_failure(
    spark, market, tmp_path, workspace
):
    deliveries = market["price_bars"]
    files = market["landed_files"]
    data_dir = write_tables(
        tmp_path / "in", price_bars=deliveries[::2], landed_files=files[15:]
    )
    count_before = history.bar_store_upsert(spark, data_dir, workspace.folder).count()
    write_tables(data_dir, price_bars=deliveries[1::2], landed_files=files[:15])
    with dying_in("bar_store"):
        history.bar_store_upsert(spark, data_dir, workspace.folder)
    assert workspace.merged("bar_store", merge_entries).read().count() == count_before
    merged = history.bar_store_upsert(spark, data_dir, workspace.folder)
    assert_same_rows(merged, run_sql(data_dir, history_sql.BAR_STORE_UPSERT))


def test_bar_upsert_deduplicates_bars_including_null_symbols(
    spark, tmp_path, workspace
):
    open_prices = [(None, 1.0), (None, 2.0), ("A", 3.0), ("B", None)]
    landed_at = datetime(2023, 1, 3)
    bars = numbered(
        [daily_bars(symbol, [price])[0] for symbol, price in open_prices], "bar_id"
    )
    # Synthetic file contents for this test.
    file_contents = [
        f"{HEADER}\n2019-06-03,4,4,4,4,4,1\n2019-06-04,5,5,5,5,5,1",
        "",
        None,
    ]
    files = numbered(
        [
            {"file_name": "A.csv", "landed_at": landed_at, "file_text": text}
            for text in file_contents
        ],
        "file_id",
    )
    data_dir = write_tables(
        tmp_path / "in", price_bars=2 * bars, landed_files=2 * files
    )
    for _ in range(2):
        stored = index_by_key(
            history.bar_store_upsert(spark, data_dir, workspace.folder),
            "symbol",
            "open_price",
            "origin",
        )
        assert stored.keys() == {
            (None, 2, "kept"),
            ("A", 4, "updated"),
            ("A", 5, "inserted"),
            ("B", None, "kept"),
        }
        assert workspace.ledger("bar_store").read().count() == 5


def test_read_bar_range_filters_latest_bars_by_symbol_and_date(
    spark, awkward_dir, out_dir
):
    latest = history.latest_bars(spark, awkward_dir, out_dir)
    filtered = history.read_bar_range(
        spark, out_dir, "ALFA", "2020-01-06", "2020-01-10"
    )
    assert filtered.count() == 4
    assert_same_rows(
        filtered,
        latest.where(
            "symbol = 'ALFA' AND bar_time BETWEEN '2020-01-06' AND '2020-01-09'"
        ),
    )


def test_read_bars_as_of_none_returns_latest_bars(spark, awkward_dir, out_dir):
    history.bars_as_of(spark, awkward_dir, out_dir)
    latest = run_sql(awkward_dir, history_sql.LATEST_BARS).drop_columns(
        ["deliveries", "corrected"]
    )
    assert_same_rows(
        history.read_bars_as_of(spark, out_dir, as_of=None).drop("superseded_at"),
        latest,
    )


def test_all_file_versions_remain_readable_after_overwrite(spark, tmp_path, out_dir):
    folder = tmp_path / "landing"
    folder.mkdir()
    file_contents = [make_bar_csv([1.5]), make_bar_csv([1.5, 2.5])]
    for text in file_contents:
        (folder / "A B.csv").write_text(text)
        versions = landing.dataset_versions(
            spark, "unused", out_dir, landing_dir=str(folder)
        )
    assert sorted(versions.select("version_no", "change_kind").collect()) == [
        (1, "first"),
        (2, "changed"),
    ]
    actual = [
        landing.read_dataset(spark, out_dir, "A B.csv", version_no).first().file_text
        for version_no in (1, 2, None)
    ]
    assert actual == [*file_contents, file_contents[-1]]


def test_log_entries_can_be_loaded_in_overlapping_batches(
    spark, market, awkward_dir, tmp_path, out_dir
):
    log = market["run_log"]
    for name, entries in {
        "first": log[40:2000],
        "overlapping": log[1900:],
        "late": log[:40],
    }.items():
        latest_entries = tracking.run_log_latest(
            spark, write_tables(tmp_path / name, run_log=entries), out_dir
        )
    assert_same_rows(latest_entries, run_sql(awkward_dir, tracking_sql.RUN_LOG_LATEST))


def test_fingerprints_are_logged_once_per_run(spark, awkward_dir, workspace):
    row_counts = [
        splits.split_fingerprints(spark, awkward_dir, workspace.folder, run_id).count()
        for run_id in (1, 2, 1)
    ]
    logged = workspace.ledger("split_fingerprints").read().groupBy("run_id").count()
    assert dict(logged.collect()) == {1: row_counts[0], 2: row_counts[0]}


def test_next_step_forecasts_are_upserted_by_symbol_and_last_bar(
    spark, market, tmp_path, workspace
):
    tables = {name: market[name] for name in ("price_bars", "model_store")}
    data_dir = write_tables(tmp_path / "in", landed_files=[], **tables)
    first_result = index_by_key(
        forecasts.next_step_forecast(spark, data_dir, workspace.folder),
        "symbol",
        "last_time",
    )
    add_file(data_dir, "landed_files", market["landed_files"][:1])
    newer_model = {
        **market["model_store"][1],
        "model_id": 777,
        "stored_at": datetime(2023, 1, 1),
    }
    add_file(data_dir, "model_store", [newer_model])
    second_result = index_by_key(
        forecasts.next_step_forecast(spark, data_dir, workspace.folder),
        "symbol",
        "last_time",
    )

    stored = workspace.keyed("next_step_forecasts", ["symbol", "last_time"]).read()
    assert index_by_key(stored, "symbol", "last_time") == first_result | second_result
    assert (
        stored.count() == len(first_result) + 1
        and stored.where(F.col("model_id") == 777).count() == 1
    )


def test_response_contains_nested_predictions_or_message(spark, awkward_dir, out_dir):
    results = index_by_key(
        serving.upload_responses(spark, awkward_dir, out_dir), "upload_id"
    )
    responses = read_json_lines(out_dir)
    assert len(responses) == len(results)
    for response in responses:
        expected = results[response["upload_id"]]["forecasts"]
        assert response.get("predictions") == (
            expected and [[forecast] for forecast in expected]
        )
        assert ("message" in response) == (expected is None)


def test_retrain_run_resumes_after_file_wait_timeout(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(retraining, "POLL_SECONDS", 0.1)
    folder = tmp_path / "landing"
    folder.mkdir()
    temp_file = folder / "ALFA.part"
    temp_file.write_text(make_bar_csv([50 + day % 7 for day in range(60)]))
    args = (spark, awkward_dir, str(tmp_path / "out"), 1, str(folder))
    with pytest.raises(TimeoutError):
        retraining.retrain_run(*args, wait_seconds=0.3)

    threading.Timer(1.5, lambda: (folder / "ALFA.csv").hardlink_to(temp_file)).start()
    (retrained,) = retraining.retrain_run(*args).collect()
    assert (retrained.symbol, retrained.window_count) == ("ALFA", 10)


def test_retrain_run_stays_incomplete_when_table_has_no_csv_files(
    spark, market, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "in", model_store=market["model_store"], landed_files=[]
    )
    assert retraining.retrain_run(spark, data_dir, out_dir, run_id=1).isEmpty()
    add_file(data_dir, "landed_files", market["landed_files"])
    assert not retraining.retrain_run(spark, data_dir, out_dir, run_id=1).isEmpty()
