"""Small test cases with hand-calculated expected results. All files, prices and log messages are synthetic."""

from datetime import date, datetime

import pytest

from barcast.plans import (
    charts,
    drift,
    landing,
    promotion,
    serving,
    tracking,
    validation,
)
from tests.market import HEADER, make_bar_csv, daily_bars, numbered
from tests.support import write_tables

NOON = datetime(2023, 5, 1, 12)
LAST_VALUE = [0.0] * 49 + [1.0]
OLDEST_VALUE = [1.0] + [0.0] * 49


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def make_landed_files(contents_by_name):
    rows = [
        {"file_name": name, "file_text": text, "landed_at": NOON}
        for name, text in contents_by_name.items()
    ]
    return numbered(rows, "file_id")


def model(symbol, stage, weights, intercept=0.0, year=2020):
    scaler = {"scaler_min": 10.0, "scaler_max": 30.0}
    metadata = {"symbol": symbol, "stage": stage, "stored_at": datetime(year, 1, 1)}
    return metadata | scaler | {"intercept": intercept, "weights": weights}


def test_landed_files_are_parsed_using_their_own_header(spark, tmp_path):
    lines = [
        "7,2023-01-03,1.5",
        "",
        "8,2023-02-30,2",
        "9,2023-01-04",
        ",2023-01-05,NaN",
        "1,2023-01-06,1e3",
    ]
    reordered_csv = "\nVolume,Date,Open\r\n" + "\n".join(lines)
    data_dir = write_tables(
        tmp_path,
        landed_files=make_landed_files(
            {"A.csv": reordered_csv, "B.csv": HEADER, "C.CSV": make_bar_csv([1])}
        ),
    )
    assert collect_sorted_rows(
        landing.landed_csv_ingest(spark, data_dir),
        "line_no",
        "bar_date",
        "open_price",
        "volume",
    ) == [
        (3, date(2023, 1, 3), 1.5, 7),
        (7, date(2023, 1, 5), None, None),
    ]
    quarantined_df = landing.landed_quarantine(spark, data_dir)
    assert collect_sorted_rows(quarantined_df, "line_no", "reason") == [
        (5, "bad_date"),
        (6, "cell_count"),
        (8, "bad_price"),
    ]
    assert collect_sorted_rows(
        landing.landed_file_manifest(spark, data_dir),
        "symbol",
        "status",
        "data_lines",
        "good_lines",
    ) == [
        ("A", "partial", 5, 2),
        ("B", "empty", 0, 0),
        ("C", "skipped", 0, 0),
    ]


def test_uploads_are_scored_or_rejected(spark, tmp_path):
    """The model predicts the last value plus 2 (an intercept of 0.1 times the scaler range of 20)."""
    sequential_csv = "Open\n" + "".join(f"{price}\n" for price in range(1, 53))
    requests = [
        ("A", "x.csv", sequential_csv),
        ("a", "x.csv", sequential_csv),
        ("A", "x.txt", sequential_csv),
        ("A", "x.csv", "Open\n1"),
    ]
    uploads = [
        dict(zip(("symbol", "file_name", "file_text"), request), received_at=NOON)
        for request in requests
    ]
    data_dir = write_tables(
        tmp_path,
        score_uploads=numbered(uploads, "upload_id"),
        model_store=numbered(
            [model("A", "production", LAST_VALUE, intercept=0.1)], "model_id"
        ),
    )
    forecasts = collect_sorted_rows(
        serving.upload_scoring(spark, data_dir), "upload_id", "pos", "forecast"
    )
    assert forecasts == [(1, 50, pytest.approx(52)), (1, 51, pytest.approx(53))]
    statuses = collect_sorted_rows(
        serving.upload_responses(spark, data_dir), "upload_id", "status"
    )
    assert statuses == [(1, "ok"), (2, "no_model"), (3, "not_csv"), (4, "too_short")]


def test_only_a_strictly_better_model_is_staged_charted_and_released(
    spark, tmp_path, out_dir
):
    """Prices rise from 0 to 259, so predicting a window's last value gives an error of 1 and its oldest value 50.

    The test split has two windows.
    """
    models = [
        model("WINS", "trained", LAST_VALUE),
        model("WINS", "production", OLDEST_VALUE, year=2999),
        model("TIES", "trained", LAST_VALUE),
        model("TIES", "production", LAST_VALUE),
    ]
    bars = [
        bar
        for symbol in ("WINS", "TIES")
        for bar in daily_bars(symbol, list(map(float, range(260))))
    ]
    data_dir = write_tables(
        tmp_path,
        price_bars=numbered(bars, "bar_id"),
        model_store=numbered(models, "model_id"),
    )

    evaluation_df = promotion.evaluate_and_promote(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        evaluation_df,
        "symbol",
        "window_count",
        "challenger_mse",
        "champion_mse",
        "staged",
    ) == [
        ("TIES", 2, 1.0, 1.0, False),
        ("WINS", 2, 1.0, 2500.0, True),
    ]
    chart_df = charts.staged_forecast_chart(spark, data_dir, out_dir, points=1)
    assert collect_sorted_rows(
        chart_df, "model_id", "window_count", "actual_mean", "forecast_max"
    ) == [(1, 2, 258.5, 258.0)]
    stage_changes_df = promotion.model_release(spark, data_dir, out_dir).where(
        "old_stage <> new_stage"
    )
    assert collect_sorted_rows(
        stage_changes_df, "symbol", "old_stage", "new_stage"
    ) == [
        ("WINS", "production", "archived"),
        ("WINS", "staging", "production"),
    ]


def test_eval_split_and_landed_files_are_validated_against_training_baseline(
    spark, tmp_path
):
    """The training split has 17 nines, 17 elevens and a ten: mean 10, stddev 1, and outlier bounds of 6 and 14."""
    train_prices = [9.0, 11.0] * 17 + [10.0]
    eval_prices = [20.0, None, 20.0, 40.0, 20.0]
    data_dir = write_tables(
        tmp_path,
        price_bars=numbered(
            daily_bars("A", train_prices + eval_prices + [0.0] * 10), "bar_id"
        ),
        landed_files=make_landed_files(
            {"A.csv": make_bar_csv([13, 14, 15, ""]), "B.csv": ""}
        ),
    )
    assert collect_sorted_rows(
        drift.anomaly_report(spark, data_dir), "kind", "pos", "observed", "expected"
    ) == [
        ("mean_drift", -1, 25.0, 10.0),
        ("missing_values", -1, 1.0, 0.0),
        ("outlier", 3, 40.0, 32.5),
        ("std_drift", -1, pytest.approx(10), pytest.approx(1)),
    ]
    columns = (
        "schema_status",
        "value_count",
        "missing_count",
        "file_mean",
        "outlier_count",
        "mean_drift",
        "std_drift",
    )
    assert collect_sorted_rows(
        validation.published_baseline_check(spark, data_dir), *columns
    ) == [
        ("missing_column", 0, 0, None, None, False, False),
        ("type_mismatch", 3, 1, 14.0, 1, True, False),
    ]


def test_retrain_charts_summarize_cleaned_data(spark, tmp_path):
    """Forward-filling the gap with 20 and dropping the outlier 900 leaves null, 10, 20, 20 and 30."""
    data_dir = write_tables(
        tmp_path,
        landed_files=make_landed_files(
            {"A.csv": make_bar_csv(["", 10, 20, "", 900, 30])}
        ),
    )
    (chart,) = charts.retrain_data_charts(spark, data_dir).collect()
    assert (chart.row_count, chart.value_count, chart.line_mean) == (
        5,
        4,
        [None, 0.0, 0.5, 0.5, 1.0],
    )
    assert {
        bin_index: count for bin_index, count in enumerate(chart.bin_counts) if count
    } == {0: 1, 15: 2, 29: 1}
    assert (
        chart.whisker_low,
        chart.q1,
        chart.q3,
        chart.whisker_high,
        chart.flier_count,
    ) == (0, 0.375, 0.625, 1, 0)


def test_run_log_reports_latest_entries_runtimes_and_failures(spark, tmp_path):
    events = [
        ("fit", 1, "status", "started", 0),
        ("fit", 1, "status", "failed", 50),
        ("fit", 2, "status", "started", 10),
        ("fit", 2, "status", "succeeded", 40),
        ("save", 1, "status", "failed", 55),
        ("save", 1, "error", "Disk full\nat line 3", 55),
    ]
    fields = ("step_name", "attempt", "entry_key", "entry_value")
    log_entries = [
        dict(zip(fields, event), run_id=1, logged_at=NOON.replace(second=event[-1]))
        for event in events
    ]
    requests = [{"run_id": 1, "symbol": "A"}]
    data_dir = write_tables(
        tmp_path, run_log=2 * numbered(log_entries, "entry_id"), train_requests=requests
    )

    assert collect_sorted_rows(
        tracking.run_log_latest(spark, data_dir),
        "step_name",
        "entry_value",
        "entry_count",
    ) == [
        ("fit", "succeeded", 4),
        ("save", "Disk full\nat line 3", 1),
        ("save", "failed", 1),
    ]
    report_df = tracking.step_runtime_report(spark, data_dir)
    assert collect_sorted_rows(
        report_df, "step_name", "failed_count", "mean_seconds"
    ) == [("fit", 1, 40.0), ("save", 1, None)]
    alerts_df = tracking.failed_step_alerts(spark, data_dir)
    assert collect_sorted_rows(alerts_df, "step_name", "error_line", "symbol") == [
        ("save", "Disk full", "A")
    ]
