"""Jobs that validate, export data for and process training requests, each for one symbol and date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import EVAL_END, TRAIN_END, VALUE_COLUMNS, WINDOW_LENGTH
from barcast.functions.cells import parse_cell
from barcast.functions.labels import first_matching_label
from barcast.functions.scaling import SCALER_COLUMNS, span
from barcast.functions.splits import in_split, fraction_to_row_count
from barcast.models.moments import compute_series_moments
from barcast.models.per_series import fit_per_series
from barcast.models.registry import PARAMETER_COLUMNS
from barcast.models.regressors import SmoothingRidge
from barcast.operators.groups import lookup
from barcast.operators.preparation import prepare_splits
from barcast.operators.ranges import (
    RANGE_KEY,
    RANGE_POSITION_COLUMNS,
    join_bars_to_ranges,
    range_totals,
)
from barcast.operators.series import Series
from barcast.sinks.bar_files import (
    dataset_path,
    sanitize_dataset_name,
    write_bar_datasets,
)
from barcast.sinks.scratch import materialize
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read training requests, parse their dates, and record any validation error in ``fault``."""
    start = parse_cell(F.col("start_date"), "date")
    end = parse_cell(F.col("end_date"), "date")
    error_conditions = {
        "missing_field": F.exists(
            F.array(*RANGE_KEY), lambda field: field.isNull() | (field == "")
        ),
        "bad_date": start.isNull() | end.isNull(),
        "bad_range": start >= end,
    }
    parsed_columns = {
        "fault": first_matching_label(error_conditions),
        "start_date": start,
        "end_date": end,
    }
    return read_table(spark, data_dir, "train_requests").withColumns(parsed_columns)


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("fault").isNull())


def train_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate before training that each request is well formed and yields at least one window per split."""
    requests = _read_requests(spark, data_dir)
    totals = range_totals(
        _filter_valid_requests(requests), read_table(spark, data_dir, "price_bars")
    )
    bar_count = F.col("bar_count")
    split_sizes = {
        "train_rows": fraction_to_row_count(bar_count, TRAIN_END),
        "eval_rows": fraction_to_row_count(bar_count, EVAL_END)
        - fraction_to_row_count(bar_count, TRAIN_END),
        "test_rows": bar_count - fraction_to_row_count(bar_count, EVAL_END),
    }
    statuses = {
        "unknown_symbol": bar_count.isNull(),
        "too_short": F.least(*split_sizes.values()) <= WINDOW_LENGTH,
    }
    return (
        lookup(
            requests,
            totals.where(F.col("symbol_bars") > 0).select(*RANGE_KEY, bar_count),
            RANGE_KEY,
        )
        .withColumns(
            {
                "status": F.coalesce("fault", first_matching_label(statuses, "ok")),
                **split_sizes,
            }
        )
        .select("run_id", "status", *split_sizes)
    )


def history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the bars for each requested symbol and date range as a named CSV dataset, and return the manifest.

    Each export is a new version of ``history_exports``; ``history_export_log`` records the path of every dataset.
    """
    workspace = Workspace(spark, out_dir)
    bars = read_table(spark, data_dir, "price_bars")
    requests = _filter_valid_requests(_read_requests(spark, data_dir))
    ranges = requests.groupBy(*RANGE_KEY).agg(F.count("*").alias("request_count"))
    datasets = materialize(
        ranges.join(range_totals(ranges, bars), list(RANGE_KEY)).select(
            *_dataset_name_columns(), "*"
        )
    )
    export_dir = write_bar_datasets(
        workspace.table("history_exports"),
        join_bars_to_ranges(
            datasets.select("dataset", "symbol", *RANGE_POSITION_COLUMNS),
            bars,
            VALUE_COLUMNS,
        ),
        datasets.where(F.col("bar_count") == 0),
    )
    manifest = datasets.withColumn("path", dataset_path(export_dir, F.col("dataset")))
    log_entries = workspace.ledger("history_export_log").append(
        manifest.drop("dataset", "first_pos", "symbol_bars")
    )
    return log_entries.drop("path")


def _dataset_name_columns() -> tuple[Column, Column]:
    """Return columns for a range's ``dataset_name`` and its sanitized storage name, ``dataset``."""
    name = F.format_string(
        "%s_stock_data_%s_%s.csv",
        *(F.col(key_col).cast("string") for key_col in RANGE_KEY),
    )
    return name.alias("dataset_name"), sanitize_dataset_name(name).alias("dataset")


def requested_training_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the data, then train and evaluate a model for each pending request.

    Duplicate requests share one computation. The ``served_requests`` table stores each result by run id,
    with the model and its scaler.
    """
    results_ledger = Workspace(spark, out_dir).ledger("served_requests")
    pending_requests = results_ledger.unseen(
        _read_requests(spark, data_dir), ["run_id"]
    )
    models = _fit_range_models(
        _filter_valid_requests(pending_requests),
        read_table(spark, data_dir, "price_bars"),
    )

    is_valid = F.col("fault").isNull()
    statuses = {"invalid": ~is_valid, "too_short": F.col("test_mse").isNull()}
    result_columns = {
        "status": first_matching_label(statuses, "trained"),
        "train_windows": F.when(is_valid, F.coalesce("train_windows", F.lit(0))),
        "test_windows": F.when(is_valid, F.coalesce("test_windows", F.lit(0))),
        "test_mse": F.col("test_mse") * span() * span(),
    }
    results = lookup(pending_requests, models, RANGE_KEY).withColumns(result_columns)
    results_ledger.append(
        results.select("run_id", *result_columns, *RANGE_KEY, *PARAMETER_COLUMNS)
    )
    return results_ledger.read().select("run_id", *result_columns)


def _fit_range_models(ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Fit and evaluate a model for each distinct range that has windows."""
    totals = materialize(
        range_totals(ranges, bars).select(*RANGE_KEY, *RANGE_POSITION_COLUMNS)
    )
    open_prices = join_bars_to_ranges(totals, bars, ["open_price"]).select(
        *RANGE_KEY, F.col("pos").alias("bar_no"), F.col("open_price").alias("price")
    )
    series = Series.ordered(
        open_prices, RANGE_KEY, ["bar_no"], census=totals, row_cost=F.col("bar_count")
    )
    moments = compute_series_moments(
        prepare_splits(series).where(in_split("train", "test")),
        "scaled",
        carry=SCALER_COLUMNS,
    )
    return materialize(fit_per_series(moments, RANGE_KEY, [SmoothingRidge()]))
