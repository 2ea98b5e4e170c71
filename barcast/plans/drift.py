"""Jobs that validate the eval and test splits against the train split: anomalies, outliers and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import HISTORY_END, HISTORY_START, VALUE_COLUMNS
from barcast.operators import drift
from barcast.operators.bars import bar_series, filter_time_range, price_series
from barcast.operators.preparation import clean_splits
from barcast.operators.splitting import split_in_order
from barcast.plans.steps import (
    TRAINING_SCHEMA,
    anomaly_findings,
    history_series,
    published_profile,
    schema_findings,
)
from barcast.sinks.workspace import Workspace
from barcast.sources.tables import read_table_permissive, read_table


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
    split: str = "eval",
    profile_run_id: int | None = None,
) -> DataFrame:
    """Check a held-out split against the cleaned training data for missing values, outliers and drift.

    If ``profile_run_id`` is set, the schema and statistics that run published in ``out_dir`` replace the training
    data as the baseline. The report is written as JSON under the run id and also lists missing columns and type
    mismatches in the stored history.
    """
    workspace = Workspace(spark, out_dir)
    run = workspace.run("anomaly_report", run_id)
    with run.attempt("anomalies", profile_run_id=profile_run_id):
        series = price_series(
            filter_time_range(
                read_table_permissive(spark, data_dir, "price_bars"), start, end
            )
        )
        if profile_run_id is None:
            splits, schema, baselines = clean_splits(series), TRAINING_SCHEMA, None
        else:
            splits, (schema, baselines) = split_in_order(series), published_profile(
                workspace, profile_run_id
            )
            # Bars with a null symbol are not treated as the same series across runs.
            baselines = baselines.where(F.col("symbol").isNotNull())
        findings = anomaly_findings(
            splits,
            schema_findings(spark, data_dir, schema),
            run.run_id,
            split,
            baselines,
        )
        report = run.table("anomalies").write(findings, file_format="json")
    return report.where(F.col("symbol").isNotNull()).select(
        "symbol", "kind", "pos", "observed", "expected"
    )


def outlier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List eval and test values in any value column outside the IQR bounds of their own split or the train split."""
    splits = split_in_order(bar_series(read_table(spark, data_dir, "price_bars")))
    return drift.list_outliers(splits, VALUE_COLUMNS).select(
        "bar_id",
        "column_name",
        "symbol",
        "split_name",
        "observed",
        "outside_own",
        "outside_train",
    )


def drift_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose eval or test mean or stddev differs from train by more than three training stddevs."""
    splits = split_in_order(bar_series(read_table(spark, data_dir, "price_bars")))
    return drift.flag_drift(splits.rows, ["symbol"], VALUE_COLUMNS)


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    start: str = HISTORY_START,
    end: str = HISTORY_END,
) -> DataFrame:
    """Compute the distance of the eval and test open price distributions from that of the cleaned train split."""
    return drift.distribution_distance(
        clean_splits(history_series(spark, data_dir, start, end)), "price"
    )
