"""Jobs that validate landed files against the training schema and profile, price history and production scalers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import BAR_FILE_HEADER, VALUE_COLUMNS
from barcast.functions.labels import first_matching_label, map_label
from barcast.functions.scaling import SCALER_COLUMNS, scale
from barcast.functions.statistics import has_drifted, is_outlier, mean, sample_std
from barcast.models.registry import ModelRegistry
from barcast.operators.bars import latest_landed_opens
from barcast.operators.expectations import check_expectations, learn_expectations
from barcast.operators.groups import Groups, lookup
from barcast.operators.schemas import compare_schemas, infer_schemas
from barcast.plans.profiles import training_profile_publish
from barcast.plans.steps import published_profile
from barcast.sinks.workspace import Workspace, new_run_id
from barcast.sources.csv_text import FILE_COST, spread
from barcast.sources.landing import (
    filter_csv_files,
    landed_bars,
    parse_bar_lines,
    read_landed,
)
from barcast.sources.tables import read_table

# Severity of each alert reason, ordered from most to least severe.
SEVERITIES = {
    "no_data": "high",
    "drift": "high",
    "no_baseline": "medium",
    "bad_lines": "medium",
    "missing_values": "low",
}

# Published statistics are serialised as text, so threshold checks allow this much rounding error.
_PUBLISHED_TOLERANCE = 1e-6


def _landed_schemas(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    return infer_schemas(
        spread(filter_csv_files(read_landed(spark, data_dir, landing_dir)), "file_id"),
        "file_id",
    )


def schema_inference(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Infer the columns and types of every landed CSV file from its content."""
    return _landed_schemas(spark, data_dir, landing_dir).where(
        F.col("column_no").isNotNull()
    )


def schema_mismatches(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Report the training columns that are missing or have the wrong type in each landed file."""
    expected = {name: data_type for name, (_, data_type) in BAR_FILE_HEADER.items()}
    return compare_schemas(
        _landed_schemas(spark, data_dir, landing_dir), ["file_id"], expected
    )


def range_expectations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Infer each symbol's value ranges and required columns from the history, and validate landed files."""
    inferred = learn_expectations(
        read_table(spark, data_dir, "price_bars"), ["symbol"], VALUE_COLUMNS
    )
    expectations = Workspace(spark, out_dir).table("range_expectations").write(inferred)
    files = Groups.of(
        filter_csv_files(read_landed(spark, data_dir, landing_dir)),
        ["symbol"],
        row_cost=FILE_COST,
    )
    return check_expectations(files, expectations, VALUE_COLUMNS)


def landed_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append one outbox alert, with a severity, per file with quality issues or drift from its symbol's history."""
    price = F.col("open_price")
    baselines = (
        read_table(spark, data_dir, "price_bars")
        .groupBy("symbol")
        .agg(mean(price).alias("base_mean"), sample_std(price).alias("base_std"))
    )
    files = filter_csv_files(read_landed(spark, data_dir, landing_dir))
    file_stats = (
        parse_bar_lines(files)
        .groupBy("file_id", "symbol")
        .agg(
            mean(F.when(F.col("is_good"), price)).alias("file_mean"),
            F.count("reason").alias("bad_count"),
            F.count_if(F.col("is_good") & price.isNull()).alias("missing_count"),
        )
    )
    reasons = {
        "no_data": F.col("file_mean").isNull(),
        "drift": has_drifted(F.col("file_mean"), F.col("base_mean"), F.col("base_std")),
        "no_baseline": F.col("base_std").isNull(),
        "bad_lines": F.col("bad_count") > 0,
        "missing_values": F.col("missing_count") > 0,
    }
    alerts = (
        Groups.of(file_stats, ["symbol"], census=files)
        .join(baselines, "left")
        .rows.withColumn("reason", first_matching_label(reasons))
        .where(F.col("reason").isNotNull())
        .withColumn("severity", map_label(F.col("reason"), SEVERITIES))
        .select(
            "file_id",
            "symbol",
            "reason",
            "severity",
            "file_mean",
            "base_mean",
            "base_std",
        )
    )
    return (
        Workspace(spark, out_dir)
        .ledger("landed_alert_outbox")
        .append_new(alerts, ["file_id"])
    )


def scaler_range_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Apply the production scalers to landed open prices and count the values outside each scaler's fitted range."""
    models = ModelRegistry(Workspace(spark, out_dir), data_dir).latest(
        "production", "model_id", *SCALER_COLUMNS
    )
    price = F.col("price")
    return (
        latest_landed_opens(landed_bars(read_landed(spark, data_dir, landing_dir)))
        .where(price.isNotNull())
        .join(models, "symbol")
        .groupBy("symbol", "model_id")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(price < F.col("scaler_min")).alias("below_count"),
            F.count_if(price > F.col("scaler_max")).alias("above_count"),
            F.min(scale(price)).alias("scaled_min"),
            F.max(scale(price)).alias("scaled_max"),
        )
    )


def published_baseline_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: int | None = None,
    landing_dir: str | None = None,
    profile_run_id: int | None = None,
) -> DataFrame:
    """Check each landed file's open prices against a published profile for type mismatches, outliers and drift.

    If ``profile_run_id`` is given, that run's profile is loaded from ``out_dir`` and the price history is not read.
    Otherwise a new profile is published first. The findings are stored as JSON with the ids of both runs.
    """
    workspace = Workspace(spark, out_dir)
    run = workspace.run("baseline_check", run_id)
    if profile_run_id is None:
        profile_run_id = new_run_id()
        training_profile_publish(spark, data_dir, workspace.folder, profile_run_id)
    ids = {
        "run_id": F.lit(run.run_id).cast("long"),
        "profile_run_id": F.lit(profile_run_id).cast("long"),
    }

    with run.attempt("findings", profile_run_id=profile_run_id):
        types, statistics = published_profile(workspace, profile_run_id)
        schemas = _landed_schemas(spark, data_dir, landing_dir)
        mismatches = compare_schemas(schemas, ["file_id"], {"Open": types["price"]})
        file_stats = _compare_with_profile(
            filter_csv_files(read_landed(spark, data_dir, landing_dir)), statistics
        )
        status = F.coalesce("kind", F.lit("ok")).alias("schema_status")
        metric_columns = file_stats.drop("file_id", "symbol").columns
        findings = file_stats.join(mismatches, "file_id", "left").select(
            "file_id", "symbol", status, *metric_columns
        )
        return (
            run.table("findings")
            .write(findings.withColumns(ids), file_format="json")
            .drop(*ids)
        )


def _compare_with_profile(files: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return one row per file, comparing its valid lines' open prices with its symbol's published ``statistics``."""
    base_mean = F.col("base_mean")
    base_std = F.col("base_std")
    baselines = statistics.select(
        "symbol", "mean_value", "std_value", F.array("q1", "q2", "q3")
    )
    baselines = baselines.toDF("symbol", "base_mean", "base_std", "quartiles")
    price = F.when(F.col("is_good"), F.col("open_price"))
    outlier_count = F.count_if(
        is_outlier(price, F.col("quartiles"), tolerance=_PUBLISHED_TOLERANCE)
    )

    def detect_drift(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            has_drifted(observed, expected, base_std, _PUBLISHED_TOLERANCE),
            F.lit(False),
        )

    lines = parse_bar_lines(lookup(files, baselines, ["symbol"], row_cost=FILE_COST))
    file_metrics = {
        "value_count": F.count(price),
        "missing_count": F.count_if(F.col("is_good") & price.isNull()),
        "file_mean": mean(price),
        "file_std": sample_std(price),
    }
    anomaly_metrics = {
        "outlier_count": F.when(base_mean.isNotNull(), outlier_count),
        "mean_drift": detect_drift(mean(price), base_mean),
        "std_drift": detect_drift(sample_std(price), base_std),
    }
    file_stats = lines.groupBy("file_id", "symbol", base_mean, base_std)
    file_stats = file_stats.agg(
        *(
            metric.alias(name)
            for name, metric in (file_metrics | anomaly_metrics).items()
        )
    )
    return file_stats.select(
        "file_id", "symbol", *file_metrics, base_mean, base_std, *anomaly_metrics
    )
