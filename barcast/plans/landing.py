"""Jobs that ingest bar files from the landing zone and track their load status and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.cells import is_csv, extract_symbol
from barcast.functions.labels import first_matching_label
from barcast.operators.versions import version_changes, version_history
from barcast.plans.steps import ingest_new_files, quarantine
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import filter_csv_files, parse_bar_lines, read_landed


def landed_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest landed CSV files into one typed bar table using each file's header, and quarantine invalid lines."""
    return ingest_new_files(
        read_landed(spark, data_dir, landing_dir), Workspace(spark, out_dir)
    ).drop("landed_at")


def landed_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Return each invalid landed line with its rejection reason, so it can be fixed upstream."""
    lines = parse_bar_lines(filter_csv_files(read_landed(spark, data_dir, landing_dir)))
    return quarantine(lines, Workspace(spark, out_dir))


def landed_file_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Write a manifest with each landed file's symbol, size, load status, line counts and date range."""
    file_name = F.col("file_name")
    file_text = F.col("file_text")
    files = read_landed(spark, data_dir, landing_dir).select(
        "file_id",
        extract_symbol(file_name).alias("symbol"),
        F.octet_length(file_text).cast("long").alias("byte_count"),
        is_csv(file_name).alias("is_read"),
        F.when(is_csv(file_name), file_text).otherwise("").alias("file_text"),
    )
    n_data = F.count_if("is_data")
    n_valid = F.count_if("is_good")
    valid_date = F.when(F.col("is_good"), F.col("bar_date"))
    statuses = {
        "skipped": ~F.col("is_read"),
        "empty": n_data == 0,
        "rejected": n_valid == 0,
        "partial": n_valid < n_data,
    }
    manifest = (
        parse_bar_lines(files)
        .groupBy("file_id", "symbol", "byte_count", "is_read")
        .agg(
            first_matching_label(statuses, "loaded").alias("status"),
            n_data.alias("data_lines"),
            n_valid.alias("good_lines"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    return (
        Workspace(spark, out_dir)
        .table("landed_manifest")
        .write(manifest.drop("is_read"))
    )


def dataset_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Store the content of each landed file, versioned by file name, and return the version history.

    A version stays readable through :func:`read_dataset` after its file has been replaced or removed.
    """
    workspace = Workspace(spark, out_dir)
    files = read_landed(spark, data_dir, landing_dir).withColumn(
        "text_digest", F.sha2("file_text", 256)
    )
    contents = workspace.ledger("dataset_contents").append_new(files, ["file_id"])
    return workspace.table("dataset_versions").write(version_history(contents))


def read_dataset(
    spark: SparkSession, out_dir: str, file_name: str, version_no: int | None = None
) -> DataFrame:
    """Read a stored dataset version (the latest by default), including its ``file_text``."""
    workspace = Workspace(spark, out_dir)
    name_filter = F.col("file_name") == file_name
    version_filter = (
        F.col("is_current") if version_no is None else F.col("version_no") == version_no
    )
    contents = (
        workspace.ledger("dataset_contents")
        .read()
        .where(name_filter)
        .select("file_id", "file_text")
    )
    return (
        workspace.table("dataset_versions")
        .read()
        .where(name_filter & version_filter)
        .join(contents, "file_id")
    )


def dataset_version_diff(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the bars added, removed or changed in each new version of a landed dataset."""
    return version_changes(filter_csv_files(read_landed(spark, data_dir, landing_dir)))
