"""Pipeline steps shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import EVAL_END, IQR_MULTIPLIER, TRAIN_END
from barcast.functions.scaling import SCALER_COLUMNS
from barcast.functions.splits import SPLITS, in_split
from barcast.operators.bars import filter_time_range, price_series
from barcast.operators.drift import find_anomalies
from barcast.operators.groups import Groups
from barcast.operators.preparation import prepare_splits, extract_scalers
from barcast.operators.profiling import describe
from barcast.operators.schemas import compare_schemas, schema_to_rows
from barcast.operators.series import Series
from barcast.session import cached
from barcast.sinks.tables import VersionedTable
from barcast.sinks.workspace import Run, Workspace
from barcast.sources.landing import (
    bad_lines,
    filter_csv_files,
    good_lines,
    parse_bar_lines,
)
from barcast.sources.tables import read_table, read_raw_table

# Schema of the training data, which held-out data must also match.
TRAINING_SCHEMA = {"symbol": "string", "bar_time": "timestamp_ntz", "price": "double"}


def read_history(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Read the bars of all symbols from ``start`` (inclusive) to ``end`` (exclusive)."""
    return filter_time_range(read_table(spark, data_dir, "price_bars"), start, end)


def history_series(spark: SparkSession, data_dir: str, start: str, end: str) -> Series:
    """Return the open prices from :func:`read_history` as one series per symbol."""
    return price_series(read_history(spark, data_dir, start, end))


def store_splits(run: Run, bars: DataFrame, column: str = "open_price") -> DataFrame:
    """Prepare and store ``bars`` as the run's ``splits`` step. Each row includes its symbol's scaler."""
    return _store_prepared(run, lambda: price_series(bars, column), column)


def store_grouped_splits(run: Run, bars: DataFrame) -> Groups:
    """Like :func:`store_splits`, but grouped by symbol. Group sizes are computed once and reused by later steps."""
    series = price_series(bars)
    splits = _store_prepared(run, lambda: series, "open_price")
    return Groups.divided(splits, series.keys, series.large_keys, series.small_rows)


def _store_prepared(
    run: Run, get_series: Callable[[], Series], column: str
) -> DataFrame:
    def build_splits() -> DataFrame:
        df = prepare_splits(get_series()).rows
        return df.select(
            "bar_id",
            "symbol",
            "split_name",
            "pos",
            "bar_time",
            "price",
            "scaled",
            *SCALER_COLUMNS,
        )

    return run.step(
        "splits",
        build_splits,
        partition_by=["split_name"],
        parameters={
            "column": column,
            "train_end": TRAIN_END,
            "eval_end": EVAL_END,
            "fence_factor": IQR_MULTIPLIER,
        },
        metrics={f"{split}_rows": F.count_if(in_split(split)) for split in SPLITS},
    )


def store_scalers(run: Run, splits: DataFrame) -> DataFrame:
    """Store the scalers of the prepared ``splits`` in a separate table."""
    return run.step(
        "scalers",
        lambda: extract_scalers(splits.where(in_split("train") & (F.col("pos") == 0))),
    )


def training_profile(train: Groups, run_id: int) -> DataFrame:
    """Build one profile record per symbol, with the run id and the training data's schema and statistics."""
    dtypes = train.rows.select(*TRAINING_SCHEMA).dtypes
    statistics = describe(train, ["price"])
    return statistics.select(
        F.lit(run_id).cast("long").alias("run_id"),
        "symbol",
        F.struct(*(F.lit(dtype).alias(name) for name, dtype in dtypes)).alias("schema"),
        F.struct(*statistics.drop("symbol", "column_name").columns).alias("statistics"),
    )


def published_profile(
    workspace: Workspace, run_id: int
) -> tuple[dict[str, str], DataFrame]:
    """Read the column types and per-symbol statistics published by a profile run or a training run."""
    tables = [
        workspace.run(job, run_id).table("profile")
        for job in ("training_profile", "training")
    ]
    profile = next(filter(VersionedTable.exists, tables), tables[0]).read()
    schema_row = profile.select("schema.*").first()
    return schema_row.asDict() if schema_row else TRAINING_SCHEMA, profile.select(
        "symbol", "statistics.*"
    )


def schema_findings(
    spark: SparkSession, data_dir: str, expected: Mapping[str, str]
) -> DataFrame:
    """Report ``expected`` columns that are missing or have the wrong type in the raw price history, before casting."""
    raw_bars = (
        read_raw_table(spark, data_dir, "price_bars")
        .drop("price")
        .withColumnRenamed("open_price", "price")
    )
    return compare_schemas(schema_to_rows(raw_bars), [], expected)


def anomaly_findings(
    splits: Groups,
    mismatches: DataFrame,
    run_id: int,
    split: str = "eval",
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Report a run's anomalies for one held-out split. Schema ``mismatches`` are table-wide and have a null symbol."""
    findings = find_anomalies(splits, "price", split, baselines).unionByName(
        mismatches, allowMissingColumns=True
    )
    return findings.select(F.lit(run_id).cast("long").alias("run_id"), "*")


def quarantine(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Append the invalid parsed ``lines`` to the workspace's quarantine table and return the full table."""
    return workspace.ledger("landed_quarantine").append_new(
        bad_lines(lines), ["file_id", "line_no"]
    )


def ingest_new_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Incrementally load new files into the workspace's bar table and return the full table.

    The bars are written last, so any file in that table has already had its invalid lines quarantined.
    """
    bar_table = workspace.ledger("landed_bars")
    with cached(
        parse_bar_lines(bar_table.unseen(filter_csv_files(files), ["file_id"]))
    ) as lines:
        quarantine(lines, workspace)
        bar_table.append(good_lines(lines))
    return bar_table.read()
