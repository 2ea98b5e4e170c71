"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a single Parquet file or a directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barcast import filesystem
from barcast.sources.schemas import SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it through aggregates."""
    float_columns = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("double", "float")
    ]
    return df.withColumns(
        {name: F.nanvl(name, F.lit(None).cast(dtype)) for name, dtype in float_columns}
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its files."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and enforce its declared schema. Missing columns raise an error instead of being null-filled."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    raw_df = read_raw_table(spark, data_dir, name)
    if missing_columns := [
        column for column in expected_schema.names if column not in raw_df.columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    df = raw_df.select(expected_schema.names)
    # A second read repeats the file listing, so only do it when a type needs converting.
    schema_matches = df.schema.simpleString() == expected_schema.simpleString()
    return nan_to_null(
        df if schema_matches else spark.read.schema(expected_schema).parquet(path)
    )


def read_table_permissive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but for data quality jobs: missing columns and uncastable values become null."""
    raw_df = read_raw_table(spark, data_dir, name)
    cast_columns = (
        (F.col(field.name) if field.name in raw_df.columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    return nan_to_null(raw_df.select(*cast_columns))


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for new files, oldest first. Without ``files_per_batch``, batch size is unlimited."""
    # By default Spark skips new files with an mtime over a week older than the latest file's, as copies may have.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    if filesystem.is_file(spark, path):
        # The streaming file source accepts a directory or a glob pattern, but not a single file path.
        path = posixpath.join(data_dir, f"{{{name}.parquet}}")
    return nan_to_null(
        _file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(path)
    )
