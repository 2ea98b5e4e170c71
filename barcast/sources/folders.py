"""Read directories of raw files into the same layout as the ``landed_files`` and ``score_uploads`` tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import filesystem
from barcast.functions.times import to_utc_ntz
from barcast.session import create_small_dataframe

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``directory`` recursively into one row per file, including empty files. A rewritten file gets a new id."""
    return _as_landed_files(_read_binary_files(spark, [directory]))


def read_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read a subset of the paths returned by :func:`list_folder`, in the same format as :func:`read_folder`."""
    return _as_landed_files(
        _read_binary_files(
            spark, [_GLOB_METACHARACTER.sub(r"\\\g<0>", path) for path in paths]
        )
    )


def list_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``file_id``, ``landed_at`` and ``path`` of each file :func:`read_folder` reads, without opening it."""
    return _read_binary_files(spark, [directory]).select("file_id", "landed_at", "path")


def _read_binary_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    non_empty_df = spark.read.load(
        paths, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    metadata_columns = {
        "file_id": F.xxhash64("path", "modificationTime", "length"),
        "landed_at": to_utc_ntz(F.col("modificationTime")),
    }
    return non_empty_df.unionByName(_empty_files(non_empty_df)).withColumns(
        metadata_columns
    )


def _empty_files(non_empty_df: DataFrame) -> DataFrame:
    """Return a row per zero-byte file. Spark lists these but plans no task for them, so the scan omits them."""
    spark = non_empty_df.sparkSession
    listed_df = create_small_dataframe(
        spark,
        [(uri,) for uri in filesystem.list_input_files(non_empty_df)],
        "uri string",
    )
    empty_files = listed_df.join(
        non_empty_df.select(F.input_file_name().alias("uri")), "uri", "left_anti"
    ).collect()
    statuses = [filesystem.status(spark, unquote(row.uri)) for row in empty_files]
    return create_small_dataframe(spark, statuses, "path string, millis long").select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        F.lit(0).cast("long").alias("length"),
        F.lit(b"").alias("content"),
    )


def _as_landed_files(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "file_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        "landed_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )
