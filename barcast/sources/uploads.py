"""Read forecast requests from a table or a directory of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.cells import extract_symbol
from barcast.sources.folders import read_folder
from barcast.sources.tables import read_table


def as_uploads(files_df: DataFrame) -> DataFrame:
    """Convert file records to forecast requests, extracting the symbol from each file name."""
    return files_df.select(
        F.col("file_id").alias("upload_id"),
        F.col("landed_at").alias("received_at"),
        extract_symbol(F.col("file_name")).alias("symbol"),
        "file_name",
        "file_text",
    )


def read_uploads(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Read the files in ``upload_dir`` if given, otherwise the ``score_uploads`` table."""
    if upload_dir:
        return as_uploads(read_folder(spark, upload_dir))
    return read_table(spark, data_dir, "score_uploads")
