"""Read landed bar files and parse their lines into typed bars or rejected records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.constants import BAR_FILE_HEADER, PRICE_COLUMNS, VALUE_COLUMNS
from barcast.functions.cells import is_csv, is_missing, parse_cell, extract_symbol
from barcast.functions.labels import first_matching_label
from barcast.operators.reshape import with_computed
from barcast.sources.csv_text import split_lines, spread
from barcast.sources.folders import read_folder
from barcast.sources.tables import read_table


def read_landed(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read the files in ``landing_dir`` if given, otherwise the ``landed_files`` table."""
    return (
        read_folder(spark, landing_dir)
        if landing_dir
        else read_table(spark, data_dir, "landed_files")
    )


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only CSV files and add the ``symbol`` extracted from each file name."""
    return files_df.where(is_csv(F.col("file_name"))).withColumn(
        "symbol", extract_symbol(F.col("file_name"))
    )


def parse_bar_lines(files_df: DataFrame) -> DataFrame:
    """Parse every line into typed bar columns, matching cells by header name.

    Valid data lines are flagged ``is_good``; invalid ones keep their ``raw_line`` and a rejection ``reason``. Missing
    columns are null.
    """
    column_types = dict(BAR_FILE_HEADER.values())
    header_indexes = {
        f"_{column}_place": F.array_position("header", name).cast("int") - 1
        for name, (column, _) in BAR_FILE_HEADER.items()
    }

    def get_cell(column: str) -> Column:
        return F.get("cells", F.col(f"_{column}_place"))

    def is_malformed(column: str) -> Column:
        return F.col(column).isNull() & ~is_missing(get_cell(column))

    lines_df = split_lines(spread(files_df, "file_id"), **header_indexes)
    parsed_df = with_computed(
        lines_df,
        **{
            column: parse_cell(get_cell(column), dtype)
            for column, dtype in column_types.items()
        },
    )
    rejection_rules = {
        "cell_count": ~F.col("fits_header"),
        "bad_date": F.col("bar_date").isNull(),
        "bad_price": reduce(or_, map(is_malformed, PRICE_COLUMNS)),
        "bad_volume": is_malformed("volume"),
    }
    return (
        parsed_df.withColumn(
            "reason", F.when(F.col("is_data"), first_matching_label(rejection_rules))
        )
        .withColumn("is_good", F.col("is_data") & F.col("reason").isNull())
        .withColumn("raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line")))
        .drop("header", "cells", "is_header", "fits_header", *header_indexes)
    )


def good_lines(lines_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines as bars."""
    return lines_df.where("is_good").select(
        "file_id", "line_no", "symbol", "bar_date", *VALUE_COLUMNS, "landed_at"
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected data lines with their raw text and rejection reason."""
    return lines_df.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "file_name", "reason", "raw_line"
    )


def landed_bars(files_df: DataFrame) -> DataFrame:
    """Return the valid bars from all CSV files in ``files_df``, without deduplicating dates."""
    return good_lines(parse_bar_lines(filter_csv_files(files_df)))
