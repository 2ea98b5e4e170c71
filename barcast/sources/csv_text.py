"""Parse whole CSV files stored in a ``file_text`` column, each with its own header.

A leading byte-order mark is stripped, and lines end in LF or CRLF. Empty lines are numbered but otherwise
ignored. The first non-empty line is the header. Cells are split on every comma, with no quote handling or trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.reshape import with_computed
from barcast.session import input_file_count, shuffle_partition_count, task_slots

# Weight of a whole-file row relative to a regular row when sizing groups.
FILE_COST = 50


def text_to_lines(text: Column) -> Column:
    return F.split(F.regexp_replace(text, r"\A\ufeff", ""), r"\r?\n")


def spread(files_df: DataFrame, id_column: str) -> DataFrame:
    """Repartition by ``id_column`` to parallelize parsing if there are fewer input files than task slots."""
    if input_file_count(files_df) >= task_slots(files_df.sparkSession):
        return files_df
    return files_df.repartition(shuffle_partition_count(files_df), id_column)


def split_lines(files_df: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Explode each file into one row per line (at least one per file), keeping its other columns.

    Adds the ``header`` and ``cells`` arrays, a 1-based ``line_no``, ``raw_line``, and the flags ``is_header``,
    ``is_data`` and ``fits_header``. ``per_file_columns`` may reference ``header`` and are computed once per file.
    """
    text_df = with_computed(files_df, _lines=text_to_lines(F.col("file_text"))).drop(
        "file_text"
    )
    header_line_no = F.array_position(
        F.transform("_lines", lambda line: line != ""), True
    )
    text_df = with_computed(text_df, _header_no=header_line_no.cast("int"))
    text_df = with_computed(
        text_df, header=F.split(F.get("_lines", F.col("_header_no") - 1), ",")
    )
    if per_file_columns:
        text_df = with_computed(text_df, **per_file_columns)
    lines_df = text_df.select(
        "*", F.posexplode_outer("_lines").alias("_index", "raw_line")
    ).drop("_lines")
    line_no = F.col("_index").cast("long") + 1
    line_columns = {
        "line_no": line_no,
        "is_header": line_no == F.col("_header_no"),
        "is_data": (line_no > F.col("_header_no")) & (F.col("raw_line") != ""),
        "fits_header": F.size("cells") == F.size("header"),
    }
    return (
        with_computed(lines_df, cells=F.split("raw_line", ","))
        .withColumns(line_columns)
        .drop("_index", "_header_no")
    )
