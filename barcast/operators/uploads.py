"""Forecast requests: validating uploaded files and generating forecasts from them.

Each upload is one row. All operations work on arrays within that row, which keeps uploads isolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.functions.cells import is_csv, is_missing, parse_cell
from barcast.functions.labels import first_matching_label
from barcast.functions.linear import predict_at_offset, scaled_forecast
from barcast.functions.scaling import scale, unscale
from barcast.operators.groups import lookup
from barcast.operators.reshape import with_computed
from barcast.session import shuffle_partition_count
from barcast.sources.csv_text import FILE_COST, text_to_lines, spread

# Rejection reasons, in validation order, and their user-facing messages.
REJECTION_MESSAGES = {
    "no_file": "The request has no file.",
    "no_name": "The file has no name.",
    "not_csv": "Only .csv files are read.",
    "no_model": "There is no production model for this symbol.",
    "bad_content": "Every line needs as many cells as the header, each a number or missing.",
    "too_short": f"A forecast needs more than {WINDOW_LENGTH} values.",
}

_WINDOWS_PER_SLICE = 64


def _is_invalid_number(cell: Column) -> Column:
    return ~is_missing(cell) & parse_cell(cell, "double").isNull()


def _window_starts(step: int = 1) -> Column:
    """Return the start indexes of the windows in ``scaled`` that are followed by at least one value."""
    return F.sequence(F.lit(0), F.size("scaled") - WINDOW_LENGTH - 1, F.lit(step))


def flatten_cells(uploads_df: DataFrame) -> DataFrame:
    """Return one row per data cell of each CSV upload, numbered in row-major order."""
    csv_df = uploads_df.where(
        is_csv(F.col("file_name")) & F.col("file_text").isNotNull()
    )

    def parse_line(line: Column, line_index: Column) -> Column:
        def build_cell_struct(text: Column, column_index: Column) -> Column:
            return F.struct(
                (line_index + 1).alias("line_no"),
                column_index.alias("place"),
                text.alias("text"),
            )

        return F.when(line != "", F.transform(F.split(line, ","), build_cell_struct))

    files_df = with_computed(
        spread(csv_df.select("upload_id", "file_text"), "upload_id"),
        lines=F.array_compact(
            F.transform(text_to_lines(F.col("file_text")), parse_line)
        ),
    )
    data_cells = F.posexplode(F.flatten(F.slice("lines", 2, F.size("lines")))).alias(
        "pos", "cell"
    )
    cells_df = with_computed(files_df, header=F.get("lines", 0)["text"]).select(
        "upload_id", "header", data_cells
    )
    text = F.col("cell.text")
    state_conditions = {"missing": is_missing(text), "junk": _is_invalid_number(text)}
    return cells_df.select(
        "upload_id",
        F.col("pos").cast("long"),
        F.col("cell.line_no").cast("long").alias("line_no"),
        F.get("header", F.col("cell.place")).alias("column_name"),
        first_matching_label(state_conditions, "number").alias("cell_state"),
        parse_cell(text, "double").alias("cell_value"),
    )


def validate_uploads(uploads_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Join each upload to its symbol's model and add its validation ``status`` and ``scaled`` series.

    The status is ``ok`` or a key of ``REJECTION_MESSAGES``. The header is dropped regardless of its content,
    and the remaining cells form the series in row-major order.
    """
    requests_df = spread(
        lookup(uploads_df, models_df, ["symbol"], row_cost=FILE_COST), "upload_id"
    )
    non_empty_lines = F.array_remove(text_to_lines(F.col("file_text")), "")
    requests_df = with_computed(
        requests_df, lines=F.transform(non_empty_lines, lambda line: F.split(line, ","))
    )
    requests_df = with_computed(
        requests_df, cells=F.flatten(F.slice("lines", 2, F.size("lines")))
    )

    file_name = F.col("file_name")
    is_ragged = F.exists(
        "lines", lambda line: F.size(line) != F.size(F.get("lines", 0))
    )
    rejection_conditions = {
        "no_file": file_name.isNull() | F.col("file_text").isNull(),
        "no_name": file_name == "",
        "not_csv": ~is_csv(file_name),
        "no_model": F.col("scaler_min").isNull(),
        "bad_content": is_ragged | F.exists("cells", _is_invalid_number),
        "too_short": F.size("cells") <= WINDOW_LENGTH,
    }
    scaled = F.transform("cells", lambda cell: scale(parse_cell(cell, "double")))
    validated_df = with_computed(
        requests_df,
        status=first_matching_label(rejection_conditions, "ok"),
        scaled=scaled,
    )
    return validated_df.drop("file_text", "lines", "cells")


def refusals(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.where(F.col("status") != "ok")
    return rejected_df.select(
        "upload_id",
        "received_at",
        "symbol",
        "file_name",
        F.col("status").alias("reason"),
    )


def forecast_list() -> Column:
    """Return the linear model's forecasts for an accepted upload, one per value preceded by a full window."""
    forecasts = F.transform(
        _window_starts(),
        lambda start: unscale(predict_at_offset(F.col("scaled"), start)),
    )
    return F.when(F.col("status") == "ok", forecasts)


def upload_windows(validated_df: DataFrame, balanced: bool = False) -> DataFrame:
    """Return one row per accepted upload and ``pos`` preceded by a full window of scaled ``features``.

    ``balanced`` repartitions slices of the uploads evenly, for models with expensive inference.
    """
    slice_start = F.col("piece")
    window_start = F.col("start")
    slices_df = (
        validated_df.where(F.col("status") == "ok")
        .withColumn("piece", F.explode(_window_starts(_WINDOWS_PER_SLICE)))
        .withColumn(
            "scaled",
            F.slice("scaled", slice_start + 1, _WINDOWS_PER_SLICE + WINDOW_LENGTH),
        )
    )
    if balanced:
        slices_df = slices_df.repartition(
            shuffle_partition_count(validated_df), "upload_id", "piece"
        )
    return with_computed(
        slices_df.withColumn("start", F.explode(_window_starts())),
        pos=(slice_start + window_start + WINDOW_LENGTH).cast("long"),
        features=F.slice("scaled", window_start + 1, WINDOW_LENGTH),
    )


def forecast_rows(validated_df: DataFrame) -> DataFrame:
    """Return the forecasts of :func:`forecast_list` as one row per upload and series position."""
    forecast = unscale(scaled_forecast()).alias("forecast")
    return upload_windows(validated_df).select(
        "upload_id", "pos", "received_at", "model_id", forecast
    )
