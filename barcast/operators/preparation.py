"""Training data preprocessing shared by all forecasters, for any series with a ``price`` column.

The outlier bounds and the scaler are fitted on the train split only. Eval and test are neither filled nor
filtered, so they reflect the data the model will see at inference time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import OUTLIER_TOLERANCE, WINDOW_LENGTH
from barcast.functions.scaling import SCALER_COLUMNS, scale
from barcast.functions.splits import in_split, split_name, split_start
from barcast.operators.bars import latest_landed_opens
from barcast.operators.cleaning import drop_outliers, fill_forward, null_unless
from barcast.operators.series import Series


def clean(series: Series, tolerance: float = 0.0) -> Series:
    """Forward-fill prices over each entire series, then drop price outliers."""
    return drop_outliers(
        fill_forward(series, ["price"]), ["price"], tolerance=tolerance
    )


def with_scaler(series: Series, only: Column | None = None) -> Series:
    """Fit ``scaler_min`` and ``scaler_max`` on the rows matching ``only``, and add ``scaled`` to all rows."""
    fit_price = null_unless("price", only)
    with_range = series.with_aggregates(
        scaler_min=F.min(fit_price), scaler_max=F.max(fit_price)
    )
    return with_range.with_columns(scaled=scale(F.col("price")))


def split_and_fill(series: Series) -> Series:
    """Split chronologically and forward-fill prices in the train split."""
    # Train comes first, so filling the entire series gives the same train values and shares a pass with row numbering.
    numbered = series.numbered().with_last_known(_known=F.col("price"))
    with_splits = numbered.with_columns(
        split_name=split_name(F.col("pos"), F.col("size"))
    )
    filled_price = F.when(in_split("train"), F.col("_known")).otherwise(F.col("price"))
    return with_splits.with_columns(price=filled_price).drop("_known")


def clean_splits(series: Series) -> Series:
    """Split chronologically, then forward-fill the train split and drop its outliers."""
    return drop_outliers(split_and_fill(series), ["price"], only=in_split("train"))


def clean_train(series: Series) -> Series:
    """Return only the cleaned train split."""
    return drop_outliers(split_and_fill(series).where(in_split("train")), ["price"])


def scale_splits(cleaned: Series) -> Series:
    """Scale all splits by the train range, and make each split a separate series with contiguous positions."""
    # Rows were only dropped from train, which comes first, so there is no need to sort again by split.
    with_split_pos = cleaned.with_columns(
        _place=F.col("pos") - split_start(F.col("split_name"), F.col("size"))
    )
    renumbered = with_scaler(with_split_pos, only=in_split("train")).numbered()
    pos = F.when(in_split("train"), F.col("pos")).otherwise(F.col("_place"))
    return renumbered.with_columns(pos=pos).drop("_place", "size").by("split_name")


def prepare_splits(series: Series) -> Series:
    """Run all preprocessing steps: split, clean train, scale, and number the rows of each split."""
    return scale_splits(clean_splits(series))


def prepare_landed(lines_df: DataFrame, scalers_df: DataFrame | None = None) -> Series:
    """Clean and scale each symbol's landed daily open prices for retraining, without splitting.

    New scalers are fitted unless ``scalers_df`` provides stored ones. With one row per calendar day, every
    series fits in a task, so skew detection is skipped.
    """
    daily = clean(
        Series(("symbol",), latest_landed_opens(lines_df), order=("bar_date",)),
        tolerance=OUTLIER_TOLERANCE,
    )
    if scalers_df is None:
        return with_scaler(daily).numbered()
    return (
        daily.numbered()
        .join(scalers_df.select("symbol", *SCALER_COLUMNS))
        .with_columns(scaled=scale(F.col("price")))
    )


def extract_scalers(scaled_df: DataFrame) -> DataFrame:
    """Extract each symbol's scaler parameters from scaled rows, skipping symbols without a scaler."""
    return (
        scaled_df.select("symbol", *SCALER_COLUMNS)
        .where(F.col("scaler_min").isNotNull())
        .distinct()
    )


def scalers_with_windows(cleaned_df: DataFrame) -> DataFrame:
    """Return scalers for symbols with a full window. Forward fill leaves only leading nulls, so a count suffices."""
    counts_df = cleaned_df.groupBy("symbol", *SCALER_COLUMNS).agg(
        F.count("scaled").alias("values")
    )
    return counts_df.where(F.col("values") > WINDOW_LENGTH).drop("values")
