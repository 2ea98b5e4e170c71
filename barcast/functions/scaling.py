"""Min-max scaling, inverse scaling and equal-width binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.constants import HISTOGRAM_BINS

SCALER_COLUMNS = ("scaler_min", "scaler_max")


def span(low: str = "scaler_min", high: str = "scaler_max") -> Column:
    """Return ``high - low``, or 1 if they are equal, so that a constant series scales to 0."""
    return F.when(F.col(high) == F.col(low), 1.0).otherwise(F.col(high) - F.col(low))


def scale(value: Column, low: str = "scaler_min", high: str = "scaler_max") -> Column:
    """Min-max scale ``value`` to [0, 1] using the ``low`` and ``high`` columns. Out-of-range values are not clipped."""
    return (value - F.col(low)) / span(low, high)


def unscale(
    scaled: Column, low: str = "scaler_min", high: str = "scaler_max"
) -> Column:
    """Apply the inverse of :func:`scale`."""
    return F.col(low) + span(low, high) * scaled


def bin_index(
    value: Column,
    num_bins: int = HISTOGRAM_BINS,
    low: str = "scaler_min",
    high: str = "scaler_max",
) -> Column:
    """Return the zero-based equal-width bin of ``value``: -1 below the range and ``num_bins`` above it.

    The last bin includes its upper bound.
    """
    lower, upper = F.col(low), F.col(high)
    return (
        F.when(value < lower, -1)
        .when(value > upper, num_bins)
        .when(value == lower, 0)
        .when(
            value <= upper,
            F.least(
                F.floor(num_bins * (value - lower) / span(low, high)),
                F.lit(num_bins - 1),
            ),
        )
        .cast("int")
    )
