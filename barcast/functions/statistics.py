"""Summary statistics, IQR outlier detection, drift detection and forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barcast.constants import DRIFT_STDDEV_THRESHOLD, IQR_MULTIPLIER

QUARTILES = (0.25, 0.5, 0.75)

# A KLL quantile sketch of this size keeps the rank error within about 0.3%.
SKETCH_SIZE = 1000


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def is_constant(value: Column, window: WindowSpec | None = None) -> Column:
    return _apply_window(F.min(value), window) == _apply_window(F.max(value), window)


def mean(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the mean. It is exact for a constant series, so rounding error is never mistaken for a change."""
    return F.when(
        is_constant(value, window), _apply_window(F.min(value), window).cast("double")
    ).otherwise(_apply_window(F.avg(value), window))


def sample_std(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly 0 for a constant series."""
    stddev = _apply_window(F.stddev_samp(value), window)
    return F.when(stddev.isNotNull() & is_constant(value, window), 0.0).otherwise(
        stddev
    )


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Linearly interpolate between ``lower`` and ``upper``. The result is exact if they are equal."""
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def quartiles_of_sorted(values: Column) -> Column:
    """Return the three linearly interpolated quartiles of a sorted array, or null if it is empty."""

    def quantile(probability: Column) -> Column:
        rank = probability * (F.size(values) - 1)
        lower, upper = (
            F.get(values, index.cast("int")) for index in (F.floor(rank), F.ceil(rank))
        )
        return interpolate(lower, upper, rank - F.floor(rank))

    return F.when(F.size(values) > 0, F.transform(F.lit(list(QUARTILES)), quantile))


def approx_quartiles(value: Column, sketch_size: int = SKETCH_SIZE) -> Column:
    """Approximate the three quartiles in fixed memory with a KLL sketch. Each result is one of the input values."""
    sketch = F.kll_sketch_agg_double(value.cast("double"), sketch_size)
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(QUARTILES))),
    )


def iqr_bounds(
    quartiles: Column, multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds (Tukey's fences) for a ``[Q1, Q2, Q3]`` array."""
    margin = multiplier * (quartiles[2] - quartiles[0])
    return quartiles[0] - margin, quartiles[2] + margin


def is_outlier(
    value: Column,
    quartiles: Column,
    multiplier: float = IQR_MULTIPLIER,
    tolerance: float = 0.0,
) -> Column:
    """Check whether ``value`` is more than ``tolerance`` outside the IQR bounds. Null inputs return false."""
    lower, upper = iqr_bounds(quartiles, multiplier)
    return F.coalesce(
        (value < lower - tolerance) | (value > upper + tolerance), F.lit(False)
    )


def has_drifted(
    observed: Column, expected: Column, stddev: Column, tolerance: float = 0.0
) -> Column:
    """Check whether two statistics differ by more than three standard deviations. Null if any input is null."""
    return F.abs(observed - expected) > DRIFT_STDDEV_THRESHOLD * stddev + tolerance


def mean_squared_error(actual: Column, forecast: Column) -> Column:
    return F.avg((actual - forecast) * (actual - forecast))


def mean_absolute_error(actual: Column, forecast: Column) -> Column:
    return F.avg(F.abs(actual - forecast))


def r_squared(actual: Column, forecast: Column) -> Column:
    """Compute the coefficient of determination, or null if ``actual`` has zero variance."""
    return F.when(
        ~is_constant(actual),
        1 - F.try_divide(mean_squared_error(actual, forecast), F.var_pop(actual)),
    )
