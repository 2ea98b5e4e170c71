"""Forecasts of linear models that are stored as columns: an intercept, an array of weights and a scaler.

Every forecast is null if a value of its window is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.constants import WINDOW_LENGTH
from barcast.functions.scaling import unscale


def _total(terms: Column | str) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _pairwise_sum(terms: list[str]) -> str:
    half = len(terms) // 2
    return (
        f"({_pairwise_sum(terms[:half])} + {_pairwise_sum(terms[half:])})"
        if half
        else terms[0]
    )


def _linear_combination(base: Column, weights: str, origin: str) -> Column:
    """``base`` plus the ``weights`` times the row's ``features``, each measured from ``origin``.

    Written out, the sum is compiled, where a lambda would be interpreted. But whole-stage code generation
    would put it in a method too large for the JVM's compiler, and the fold over ``base`` keeps it out of that.
    """
    terms = [
        f"get({weights}, {at}) * (get(features, {at}) - {origin})"
        for at in range(WINDOW_LENGTH)
    ]
    return _total(F.array(base)) + F.expr(_pairwise_sum(terms))


def scaled_forecast(intercept: str = "intercept", weights: str = "weights") -> Column:
    """A model's output for ``features`` that are already scaled."""
    return _linear_combination(F.col(intercept), weights, origin="0")


def price_forecast(intercept: str = "intercept", weights: str = "weights") -> Column:
    """A model's forecast for ``features`` that are prices. Scaling and its inverse cancel inside the sum."""
    return _linear_combination(unscale(F.col(intercept)), weights, origin="scaler_min")


def price_intercept() -> Column:
    """The intercept with which a model's weights forecast from prices directly, without its scaler."""
    return unscale(F.col("intercept")) - F.col("scaler_min") * _total("weights")


def predict_at_offset(scaled: Column, start: Column) -> Column:
    """A model's output for the window from index ``start`` of a longer array, for use inside lambdas."""
    terms = F.transform(
        "weights", lambda weight, index: weight * F.get(scaled, start + index)
    )
    return F.col("intercept") + _total(terms)


def recursive_forecast(scaled: Column, steps: int) -> Column:
    """An array of ``steps`` outputs after one window, each of which joins the window for the next."""
    if steps < 1:
        raise ValueError("a forecast needs at least one step")
    extended = F.aggregate(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        scaled.cast("array<double>"),
        lambda values, step: F.concat(values, F.array(predict_at_offset(values, step))),
    )
    return F.slice(extended, -steps, steps)
