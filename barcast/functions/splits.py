"""Assign the rows of a series to train, eval and test splits by position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.constants import EVAL_END, TRAIN_END

SPLITS = ("train", "eval", "test")


def fraction_to_row_count(row_count: Column, fraction: float) -> Column:
    """Return ``floor(row_count * fraction)`` in double precision, so 0.7 of 90 rows is 62, not 63."""
    return F.floor(row_count.cast("double") * float(fraction))


def split_name(
    pos: Column,
    row_count: Column,
    train_end: float = TRAIN_END,
    eval_end: float = EVAL_END,
) -> Column:
    """Return the split for the zero-based position ``pos`` in a series of ``row_count`` rows."""
    if not 0 <= train_end <= eval_end <= 1:
        raise ValueError(
            "the splits must end at shares with 0 <= train_end <= eval_end <= 1"
        )
    return (
        F.when(pos < fraction_to_row_count(row_count, train_end), "train")
        .when(pos < fraction_to_row_count(row_count, eval_end), "eval")
        .otherwise("test")
    )


def split_start(
    split: Column,
    row_count: Column,
    train_end: float = TRAIN_END,
    eval_end: float = EVAL_END,
) -> Column:
    """Return the start position of ``split``."""
    return (
        F.when(split == "eval", fraction_to_row_count(row_count, train_end))
        .when(split == "test", fraction_to_row_count(row_count, eval_end))
        .otherwise(0)
    )


def in_split(*splits: str) -> Column:
    return F.col("split_name").isin(*splits)
