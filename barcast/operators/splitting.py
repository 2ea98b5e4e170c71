"""Train/eval/test splitting of series, and content hashing to compare splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import EVAL_END, TRAIN_END
from barcast.functions.splits import split_name, split_start
from barcast.operators.series import Series


def split_in_order(
    series: Series, train_end: float = TRAIN_END, eval_end: float = EVAL_END
) -> Series:
    """Number the rows of each series and set ``split_name``: train first, then eval, then test."""
    return series.numbered().with_columns(
        split_name=split_name(F.col("pos"), F.col("size"), train_end, eval_end)
    )


def split_at_random(
    df: DataFrame, keys: Sequence[str], id_column: str, seed: int = 0
) -> Series:
    """Split each group in exact proportions, ordering by a hash of ``id_column`` so the split is reproducible."""
    hashed_df = df.withColumn("_draw", F.xxhash64(F.lit(seed), id_column))
    return split_in_order(Series.ordered(hashed_df, keys, ["_draw", id_column])).drop(
        "_draw", "pos", "size"
    )


def separate_splits(
    series: Series, train_end: float = TRAIN_END, eval_end: float = EVAL_END
) -> Series:
    """Like :func:`split_in_order`, but with ``pos`` relative to the start of each split."""
    numbered = split_in_order(series, train_end, eval_end)
    split_offset = split_start(F.col("split_name"), F.col("size"), train_end, eval_end)
    return numbered.with_columns(pos=F.col("pos") - split_offset).drop("size")


def content_digest(*columns: str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent digest of 64 hex digits.

    Row hashes are summed because XOR would cancel out duplicate rows. Spark's hash skips nulls, so a null
    indicator is hashed with each column.
    """
    hash_inputs = [
        expr for column in columns for expr in (F.col(column).isNull(), F.col(column))
    ]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28, 0)"))
        for seed in (1, 2)
    )
    return F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
