"""Resampling of raw events into regular time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.times import truncate_to_day, time_literal
from barcast.operators.reshape import explode_range
from barcast.operators.series import Series
from barcast.sinks.scratch import materialize


def hourly_series(events_df: DataFrame, leading_fraction: float = 1.0) -> Series:
    """Build an hourly series per ``event_type``, covering the first ``leading_fraction`` of the events' time span.

    Each hour's ``price`` is the value of its first event, or null if it has none. Events without a timestamp,
    a type or a finite value are ignored.
    """
    valid_df = events_df.where(
        F.col("ts").isNotNull()
        & F.col("event_type").isNotNull()
        & (F.abs("value") < float("inf"))
    )
    epoch_hour = F.unix_date(truncate_to_day("ts")).cast("long") * 24 + F.hour("ts")
    open_prices_df = materialize(
        valid_df.groupBy("event_type", epoch_hour.alias("hour_no")).agg(
            F.min(F.struct("ts", "event_id", "value"))["value"].alias("price")
        )
    )
    first_hour, last_hour = open_prices_df.agg(
        F.min("hour_no"), F.max("hour_no")
    ).first()
    if first_hour is None:
        first_hour, last_hour = 0, -1
    hour_count = int((last_hour - first_hour + 1) * leading_fraction)

    event_types_df = open_prices_df.select("event_type").distinct()
    hour_spine_df = explode_range(
        event_types_df, "hour_no", F.lit(first_hour), F.lit(first_hour + hour_count)
    )
    resampled_df = hour_spine_df.join(
        open_prices_df, ["event_type", "hour_no"], "left"
    ).select(
        "event_type",
        F.timestamp_add("HOUR", "hour_no", time_literal("1970-01-01")).alias(
            "hour_start"
        ),
        "price",
    )
    return Series.ordered(
        resampled_df,
        ["event_type"],
        ["hour_start"],
        census=event_types_df,
        row_cost=hour_count,
    )
