"""Data quality expectations: each column's value range and nullability, inferred from trusted data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.groups import Groups
from barcast.operators.reshape import aggregate_columns, explode_cases
from barcast.sources.landing import parse_bar_lines

_EXPECTATION_COLUMNS = ("expected_min", "expected_max", "required")


def learn_expectations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Infer one expectation per group and ``column_name`` that has data. Columns without nulls are required."""

    def build_expectation(column: str) -> dict[str, Column]:
        return {
            "expected_min": F.min(column).cast("double"),
            "expected_max": F.max(column).cast("double"),
            "required": F.count(column) == F.count("*"),
        }

    return aggregate_columns(df, keys, columns, build_expectation).where(
        F.col("expected_min").isNotNull()
    )


def check_expectations(
    bar_files: Groups, expectations_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the valid lines that violate their group's expectation, per file and ``column_name``.

    Expectations are joined at file level, before parsing, to avoid shuffling individual lines.
    """
    keys = bar_files.keys
    expectation_map = F.map_from_entries(
        F.collect_list(F.struct("column_name", F.struct(*_EXPECTATION_COLUMNS)))
    )
    group_expectations_df = expectations_df.groupBy(*keys).agg(
        *(
            F.try_element_at(expectation_map, F.lit(column)).alias(
                f"_expected_{column}"
            )
            for column in columns
        )
    )
    cases = {
        column: {
            "value": F.col(column).cast("double"),
            "expected": F.col(f"_expected_{column}"),
        }
        for column in columns
    }
    value = F.col("value")
    below_count = F.count_if(value < F.col("expected_min"))
    above_count = F.count_if(value > F.col("expected_max"))
    missing_count = F.count_if(value.isNull())
    return (
        parse_bar_lines(bar_files.join(group_expectations_df).rows)
        .where("is_good")
        .select("file_id", *keys, explode_cases("column_name", cases))
        .where(F.col("expected").isNotNull())
        .select("file_id", "column_name", *keys, "expected.*", value)
        .groupBy("file_id", "column_name", *keys, *_EXPECTATION_COLUMNS)
        .agg(
            below_count.alias("below_count"),
            above_count.alias("above_count"),
            missing_count.alias("missing_count"),
            (
                (below_count + above_count == 0)
                & ~(F.col("required") & (missing_count > 0))
            ).alias("passed"),
        )
    )
