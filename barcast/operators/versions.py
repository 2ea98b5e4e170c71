"""Version history and change detection, treating files with the same name as versions of one dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.functions.labels import first_matching_label
from barcast.operators.reshape import explode_cases
from barcast.operators.series import Series
from barcast.operators.windows import with_lag_and_lead
from barcast.sources.landing import parse_bar_lines


def _with_adjacent_versions(files_df: DataFrame, *compare_columns: str) -> DataFrame:
    versions_df = files_df.select("file_id", "file_name", "landed_at", *compare_columns)
    numbered = Series.ordered(
        versions_df, ["file_name"], ["landed_at", "file_id"]
    ).numbered()
    return with_lag_and_lead(
        numbered.rows, ["file_name"], ["file_id", "landed_at", *compare_columns]
    )


def version_history(files_df: DataFrame) -> DataFrame:
    """Return each file's version number, validity period and change type, detected by comparing ``text_digest``."""
    change_conditions = {
        "first": F.col("pos") == 0,
        "unchanged": F.col("text_digest") == F.col("previous_text_digest"),
    }
    return _with_adjacent_versions(files_df, "text_digest").select(
        "file_id",
        "file_name",
        (F.col("pos") + 1).alias("version_no"),
        F.col("landed_at").alias("valid_from"),
        F.col("next_landed_at").alias("valid_to"),
        F.col("next_file_id").isNull().alias("is_current"),
        first_matching_label(change_conditions, "changed").alias("change_kind"),
    )


def version_changes(bar_files_df: DataFrame) -> DataFrame:
    """Return the bars that each version of a bar file added, removed or changed relative to the previous version.

    Each file is parsed once. Its bars are the new side of its own diff and the old side of the next version's.
    """
    versions_df = (
        _with_adjacent_versions(bar_files_df)
        .where(F.col("size") > 1)
        .select(
            "file_id",
            F.col("previous_file_id").alias("before"),
            F.col("next_file_id").alias("after"),
        )
    )
    lines_df = parse_bar_lines(bar_files_df.join(versions_df, "file_id")).where(
        "is_good"
    )
    diff_sides = {
        "new": {"newer": F.col("file_id"), "older": F.col("before")},
        "old": {"newer": F.col("after"), "older": F.col("file_id")},
    }

    def get_last_bar(side: str) -> Column:
        line = F.struct("line_no", F.struct(*VALUE_COLUMNS).alias("bar"))
        return F.max(F.when(F.col("side") == side, line))["bar"].alias(side)

    old_bar, new_bar = F.col("old"), F.col("new")
    change_conditions = {
        "added": old_bar.isNull(),
        "removed": new_bar.isNull(),
        "changed": old_bar != new_bar,
    }
    return (
        lines_df.select(
            "line_no", "bar_date", *VALUE_COLUMNS, explode_cases("side", diff_sides)
        )
        .where(F.col("newer").isNotNull() & F.col("older").isNotNull())
        .groupBy("newer", "bar_date", "older")
        .agg(get_last_bar("old"), get_last_bar("new"))
        .select(
            F.col("newer").alias("file_id"),
            "bar_date",
            F.col("older").alias("previous_file_id"),
            first_matching_label(change_conditions).alias("change_kind"),
            old_bar["open_price"].alias("old_open"),
            new_bar["open_price"].alias("new_open"),
        )
        .where(F.col("change_kind").isNotNull())
    )
