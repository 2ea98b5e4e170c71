"""Remove boilerplate lines, identified by the number of distinct sites they occur on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import (
    MaterializedTable,
    left_join_as_struct,
    temp_column_name,
    store,
    uses,
)

_WHITESPACE_CHARS = " \t\r\f\v"
_OCCURRENCE_KEY = ("id", "text_hash", "line_no")

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERROR_MARGIN = 6


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    keep_first: bool = False,
    precision: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    count_columns: tuple[str, str] = ("n_lines", "n_removed"),
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from every document.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace. Repetition within a single
    site does not make a line boilerplate. With ``keep_first``, each line is kept in the document with the smallest
    id that contains it, so a widely syndicated article is not lost entirely.

    Distinct sites are estimated with one HyperLogLog sketch of ``2 ** precision`` registers per line. Sketches are
    merged map-side, so even the most frequent line costs one sketch per task. Exact counts are only computed for
    lines whose estimate is too close to the threshold.

    Every row is returned with its text cleaned, including duplicates and rows with a null id. The original and
    removed line counts are written to ``count_columns``, overwriting any columns with those names. Blank lines are
    preserved. A null text stays null and has zero lines; a text with all lines removed becomes empty. Null sites
    count as one additional site. Texts are never truncated.
    """
    text = F.col(text_column)
    join_keys = {"id": F.col(id_column), "text_hash": F.xxhash64(text)}
    keyed_docs = docs.select(
        *(key.alias(name) for name, key in join_keys.items()),
        F.xxhash64(site_column).alias("site"),
        text.alias("text"),
    )
    lines = keyed_docs.select(
        *join_keys, "site", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed_line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    lines = store(
        lines.where(trimmed_line != "").select(
            *join_keys, "site", "line_no", F.xxhash64(trimmed_line).alias("line")
        )
    ).rows

    boilerplate = _find_boilerplate_lines(lines, min_sites, precision).attach_to(
        lines, "line", spread_by=_OCCURRENCE_KEY
    )
    if keep_first:
        boilerplate = boilerplate.where(~F.col("id").eqNullSafe(F.col("first_id")))
    removals = store(
        boilerplate.groupBy(*join_keys).agg(F.collect_set("line_no").alias("line_nos")),
        F.size("line_nos"),
    )

    removal_column = temp_column_name()
    joined = left_join_as_struct(docs, removals.lookup(), join_keys, removal_column)
    line_nos, (n_lines_column, n_removed_column) = (
        F.col(removal_column)["line_nos"],
        count_columns,
    )
    column_updates = {
        text_column: F.when(line_nos.isNull(), text).otherwise(
            _remove_lines(text, line_nos)
        ),
        n_lines_column: F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast(
            "long"
        ),
        n_removed_column: F.coalesce(F.array_size(line_nos), F.lit(0)).cast("long"),
    }
    return joined.withColumns(column_updates).drop(removal_column)


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> MaterializedTable:
    """Return the hash and smallest document id of each line that occurs on at least ``min_sites`` sites."""
    margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**precision)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision))
    line_stats = lines.groupBy("line").agg(
        estimate.alias("estimate"), F.min("id").alias("first_id"), uses()
    )
    candidates = store(line_stats.where(F.col("estimate") >= min_sites - margin))

    is_certain = F.col("estimate") > min_sites + margin
    borderline = candidates.where(~is_certain).attach_to(
        lines, "line", spread_by=_OCCURRENCE_KEY
    )
    exact_counts = borderline.groupBy("line", "first_id", "uses").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.where(F.col("sites") >= min_sites).drop("sites")
    return store(
        candidates.rows.where(is_certain).drop("estimate").unionByName(confirmed)
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Bind the split result to a lambda variable so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
