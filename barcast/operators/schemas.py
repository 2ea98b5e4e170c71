"""Schema inference from CSV text and validation against the expected training schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.cells import CELL_TYPES, is_missing, parse_cell
from barcast.functions.labels import first_matching_label
from barcast.operators.reshape import explode_cases, with_computed
from barcast.session import create_small_dataframe
from barcast.sources.csv_text import split_lines


def schema_to_rows(df: DataFrame) -> DataFrame:
    """Return a DataFrame's schema as one row per column, in the format used by :func:`infer_schemas`."""
    columns = [(column_no, *column) for column_no, column in enumerate(df.dtypes, 1)]
    return create_small_dataframe(
        df.sparkSession, columns, "column_no int, column_name string, data_type string"
    )


def infer_schemas(files_df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per header column of each file, with the narrowest type that fits all its values.

    Lines whose cell count differs from the header's are skipped. A file with such lines, or without a header,
    also gets one row with a null ``column_no``, so that every file appears in the result.
    """
    lines_df = split_lines(files_df.select(id_column, "file_text"))
    eligible_cells = F.when(
        F.col("is_header") | (F.col("is_data") & F.col("fits_header")), F.col("cells")
    )
    cells_df = lines_df.select(
        id_column,
        "header",
        "is_header",
        F.posexplode_outer(eligible_cells).alias("index", "cell"),
    )
    cell = F.col("cell")
    kind_conditions = {
        "header": F.col("is_header"),
        "missing": is_missing(cell),
        **{
            data_type: parse_cell(cell, data_type).isNotNull()
            for data_type in CELL_TYPES
        },
    }

    def count_cells(*kinds: str) -> Column:
        return F.count_if(F.col("kind").isin(*kinds))

    value_count = count_cells(*CELL_TYPES, "string")
    type_conditions = {
        "empty": value_count == 0,
        "bigint": value_count == count_cells("bigint"),
        "double": value_count == count_cells("bigint", "double"),
        "date": value_count == count_cells("date"),
    }
    return (
        with_computed(cells_df, kind=first_matching_label(kind_conditions, "string"))
        .groupBy(
            id_column,
            (F.col("index") + 1).alias("column_no"),
            F.get("header", "index").alias("column_name"),
        )
        .agg(
            first_matching_label(type_conditions, "string").alias("data_type"),
            value_count.alias("value_count"),
            count_cells("missing").alias("missing_count"),
        )
    )


def compare_schemas(
    schemas_df: DataFrame, keys: Sequence[str], expected: Mapping[str, str]
) -> DataFrame:
    """Return the ``expected`` columns that are missing from a schema or have a different type.

    Extra columns do not affect training and are not reported, nor are empty columns. If a column name is
    duplicated, the first occurrence is used.
    """

    def get_found_type(name: str) -> Column:
        return F.min_by(
            "data_type", F.when(F.col("column_name") == name, F.col("column_no"))
        )

    found_types_df = schemas_df.groupBy(*keys).agg(
        F.array(*map(get_found_type, expected)).alias("found")
    )
    cases = {
        name: {"expected_type": F.lit(data_type), "found_type": F.col("found")[index]}
        for index, (name, data_type) in enumerate(expected.items())
    }
    violations = {
        "missing_column": F.col("found_type").isNull(),
        "type_mismatch": ~F.col("found_type").isin(F.col("expected_type"), "empty"),
    }
    return (
        found_types_df.select(*keys, explode_cases("column_name", cases))
        .select(
            *keys,
            "column_name",
            first_matching_label(violations).alias("kind"),
            "expected_type",
            "found_type",
        )
        .where(F.col("kind").isNotNull())
    )
