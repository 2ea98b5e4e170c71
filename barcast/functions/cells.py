"""Parse CSV cells and file names. Matching is case-sensitive and whitespace is not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values.
MISSING_VALUES = ("", "null", "NaN")

# Java's "$" also matches before a trailing newline, so the patterns are anchored with "\z".
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
}

# Cell types, ordered from narrowest to widest.
CELL_TYPES = tuple(_PATTERNS_BY_TYPE)


def is_missing(cell: Column) -> Column:
    return cell.isNull() | cell.isin(*MISSING_VALUES)


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as ``bigint``, ``double`` or ``date``, returning null if it is malformed."""
    return F.when(cell.rlike(_PATTERNS_BY_TYPE[data_type]), cell.try_cast(data_type))


def is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def extract_symbol(file_name: Column) -> Column:
    """Extract the ticker symbol: the part of the file name before the first underscore or dot."""
    return F.substring_index(F.substring_index(file_name, "_", 1), ".", 1)
