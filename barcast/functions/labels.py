"""Build label columns from named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    labels = (F.when(condition, label) for label, condition in rules.items())
    return F.coalesce(*labels, F.lit(default).cast("string"))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in rules.items())
    )


def map_label(label: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``label`` in ``mapping``, returning null if it is not found."""
    return F.coalesce(*(F.when(label == key, value) for key, value in mapping.items()))
