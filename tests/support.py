"""Test helpers for writing input tables, querying them with SQL and comparing results."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast import filesystem
from barcast.operators.groups import MAX_GROUP_ROWS_SETTING
from barcast.sources.schemas import SCHEMAS

# Group size limit that only the longer series in the edge-case tables exceed.
EDGE_CASE_GROUP_ROWS = 800

_START_TIME = time.time()


def add_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table. Modification times increase so streams read the files in order."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )
    os.utime(path, (_START_TIME + part_index, _START_TIME + part_index))


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        add_file(data_dir, table, rows)
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow_table(result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, *key: str) -> dict:
    """Index rows by key, asserting uniqueness. Single-column keys are scalars; composite keys are tuples."""
    rows = to_records(result)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual_table = _sort_table(_to_arrow_table(actual))
    expected_table = _sort_table(_to_arrow_table(expected))
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for name in expected_table.column_names:
        _assert_same_column(name, actual_table[name], expected_table[name])


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in table.schema
        if field.name not in float_cols and not field.type.num_fields
    ]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        return _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected)
        )
    assert actual.type == expected.type, f"{name} has another type"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-8, atol=1e-11, err_msg=name
        )
    else:
        differences = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert not differences, f"{name} differs: {differences[:5]}"
    return None


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_in(table: str, finished: bool = False) -> Iterator[None]:
    """Crash the enclosed job after it writes data to ``table``, committing that version only if ``finished``."""
    write_text = filesystem.write_text

    def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
        should_fail = f"/{table}/versions/" in path
        if finished or not should_fail:
            write_text(spark, path, text)
        if should_fail:
            raise Stopped(f"stopped in {table}")

    with mock.patch.object(filesystem, "write_text", failing_write_text), pytest.raises(
        Exception, match=f"stopped in {table}"
    ):
        yield


def limit_group_rows(spark: SparkSession, max_rows: int):
    """Temporarily treat groups with more than ``max_rows`` rows as too large for a single task."""
    return setting(spark, MAX_GROUP_ROWS_SETTING, max_rows)
