"""Operator unit tests and property-based comparisons with pandas, covering small and large groups."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.functions.scaling import bin_index
from barcast.operators import broadcast, cleaning, groups, profiling, scaling, windows
from barcast.operators.groups import Groups, Quartiles, lookup
from barcast.operators.schemas import compare_schemas, schema_to_rows
from barcast.operators.series import Series
from barcast.operators.splitting import split_in_order
from barcast.session import create_small_dataframe
from barcast.sources.tables import read_table
from tests.support import assert_same_rows, index_by_key, limit_group_rows

VALUES = st.one_of(
    st.none(), st.sampled_from([0.0, -0.0, 0.1]), st.floats(-1e6, 1e6, width=32)
)
KEYED_VALUES = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", None, "cold"]), VALUES),
    min_size=20,
    max_size=90,
)


def make_keyed_df(spark, keyed_cells):
    return create_small_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(keyed_cells)],
        "at long, key string, v double",
    )


def make_series(spark, values):
    return Series.ordered(
        make_keyed_df(spark, [("S", value) for value in values]), ["key"], ["at"]
    )


def collect_values(series):
    return [row.v for row in series.rows.orderBy("at").collect()]


def assert_series_operators_match_pandas(spark, keyed_cells):
    series = Series.ordered(make_keyed_df(spark, keyed_cells), ["key"], ["at"])
    assert series.large is not None
    result = (
        series.with_last_known(filled=F.col("v"))
        .with_earlier_max(peak=F.col("v"))
        .with_aggregates(quartiles=Quartiles(F.col("filled")), total=F.count("v"))
        .where(F.col("at") % 3 > 0)
        .numbered()
    )
    actual = result.rows.select(
        "*", *(F.col("quartiles")[i].alias(f"q{i}") for i in range(3))
    ).orderBy("at")

    pdf = pd.DataFrame(keyed_cells, columns=["key", "v"]).astype(
        {"key": str, "v": float}
    )
    pdf["filled"], pdf["total"] = pdf.groupby("key").v.ffill(), pdf.groupby(
        "key"
    ).v.transform("count")
    pdf["peak"] = pdf.groupby("key").v.transform(
        lambda values: values.cummax().ffill().shift()
    )
    for i in range(3):
        pdf[f"q{i}"] = pdf.groupby("key").filled.transform("quantile", (i + 1) / 4)
    pdf = pdf[pdf.index % 3 > 0].reset_index(drop=True)
    pdf["pos"], pdf["size"] = pdf.groupby("key").cumcount(), pdf.groupby(
        "key"
    ).v.transform("size")
    expected = pdf.drop(columns="key")
    pd.testing.assert_frame_equal(
        actual.toArrow().to_pandas()[expected.columns], expected, rtol=1e-12
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(keyed_cells=KEYED_VALUES)
@example(
    keyed_cells=[(None, 1.0)]
    + [(None, None)] * 60
    + [("hot", None)] * 9
    + [("cold", 2.0)]
)
def test_series_operators_match_pandas(spark, keyed_cells):
    with limit_group_rows(spark, 5):
        assert_series_operators_match_pandas(spark, keyed_cells)


def test_series_operators_work_without_large_key_list_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", 1)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_ROWS", 1)
    keyed_cells = [
        (("a", "b", None)[i % 3], None if i % 7 < 4 else i * 7 % 11 / 2)
        for i in range(90)
    ]
    with limit_group_rows(spark, 5):
        assert_series_operators_match_pandas(
            spark, [*keyed_cells, ("short", 1.0), ("short", None)]
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join_on_skewed_keys(spark, how):
    df = make_keyed_df(
        spark,
        [
            (key, 0.0)
            for key in ["hot"] * 20 + [None] * 20 + ["lone"] * 20 + ["cold", "rare"]
        ],
    )
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
        "key string, code long",
    )
    with limit_group_rows(spark, 5):
        assert_same_rows(
            lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("length", "block_rows"), [(1, 4), (2, 1), (9, 4), (10, 10), (50, 16)]
)
def test_windows_preserve_null_positions_across_blocks(spark, length, block_rows):
    values = [None if i % 20 == 3 else float(i) for i in range(55)]
    df = make_series(spark, values).numbered().rows
    for shift in (0, 1):
        features_df = windows.with_features(
            df, ["key"], "v", length, bool(shift), block_rows
        )
        expected = {
            pos - shift: values[pos - length : pos] for pos in range(length, 55 + shift)
        }
        assert {
            pos: row["features"]
            for pos, row in index_by_key(features_df, "pos").items()
        } == expected

    segments = (
        windows.pack_segments(df, ["key"], "v", length=length, block_rows=block_rows)
        .orderBy("block_no")
        .collect()
    )
    sliding_windows = [
        row["values"][i : i + length + 1]
        for row in segments
        for i in range(len(row["values"]) - length)
    ]
    assert sliding_windows == [values[i : i + length + 1] for i in range(55 - length)]


def test_lag_and_lead_cross_block_boundaries(spark):
    df = make_series(spark, [1.0, 2.0, None, 4.0, 5.0]).numbered().rows
    actual = (
        windows.with_lag_and_lead(df, ["key"], ["v"], block_rows=2)
        .orderBy("pos")
        .collect()
    )
    assert [row.previous_v for row in actual] == [None, 1.0, 2.0, None, 4.0]
    assert [row.next_v for row in actual] == [2.0, None, 4.0, 5.0, None]


def test_split_sizes_are_rounded_down_from_doubles(spark):
    expected = {
        1: (0, 0, 1),
        3: (2, 0, 1),
        90: (62, 10, 18),
        251: (175, 25, 51),
        720: (503, 73, 144),
    }
    df = create_small_dataframe(
        spark,
        [(size, i) for size in expected for i in range(size)],
        "key long, at long",
    )
    split_df = split_in_order(Series.ordered(df, ["key"], ["at"])).rows
    sizes = (
        split_df.groupBy("key")
        .pivot("split_name", ["train", "eval", "test"])
        .count()
        .fillna(0)
    )
    assert {row[0]: row[1:] for row in sizes.collect()} == expected


def test_split_rejects_out_of_order_boundaries(spark):
    with pytest.raises(ValueError, match="train_end <= eval_end"):
        split_in_order(make_series(spark, [1.0]), train_end=0.9)


def test_forward_fill_propagates_last_value_without_interpolating(spark):
    filled = cleaning.fill_forward(
        make_series(spark, [None, 100.0, None, 300.0]), ["v"]
    )
    assert (
        collect_values(filled)
        == collect_values(cleaning.fill_forward(filled, ["v"]))
        == [None, 100.0, 100.0, 300.0]
    )


@pytest.mark.parametrize(
    ("values", "dropped"),
    [
        ([100.0, 200.0, 10000.0], []),
        ([1.0, 2.0, 3.0, 4.0, 7.0, None], []),
        ([1.0, 2.0, 3.0, 4.0, 7.5, None], [7.5]),
        ([None, None], []),
    ],
)
def test_drop_outliers_removes_only_values_strictly_outside_iqr_bounds(
    spark, values, dropped
):
    filtered = cleaning.drop_outliers(make_series(spark, values), ["v"])
    assert collect_values(filtered) == [
        value for value in values if value not in dropped
    ]


def test_describe_defaults_to_numeric_columns(spark):
    stats = index_by_key(
        profiling.describe(make_series(spark, [100.0, 200.0, None])), "column_name"
    )
    assert stats.keys() == {"at", "v"}
    stat_names = (
        "value_count",
        "mean_value",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )
    assert [stats["v"][name] for name in stat_names] == [
        2,
        150,
        100,
        125,
        150,
        175,
        200,
    ]
    assert stats["v"]["std_value"] == pytest.approx(math.sqrt(5000))


def test_last_bin_includes_upper_bound(spark):
    df = make_keyed_df(
        spark, [("S", value) for value in (-1.0, 0.0, 1.0, 2.0, 3.0, 4.0, None)]
    )
    binned = df.withColumns(
        {"scaler_min": F.lit(0.0), "scaler_max": F.lit(3.0)}
    ).select(bin_index(F.col("v"), 3))
    assert [row[0] for row in binned.collect()] == [-1, 0, 1, 2, 2, 3, None]


def test_inverse_scaling_restores_original_values(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, "price_bars").withColumn(
        "volume", F.col("volume").cast("double")
    )
    scalers = scaling.fit_scalers(bars, ["symbol"], VALUE_COLUMNS)
    scaled = scaling.apply_scalers(Groups.of(bars, ["symbol"]), scalers, VALUE_COLUMNS)
    bounds = index_by_key(
        scaled.aggregate(low=F.min("open_price"), high=F.max("open_price")), "symbol"
    )
    assert [
        (bounds[symbol]["low"], bounds[symbol]["high"]) for symbol in ("ALFA", "FLAT")
    ] == [(0, 1), (0, 0)]
    assert_same_rows(
        scaling.invert_scalers(scaled, scalers, VALUE_COLUMNS).rows.select(
            bars.columns
        ),
        bars,
    )


def test_compare_schemas_reports_missing_columns_and_type_mismatches(spark):
    actual_schema = schema_to_rows(make_keyed_df(spark, [("S", 1.0)]))
    mismatches = compare_schemas(
        actual_schema, [], {"at": "bigint", "v": "string", "day": "date"}
    )
    assert sorted(mismatches.collect()) == [
        ("day", "missing_column", "date", None),
        ("v", "type_mismatch", "string", "double"),
    ]
