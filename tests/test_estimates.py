"""Tests for the guarantees of jobs that return approximations, random splits or digests."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from barcast.plans import cleaning, profiles, splits
from barcast.plans.shared_sql import BARS, SPLIT_BARS, unpivot_values
from barcast.sinks.workspace import Workspace
from tests.market import WEEKDAYS, bar, numbered
from tests.support import (
    add_file,
    assert_same_rows,
    index_by_key,
    to_records,
    run_sql,
    write_tables,
)


def load_sorted_values(data_dir, query, *key_cols):
    rows = index_by_key(run_sql(data_dir, query), *key_cols)
    return {
        key: np.sort([value for value in row["cells"] if value is not None])
        for key, row in rows.items()
    }


def assert_quantile_within_rank_tolerance(estimate, values, quantile):
    if not len(values):
        assert estimate is None
        return
    max_rank = len(values) - 1
    assert (
        values[math.floor((quantile - 0.01) * max_rank)]
        <= estimate
        <= values[math.ceil((quantile + 0.01) * max_rank)]
    )


def assert_exact_stats(row, values):
    min_max = (values[0], values[-1]) if len(values) else (None, None)
    assert (row["value_count"], row["min_value"], row["max_value"]) == (
        len(values),
        *min_max,
    )


def test_approx_profile(spark, data_dir):
    key_cols = ("bar_year", "column_name")
    results = index_by_key(profiles.approx_profile(spark, data_dir), *key_cols)
    query = f"""
        SELECT year(bar_time) AS bar_year, column_name, list(observed) AS cells FROM {unpivot_values(BARS)} GROUP BY ALL"""
    expected = load_sorted_values(data_dir, query, *key_cols)

    assert results.keys() == expected.keys()
    for key, values in expected.items():
        row = results[key]
        distinct_count = len(set(values))
        assert_exact_stats(row, values)
        assert abs(row["distinct_count"] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        for quartile in (1, 2, 3):
            assert_quantile_within_rank_tolerance(
                row[f"q{quartile}"], values, quartile / 4
            )


def test_approx_iqr_filter(spark, data_dir, out_dir):
    results = index_by_key(
        cleaning.approx_iqr_filter(spark, data_dir, out_dir), "symbol"
    )
    open_prices = load_sorted_values(
        data_dir,
        f"SELECT symbol, list(open_price) AS cells FROM {BARS} GROUP BY ALL",
        "symbol",
    )
    row_counts = Counter(
        row["symbol"]
        for row in to_records(run_sql(data_dir, "SELECT symbol FROM price_bars"))
    )
    kept_counts = Counter(
        row["symbol"]
        for row in to_records(
            Workspace(spark, out_dir).table("approx_kept_bars").read()
        )
    )

    assert results.keys() == open_prices.keys()
    for symbol, values in open_prices.items():
        row = results[symbol]
        q1, q3 = row["q1"], row["q3"]
        assert_quantile_within_rank_tolerance(q1, values, 0.25)
        assert_quantile_within_rank_tolerance(q3, values, 0.75)
        outlier_count = sum(
            not q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
            for value in values
        )
        assert (row["row_count"], row["dropped_count"]) == (
            row_counts[symbol],
            outlier_count,
        )
        assert (
            row["kept_count"]
            == kept_counts[symbol]
            == row_counts[symbol] - outlier_count
        )


def assert_profiles_cover_all_earlier_loads(data_dir, profile_df):
    results = index_by_key(profile_df, "symbol", "load_year")
    query = f"""
        SELECT symbol, year(received_at) AS load_year,
            flatten(list(list(open_price)) OVER (PARTITION BY symbol ORDER BY year(received_at))) AS cells
        FROM {BARS} GROUP BY symbol, year(received_at)"""
    expected = load_sorted_values(data_dir, query, "symbol", "load_year")
    assert results.keys() == expected.keys()
    for key, values in expected.items():
        row = results[key]
        assert_exact_stats(row, values)
        assert row["mean_value"] == (
            pytest.approx(values.mean()) if len(values) else None
        )
        assert row["std_value"] == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )
        assert_quantile_within_rank_tolerance(row["median_value"], values, 0.5)


def test_incremental_profile_merge(spark, data_dir):
    assert_profiles_cover_all_earlier_loads(
        data_dir, profiles.incremental_profile_merge(spark, data_dir)
    )


def test_incremental_profile_merge_does_not_need_bars_from_completed_loads(
    spark, market, awkward_dir, tmp_path, out_dir
):
    early_bars = [
        row for row in market["price_bars"] if row["received_at"] < datetime(2020, 7, 1)
    ]
    recent_bars = [
        row for row in market["price_bars"] if row["received_at"].year >= 2020
    ]
    initial_df = profiles.incremental_profile_merge(
        spark, write_tables(tmp_path / "early", price_bars=early_bars), out_dir
    )
    merged_df = profiles.incremental_profile_merge(
        spark, write_tables(tmp_path / "late", price_bars=recent_bars), out_dir
    )
    assert_profiles_cover_all_earlier_loads(awkward_dir, merged_df)
    assert_same_rows(
        merged_df.where("load_year < 2020"), initial_df.where("load_year < 2020")
    )


def test_balanced_random_split(spark, data_dir):
    rows = list(
        index_by_key(splits.balanced_random_split(spark, data_dir), "bar_id").values()
    )
    expected = to_records(
        run_sql(data_dir, f"SELECT symbol, split_name FROM {SPLIT_BARS}")
    )
    assert Counter((row["symbol"], row["split_name"]) for row in rows) == Counter(
        tuple(row.values()) for row in expected
    )

    split_counts = Counter(row["split_name"] for row in rows)
    year_split_counts = Counter(
        (row["bar_time"].year, row["split_name"]) for row in rows
    )
    for year, size in Counter(row["bar_time"].year for row in rows).items():
        for split, total in split_counts.items():
            assert (
                abs(year_split_counts[year, split] / size - total / len(rows))
                <= 3 / math.sqrt(size) + 0.01
            )


def test_random_split_depends_on_seed_not_file_layout(
    spark, market, awkward_dir, tmp_path
):
    for start in range(3):
        add_file(tmp_path, "price_bars", market["price_bars"][::-1][start::3])
    split_df = splits.balanced_random_split(spark, awkward_dir)
    assert_same_rows(splits.balanced_random_split(spark, str(tmp_path)), split_df)
    assert (
        splits.balanced_random_split(spark, awkward_dir, seed=1)
        .exceptAll(split_df)
        .count()
        > split_df.count() / 3
    )


def test_split_fingerprints(spark, data_dir):
    result_df = splits.split_fingerprints(spark, data_dir)
    query = f"""
        SELECT symbol, split_name, count(*) AS row_count, min(bar_time) AS first_time, max(bar_time) AS last_time,
            list_sort(list((bar_time, open_price)))::VARCHAR AS pairs
        FROM {SPLIT_BARS} GROUP BY ALL"""
    expected = run_sql(data_dir, query)
    assert_same_rows(result_df.drop("digest"), expected.drop_columns("pairs"))
    digests = index_by_key(result_df, "symbol", "split_name")
    matched = {
        (digests[key]["digest"], row["pairs"])
        for key, row in index_by_key(expected, "symbol", "split_name").items()
    }
    assert (
        len(matched)
        == len({digest for digest, _ in matched})
        == len({pairs for _, pairs in matched})
    )


def test_digests_reflect_duplicates_nulls_and_swaps_but_ignore_symbol_and_row_order(
    spark, tmp_path
):
    train_rows = {
        "PLAIN": [(0, 1.0), (0, 2.0), (1, 5.0), (1, 5.0), (2, None)],
        "SAME": [(0, 2.0), (0, 1.0), (1, 5.0), (1, 5.0), (2, float("nan"))],
        "OTHER PAIR TWICE": [(0, 1.0), (0, 2.0), (1, 6.0), (1, 6.0), (2, None)],
        "ZERO": [(0, 1.0), (0, 2.0), (1, 5.0), (1, 5.0), (2, 0.0)],
        "SWAPPED": [(0, 1.0), (0, 5.0), (1, 2.0), (1, 5.0), (2, None)],
    }
    bars = [
        bar(symbol, WEEKDAYS[day], price)
        for symbol, rows in train_rows.items()
        for day, price in rows + [(9, 1.0)] * 3
    ]
    result_df = splits.split_fingerprints(
        spark, write_tables(tmp_path, price_bars=numbered(bars, "bar_id"))
    )
    digests = dict(
        result_df.where("split_name = 'train' AND row_count = 5")
        .select("symbol", "digest")
        .collect()
    )
    assert digests.pop("SAME") == digests["PLAIN"]
    assert len(set(digests.values())) == 4 and {
        len(digest) for digest in digests.values()
    } == {64}
