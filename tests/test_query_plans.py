"""Tests for the physical plan properties that determine job performance at scale."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barcast.constants import VALUE_COLUMNS
from barcast.models import searches
from barcast.models.moments import compute_series_moments
from barcast.operators import chunks, groups
from barcast.operators.bars import price_series
from barcast.operators.cleaning import drop_outliers
from barcast.operators.forecasting import join_models
from barcast.operators.preparation import prepare_splits, extract_scalers
from barcast.operators.ranges import join_bars_to_ranges, range_totals
from barcast.operators.series import Series
from barcast.operators.windows import complete_examples, series_windows
from barcast.plans import (
    accuracy,
    cleaning,
    custom,
    datasets,
    datasets_sql,
    forecasts,
    history,
    steps,
)
from barcast.session import create_small_dataframe
from barcast.sinks.scratch import materialize
from barcast.sinks.tables import VersionedTable
from barcast.sinks.workspace import Workspace
from barcast.sources.landing import landed_bars
from barcast.sources.tables import read_table
from barcast.streaming.bars import stream_lag_windows
from tests.market import daily_bars, numbered
from tests.support import (
    EDGE_CASE_GROUP_ROWS,
    assert_same_rows,
    index_by_key,
    limit_group_rows,
    run_sql,
    write_tables,
)

TASK_ROWS = 1000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_written_by(plan_of):
    def explain_writes(job):
        with mock.patch.object(
            DataFrameWriter,
            "__init__",
            autospec=True,
            side_effect=DataFrameWriter.__init__,
        ) as init_spy:
            job()
        return [plan_of(call.args[1]) for call in init_spy.call_args_list]

    return explain_writes


@pytest.fixture(scope="module")
def many_symbols_dir(spark, tmp_path_factory):
    open_prices = [10.0 + day % 7 for day in range(100)]
    bars = [bar for i in range(200) for bar in daily_bars(f"S{i}", open_prices)]
    return write_tables(
        tmp_path_factory.mktemp("many"), price_bars=numbered(bars, "bar_id")
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def long_series(spark, small_tasks):
    with limit_group_rows(spark, 5 * TASK_ROWS):
        df = spark.range(30 * TASK_ROWS).withColumns(
            {"symbol": F.lit("HOT"), "price": F.col("id") % 97.0}
        )
        return Series.ordered(df, ["symbol"], ["id"])


def max_partition_rows(df):
    return max(
        Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        ).values()
    )


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def count_split_scans(split, plans):
    return sum(
        len(re.findall(rf"PartitionFilters: .*\b{split}\b", plan)) for plan in plans
    )


def test_short_series_preparation_uses_one_shuffle_with_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    prepared = prepare_splits(
        datasets.history_series(spark, awkward_dir, "2020-01-01", "2021-01-01")
    )
    plan = plan_of(prepared.rows)
    assert [
        count_operators(operator, plan) for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 3]
    assert (
        "GreaterThanOrEqual(bar_time,2020-01-01" in plan and "close_price" not in plan
    )
    assert (
        count_operators("Exchange", plan_of(series_windows(prepared, "scaled").rows))
        == 1
    )


def test_six_sequential_outlier_filters_share_one_shuffle(spark, awkward_dir, plan_of):
    assert (
        count_operators(
            "Exchange", plan_of(cleaning.iqr_filter_sequential(spark, awkward_dir))
        )
        == 1
    )


def test_hot_symbol_rows_are_read_from_source_once(spark, awkward_dir, monkeypatch):
    materialize_spy = mock.Mock(wraps=materialize)
    for module in (chunks, groups):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    with limit_group_rows(spark, EDGE_CASE_GROUP_ROWS):
        cleaning.iqr_filter_sequential(spark, awkward_dir)
    reads_source = [
        any("price_bars" in path for path in call.args[0].inputFiles())
        for call in materialize_spy.call_args_list
    ]
    assert reads_source == [True] + 6 * [False]


def test_short_series_are_shuffled_once_even_with_hot_symbol(
    spark, awkward_dir, plan_of
):
    with limit_group_rows(spark, EDGE_CASE_GROUP_ROWS), mock.patch.object(
        VersionedTable, "write", autospec=True
    ) as mock_write:
        mock_write.side_effect = InterruptedError
        with pytest.raises(InterruptedError):
            datasets.supervised_dataset_build(spark, awkward_dir)
    plan = plan_of(mock_write.call_args.args[1])
    tree = plan.split("\n\n")[0]
    above_union = tree.split("Union")[0]
    short_series_branch = tree.split("Union")[1].split("Scan parquet")[0]
    assert (above_union.count("Exchange"), short_series_branch.count("Exchange")) == (
        0,
        1,
    )


def test_joining_forecasts_to_actuals_skips_skew_detection(spark, awkward_dir):
    with mock.patch.object(groups.LargeKeys, "find") as mock_find:
        accuracy.actual_vs_forecast(spark, awkward_dir)
    mock_find.assert_not_called()


def test_latest_prices_are_selected_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 50, Partial",
        plan_of(forecasts.multi_step_forecast(spark, awkward_dir)),
    )


def test_unkeyed_series_avoids_single_partition(spark, awkward_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        datasets.single_series_windows(spark, awkward_dir)
    )


def test_each_file_and_line_is_split_once_without_python_udfs(
    spark, awkward_dir, plan_of
):
    plan = plan_of(landed_bars(read_table(spark, awkward_dir, "landed_files")))
    assert (plan.count("regexp_replace(file_text"), plan.count("split(raw_line")) == (
        1,
        1,
    )
    assert "Python" not in plan


def test_single_symbol_read_is_pruned_to_one_bucket(
    spark, awkward_dir, out_dir, plan_of
):
    history.latest_bars(spark, awkward_dir, out_dir)
    plan = plan_of(
        history.read_bar_range(spark, out_dir, "ALFA", "2020-01-01", "2021-01-01")
    )
    assert (
        re.search(r"PartitionFilters: .*bucket#\d+L? = \d+", plan)
        and "EqualTo(symbol,ALFA)" in plan
    )


def test_hot_symbol_with_identical_timestamps_is_partitioned_evenly(spark):
    bars = spark.range(40_000).select(
        F.col("id").alias("bar_id"),
        F.when(F.col("id") % 2 == 0, "HOT")
        .otherwise((F.col("id") % 200).cast("string"))
        .alias("symbol"),
        F.lit("2020-01-01").cast("timestamp_ntz").alias("bar_time"),
        (F.col("id") % 97).alias("open_price"),
    )
    with limit_group_rows(spark, 1000):
        prepared = prepare_splits(price_series(bars)).rows
    partition_counts = (
        prepared.withColumn("task", F.spark_partition_id())
        .where("symbol = 'HOT'")
        .groupBy("task")
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 4


def test_partition_size_stays_bounded_with_many_series(
    spark, many_symbols_dir, small_tasks, plan_of
):
    prepared = prepare_splits(
        price_series(read_table(spark, many_symbols_dir, "price_bars"))
    )
    assert max_partition_rows(prepared.rows) <= 2 * TASK_ROWS
    assert (
        count_operators("Exchange", plan_of(series_windows(prepared, "scaled").rows))
        == 1
    )
    expected = run_sql(many_symbols_dir, datasets_sql.SUPERVISED_DATASET_BUILD)
    assert_same_rows(
        datasets.supervised_dataset_build(spark, many_symbols_dir), expected
    )


def test_model_join_uses_bounded_partitions_without_sorting_windows(
    spark, many_symbols_dir, small_tasks, plan_of
):
    splits = steps.store_grouped_splits(
        Workspace(spark).run("job"), read_table(spark, many_symbols_dir, "price_bars")
    )
    assert max_partition_rows(splits.together().rows) <= 2 * TASK_ROWS
    models = materialize(splits.rows.select("symbol").distinct())
    plan = plan_of(
        join_models(searches._group_complete_windows(splits, "train", "eval"), models)
    )
    assert not re.search(r"\) Sort\nInput .*features", plan)


def test_run_scans_train_split_only_for_profiling_and_fitting(
    spark, uneven_dir, plans_written_by
):
    plans = plans_written_by(lambda: custom.custom_model_run(spark, uneven_dir))
    assert [count_split_scans(split, plans) for split in ("train", "eval", "test")] == [
        2,
        2,
        1,
    ]


@pytest.mark.parametrize(("length", "too_short"), [(50, ["TINY"]), (4, [])])
def test_dataset_scalers_are_extracted_from_train_split_only(
    spark, uneven_dir, out_dir, plans_written_by, length, too_short
):
    plans = plans_written_by(
        lambda: datasets.supervised_dataset_build(
            spark, uneven_dir, out_dir, 1, length=length
        )
    )
    run = Workspace(spark, out_dir).run("supervised_dataset", 1)
    scalers = run.table("scalers").read()
    assert_same_rows(scalers, extract_scalers(run.table("windows").read()))
    assert {None, "SHORT", "LATE", "TINY", "BLANK"} - index_by_key(
        scalers, "symbol"
    ).keys() == {"BLANK", *too_short}
    assert [count_split_scans(split, plans) for split in ("train", "eval", "test")] == [
        1,
        0,
        0,
    ]


def test_chunk_size_stays_bounded_for_long_series(long_series):
    assert (
        max_partition_rows(long_series.with_last_known(filled=F.col("price")).rows)
        <= 2 * TASK_ROWS
    )


def test_stored_splits_are_profiled_and_fitted_in_bounded_partitions(
    spark, many_symbols_dir, small_tasks
):
    splits = steps.store_grouped_splits(
        Workspace(spark).run("job"), read_table(spark, many_symbols_dir, "price_bars")
    )
    train = splits.where(F.col("split_name") == "train")
    max_symbols = 2 * TASK_ROWS / 100
    assert (
        max_partition_rows(train.aggregate(quartiles=groups.Quartiles(F.col("price"))))
        <= max_symbols
    )
    assert max_partition_rows(compute_series_moments(train, "scaled")) <= max_symbols


def test_partition_size_stays_bounded_with_many_examples(spark, small_tasks):
    df = spark.range(40 * TASK_ROWS).selectExpr(
        "id div 100 AS symbol", "id % 100 AS pos", "0.5D AS scaled"
    )
    assert (
        max_partition_rows(complete_examples(df, ["symbol"], "scaled", balanced=True))
        <= 2 * TASK_ROWS
    )


def test_balanced_examples_use_multiple_partitions_per_task_slot(spark):
    df = spark.range(100_000).selectExpr(
        "id div 100 AS symbol", "id % 100 AS pos", "0.5D AS scaled"
    )
    examples = complete_examples(df, ["symbol"], "scaled", balanced=True)
    assert examples.count() == 50_000
    assert (
        max_partition_rows(examples)
        < 50_000 / spark.sparkContext.defaultParallelism / 3
    )


def test_long_series_window_partition_count_matches_chunk_count(long_series, plan_of):
    plan = plan_of(series_windows(long_series.numbered(), "price").rows)
    assert re.search(r"hashpartitioning\(.*block_no#\w+, 30\)", plan)


def test_range_join_shuffles_short_series_once(spark, many_symbols_dir, plan_of):
    bars = read_table(spark, many_symbols_dir, "price_bars")
    days = sorted(row.bar_time.date() for row in bars.where("symbol = 'S1'").collect())
    range_rows = [("S1", days[10], days[30]), ("S1", days[20], days[25])]
    ranges = create_small_dataframe(
        spark, range_rows, "symbol string, start_date date, end_date date"
    )
    totals = materialize(range_totals(ranges, bars))
    assert sorted(totals.select("first_pos", "bar_count", "symbol_bars").collect()) == [
        (10, 20, 100),
        (20, 5, 100),
    ]
    joined_df = join_bars_to_ranges(totals, bars, ["close_price"])
    assert len(re.findall(r"\) Exchange\nInput .*close_price", plan_of(joined_df))) == 1
    assert sorted(row.bar_time.date() for row in joined_df.collect()) == sorted(
        days[10:30] + days[20:25]
    )


def test_bar_store_upsert_merges_once_and_pushes_down_landed_filter(
    spark, awkward_dir, plans_written_by
):
    delivered_plan, landed_plan = plans_written_by(
        lambda: history.bar_store_upsert(spark, awkward_dir)
    )
    assert [
        plan.count("partial_max(struct(") for plan in (delivered_plan, landed_plan)
    ] == [1, 1]
    assert "EqualTo(is_landed,true)" in landed_plan


def test_as_of_query_uses_one_shuffle_and_one_sort(spark, awkward_dir, plan_of):
    plan = plan_of(history.bars_as_of(spark, awkward_dir))
    assert [count_operators(operator, plan) for operator in ("Exchange", "Sort")] == [
        1,
        1,
    ]


@pytest.mark.parametrize("only", [None, "nullif(bar_id % 3, 2) = 0"])
def test_single_pass_multi_column_outlier_filter_matches_sequential_filters(
    spark, awkward_dir, plan_of, only
):
    sequential = bars = groups.Groups.of(
        read_table(spark, awkward_dir, "price_bars"), ["symbol"]
    )
    options = {"only": only and F.expr(only), "factor": 0.5, "tolerance": 0.01}
    for column in VALUE_COLUMNS:
        sequential = drop_outliers(sequential, [column], **options)
    single_pass_df = drop_outliers(bars, VALUE_COLUMNS, **options).rows
    assert count_operators("Window", plan_of(single_pass_df)) == 0
    assert_same_rows(single_pass_df, sequential.rows)


def test_stream_caches_accepted_bars_without_intermediate_columns(spark, awkward_dir):
    with mock.patch.object(groups, "cached", wraps=groups.cached) as cached_spy:
        stream_lag_windows(spark, awkward_dir)
    expected_columns = {
        "bar_id",
        "symbol",
        "bar_time",
        "received_at",
        "price",
        "pos",
        "is_new",
        "in_tail",
    }
    assert set(cached_spy.call_args.args[0].columns) == expected_columns
