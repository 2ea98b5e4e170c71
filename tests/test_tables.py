"""Tests for versioned tables, runs and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from barcast import filesystem
from barcast.functions.times import time_literal
from barcast.sinks import scratch, tables
from barcast.sinks.tables import COMPACTION_PARTS
from barcast.sinks.workspace import Workspace
from tests.support import assert_same_rows, dying_in


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_reads_latest_version_and_retains_history(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(2))
    assert ids(table.write(spark.range(5, 6))) == ids(table.read()) == [5]
    assert ids(table.read(1)) == [0, 1]
    for read_missing in (
        lambda: table.read(3),
        lambda: table.read(0),
        workspace.table("other").read,
    ):
        with pytest.raises(FileNotFoundError):
            read_missing()


def test_uncommitted_version_is_invisible_and_does_not_block_next_write(
    spark, workspace
):
    ledger = workspace.ledger("numbers")
    ledger.append(spark.range(1))
    with dying_in("numbers"):
        ledger.append(spark.range(7, 9), label="batch-1")
    assert ids(ledger.read()) == [0]
    ledger.append(spark.range(7, 9), label="batch-1")
    assert ids(ledger.read()) == [0, 7, 8]


def test_append_is_idempotent_per_label_and_labels_match_exactly(spark, workspace):
    ledger = workspace.ledger("numbers")
    ledger.append(spark.range(1), label="batch-11")
    assert ids(ledger.append(spark.range(9), label="batch-11")) == [0]
    assert not any(map(ledger.has, ["batch-1", "11"]))


def test_empty_partitioned_version_preserves_schema(spark, workspace):
    df = spark.range(0).select(F.lit("a").alias("part"), "id")
    workspace.table("numbers").write(df, partition_by=["part"])
    assert workspace.table("numbers").read().dtypes == df.dtypes


def make_notes_df(spark, start, stop, note):
    return spark.range(start, stop).select(
        "id", F.lit(note).alias("note"), F.expr("id div 10").alias("tens")
    )


def test_replace_overwrites_only_partitions_present_in_input(spark, workspace):
    table = workspace.partitioned("numbers", "tens")
    for df in (
        make_notes_df(spark, 0, 25, "old"),
        make_notes_df(spark, 23, 32, "new"),
        make_notes_df(spark, 0, 0, "none"),
    ):
        table.replace(df)
    assert_same_rows(
        table.read(),
        make_notes_df(spark, 0, 20, "old").union(make_notes_df(spark, 23, 32, "new")),
    )
    assert table.partitions() == list("0123")


def test_upsert_writes_only_incoming_rows(spark, workspace):
    table = workspace.keyed("numbers", ["id"])
    for df in (
        make_notes_df(spark, 0, 25, "old"),
        make_notes_df(spark, 23, 32, "new"),
        make_notes_df(spark, 0, 0, "none"),
    ):
        table.upsert(df)
    assert_same_rows(
        table.read(),
        make_notes_df(spark, 0, 23, "old").union(make_notes_df(spark, 23, 32, "new")),
    )
    assert [spark.read.parquet(folder).count() for folder in table.folders()] == [
        25,
        9,
        0,
    ]


def test_compaction_merges_small_parts_without_rewriting_large_part(spark, workspace):
    table = workspace.keyed("numbers", ["id"])
    table.upsert(make_notes_df(spark, 0, 50_000, "old"))
    (large_part_dir,) = table.folders()
    for batch in [*range(20), 3]:
        table.upsert(
            make_notes_df(spark, batch % 2, batch % 2 + 1, f"batch {batch}"),
            label=f"batch-{batch}",
        )
        assert (
            len(table.folders()) <= COMPACTION_PARTS
            and large_part_dir in table.folders()
        )
    assert dict(table.read().groupBy("note").count().collect()) == {
        "old": 49_998,
        "batch 18": 1,
        "batch 19": 1,
    }


def test_time_range_lookup_scans_only_overlapping_parts(spark, workspace):
    def make_day_df(day):
        return spark.range(day, day + 1).withColumn(
            "at", time_literal(f"2023-01-0{day} 12:00:00")
        )

    ledger = workspace.ledger("numbers", time="at")
    for day in (1, 2, 3):
        ledger.append(make_day_df(day))
    overlapping_df = ledger.appended_around(make_day_df(2))
    assert ids(overlapping_df) == [2] and all(
        ledger.folders()[1] in path for path in overlapping_df.inputFiles()
    )
    assert ids(ledger.unseen(make_day_df(4), ["id"])) == [4]


def test_time_ranges_are_recorded_without_rereading_written_rows(spark, workspace):
    ledger = workspace.ledger("numbers", time="at")
    times = [None, *(f"2023-01-0{day} 12:00:00" for day in range(1, 8))]
    with mock.patch.object(tables, "span_of", side_effect=AssertionError("read again")):
        ledger.append(spark.range(0).withColumn("at", time_literal(times[-1])))
        assert ledger.latest_time() is None
        for i, time in enumerate(times):
            ledger.append(spark.range(i, i + 1).withColumn("at", time_literal(time)))
    compacted_part, latest_part = ledger._parts()
    assert (compacted_part.span, latest_part.span) == (
        [times[1], times[6]],
        [times[7], times[7]],
    )


def test_concurrent_writers_lose_no_rows_on_version_conflict(spark, workspace):
    ledger = workspace.ledger("numbers")
    df = spark.range(1)
    original_write_text = filesystem.write_text
    concurrent_dfs = [spark.range(1, 2)]

    def write_text_with_conflict(session, path, text):
        if "/versions/" in path and concurrent_dfs:
            workspace.ledger("numbers").append(concurrent_dfs.pop())
        original_write_text(session, path, text)

    with mock.patch.object(filesystem, "write_text", write_text_with_conflict):
        ledger.append(df, label="slow")
    assert ids(ledger.read()) == [0, 1] and ledger.version == 2 and ledger.has("slow")
    assert ledger.new_revision() != ledger.new_revision()


def test_step_reruns_until_first_success_and_logs_each_attempt(spark, workspace):
    with pytest.raises(ZeroDivisionError):
        workspace.run("job", 7).step("count", lambda: spark.range(1 // 0))
    workspace.run("job", 7).step("count", lambda: spark.range(2))
    assert ids(
        workspace.run("job", 7).step("count", lambda: pytest.fail("built again"))
    ) == [0, 1]

    entries = (
        workspace.read_log()
        .where("run_id = 7 AND step_name = 'count'")
        .orderBy("logged_at", "entry_key")
    )
    assert [
        (row.attempt, row.entry_value.split(":")[0]) for row in entries.collect()
    ] == [
        (1, "started"),
        (1, "ZeroDivisionError"),
        (1, "failed"),
        (2, "started"),
        (2, "2"),
        (2, "succeeded"),
    ]


def test_run_cannot_resume_with_different_parameters(workspace):
    for _ in range(2):
        workspace.run("job", 7).fix_parameters(start="2020-01-01")
    with pytest.raises(ValueError, match="other parameters"):
        workspace.run("job", 7).fix_parameters(start="2021-01-01")


def test_scratch_tables_and_default_workspace_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert Path(Workspace(spark).folder).is_relative_to(checkpoint_dir)


def mock_session_without_shared_storage(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_dir():
    assert scratch.shared_folder(
        mock_session_without_shared_storage("local[2]")
    ).startswith("file:///")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session_without_shared_storage("yarn"))
