"""Tests for the helpers that bound per-task data in grouping, join and graph operations."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from barcast.llm import frames
from barcast.llm.components import EDGE_SCHEMA, connected_components
from barcast.session import create_small_dataframe
from tests.llm.corpus import smallest_connected
from tests.support import assert_same_rows, to_records, setting


@pytest.mark.parametrize("max_task_links", [40, 10_000])
def test_connected_components_of_chain_star_and_clique(
    spark, without_broadcasts, max_task_links
):
    ids = random.Random(1).sample(range(-500, 500), 260)
    edges = [
        *zip(ids[:90], ids[1:91]),
        *((ids[100], leaf) for leaf in ids[101:240]),
        *combinations(ids[240:], 2),
    ]
    edges += [(dst, src) for src, dst in edges[:9]] + [(ids[0], ids[0])]
    actual = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA), max_task_links
    )
    assert dict(actual.rows.collect()) == smallest_connected(
        {node for edge in edges for node in edge}, edges
    )


def test_each_pair_appears_in_exactly_one_small_tile_unless_both_are_settled(spark):
    members = spark.range(300).select(
        "id", (F.col("id") < 290).cast("long").alias("group")
    )
    tiled_rows = to_records(
        frames.build_tiles(
            members.withColumn("settled", F.col("id") % 10 > 0), F.lit(1 / 12)
        )
    )
    pair_counts = Counter()
    for tile in {tuple(row[key] for key in frames.TILE) for row in tiled_rows}:
        rows = [
            row for row in tiled_rows if tuple(row[key] for key in frames.TILE) == tile
        ]
        assert len(rows) < 50
        pairs = product(*frames.split_tile(rows))
        pair_counts.update(
            {
                frozenset((left["id"], right["id"]))
                for left, right in pairs
                if left != right
            }
        )
    all_pairs = [
        pair
        for group in (range(290), range(290, 300))
        for pair in combinations(group, 2)
    ]
    assert pair_counts == Counter(
        frozenset(pair) for pair in all_pairs if not all(member % 10 for member in pair)
    )


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    for size, join_strategy in {5: "BroadcastHashJoin", 6: "ShuffledHashJoin"}.items():
        spark.range(10).join(frames.store(spark.range(size)).lookup(), "id").explain()
        assert join_strategy in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_spread_across_partitions(spark, without_broadcasts, how):
    skewed_df = spark.range(600).withColumn(
        "key", F.when(F.col("id") < 500, 0).when(F.col("id") < 590, F.col("id"))
    )
    lookup_table = frames.store(
        spark.range(0, 600, 2).select(
            F.col("id").alias("key"), (-F.col("id")).alias("value")
        )
    )
    joined_df = lookup_table.attach_to(skewed_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_table.rows, "key", how))
    with setting(spark, "spark.sql.adaptive.enabled", False):
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 300
