"""Connected components for graphs of arbitrary size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.frames import MaterializedTable, store, uses

EDGE_SCHEMA = "one long, other long"

# 16 MB of edges. Larger graphs are contracted across the cluster until they fit in a single task.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> MaterializedTable:
    """Return (id, component) for each node in the edge list ``edges_df`` (one, other), ignoring self-loops.

    ``component`` is the smallest reachable id. Each round contracts every node into the lowest-ranked node of its
    neighbourhood under a random ranking. This removes a constant fraction of the nodes and collapses stars and cliques
    immediately. Neighbours are only ever aggregated, so node degree is unlimited. The result is independent of ``seed``.
    """
    canonical_edges = edges_df.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    edges = store(canonical_edges.where(F.col("one") != F.col("other")).distinct())
    if edges.size <= max_edges_per_task:
        return store(
            edges.rows.coalesce(1).mapInArrow(
                _label_small_graph, "id long, component long"
            )
        )

    leaders = store(_select_leaders(edges.rows, seed))
    contracted = edges.rows
    for endpoint, other_endpoint in (("one", "other"), ("other", "one")):
        endpoint_leaders = leaders.select(
            F.col("id").alias(endpoint),
            F.col("leader").alias(f"{endpoint}_leader"),
            "uses",
        )
        contracted = endpoint_leaders.attach_to(
            contracted, endpoint, spread_by=[other_endpoint]
        ).drop("uses")
    contracted = contracted.select("one_leader", "other_leader").toDF("one", "other")
    leader_components = connected_components(contracted, max_edges_per_task, seed + 1)

    joined = leader_components.select(
        F.col("id").alias("leader"), "component"
    ).attach_to(leaders.rows, "leader", "left")
    labelled = store(
        joined.select("id", F.coalesce("component", "leader").alias("label"))
    ).rows
    min_ids = store(
        labelled.groupBy("label").agg(F.min("id").alias("component"), uses())
    )
    return store(min_ids.attach_to(labelled, "label").select("id", "component"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_column).alias("rank"),
            F.col(node_column).alias("node"),
        )

    symmetric_edges = edges.union(edges.select("other", "one"))
    lowest_ranked = F.min(F.least(rank_key("one"), rank_key("other")))
    return symmetric_edges.groupBy(F.col("one").alias("id")).agg(
        lowest_ranked["node"].alias("leader"), uses()
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of an in-memory edge list and the smallest id in each node's component."""
    ids, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[roots]


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        ids, components = local_connected_components(
            edges["one"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"id": ids, "component": components})
