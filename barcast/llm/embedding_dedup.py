"""Find near-duplicate embeddings using random-projection LSH and a sorted-neighbourhood search.

Each pass sorts the vectors by the signs of 63 random projections and compares each with a window of its predecessors
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). Range partitioning spreads large groups
of duplicates over as many tasks as needed. Verified pairs from all passes are merged into connected components.

Vectors that share their leading sign bits in a pass form a bucket (the ``run`` column). There are enough passes for a
similar pair to share a bucket in at least one with high probability. In dense regions a bucket exceeds the window, so
its pairs are compared in tiles. A window cannot cover every pair in a large component either, so the edges within each
component are counted exactly in a separate step.

Passes shuffle int8-quantized codes instead of full vectors. The angular quantization error has a known bound, which
is enough to classify nearly every pair. Only pairs too close to the threshold are compared in full precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    concat_bytes,
    to_list_array,
    matrix_to_list_array,
    slice_bounds,
)
from barcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from barcast.llm.frames import (
    MaterializedTable,
    map_tiles,
    store,
    split_tile,
    build_tiles,
    uses,
)
from barcast.session import shuffle_partition_count

SORTED_ROWS_PER_TASK = 250_000
BLOCK_VECTORS = 1_024

_KEY_BITS = 63
_ORDER = ("pass_no", "space", "key", "id")
_CODED_SCHEMA = "id long, space string, code binary, keys array<long>"

# Batch the passes to bound the size of each shuffle.
_PASSES_PER_SHUFFLE = 16
_ROWS_PER_PRODUCT = 256
_ROUNDING = 1e-9
# Near a cosine of 1, a small error in the cosine causes a much larger error in the angle.
_ANGLE_ROUNDING = math.acos(1 - _ROUNDING)
_CODE_RANGE = 127

# Scan result kinds: a confirmed edge (id, other), a vector's unverified candidates within the block identified by
# ``other``, and a vector at a partition boundary.
_LINK, _UNDECIDED, _END = range(3)
_FINDING_SCHEMA = "kind long, pass_no long, id long, other long, partners array<long>"


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicates, returning one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension share an edge if their cosine similarity, in double precision, is at
    least ``threshold``. Without a ``label_column``, labels are ignored. ``component_id`` is the smallest id in the
    connected component, and that vector is kept. Each pass compares a vector with ``window`` neighbours on either
    side, and with the rest of its bucket if that is larger. Regardless of the data distribution, a pair exactly at
    the threshold is missed with probability at most ``miss_rate``.

    Vectors with a null label have no edges, nor do those that are null, empty, all zero, or contain a null or
    non-finite value. Rows are deduplicated by id, keeping the greatest vector. Rows with a null id are dropped.
    Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit("")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    space = F.when(is_valid, F.concat(F.size(vector), F.lit(" "), label.cast("string")))
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        space.alias("space"),
        vector.alias("vector"),
    )
    vectors = _deduplicate_by_id(rows.where(F.col("id").isNotNull()))

    valid_vectors = vectors.where(F.col("space").isNotNull())
    max_space_size = (
        valid_vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    passes = num_lsh_passes(max_space_size, threshold, window, miss_rate)
    encoded = store(
        valid_vectors.mapInArrow(partial(_encode, passes, seed), _CODED_SCHEMA)
    )
    scan_results = []
    for first_pass in range(0, passes, _PASSES_PER_SHUFFLE):
        pass_count = min(passes - first_pass, _PASSES_PER_SHUFFLE)
        keys = F.posexplode(F.slice("keys", first_pass + 1, pass_count)).alias(
            "pass_no", "key"
        )
        partitions = max(
            shuffle_partition_count(encoded.rows),
            math.ceil(encoded.size * pass_count / SORTED_ROWS_PER_TASK),
        )
        scan_results += _scan_neighbours(
            encoded.rows.select("id", "space", "code", keys),
            partitions,
            threshold,
            window,
        )
    components = connected_components(
        _verify_edges(reduce(DataFrame.union, scan_results), vectors, threshold)
    )
    oversized_buckets = _find_oversized_buckets(
        encoded.rows, num_bucket_bits(max_space_size, window), window
    )
    if oversized_buckets.size:
        extra_edges = _find_oversized_bucket_edges(
            oversized_buckets.rows, valid_vectors, components, threshold, window
        )
        components = connected_components(extra_edges.union(components.rows))

    labelled = vectors.join(
        _compute_degrees(vectors, components, threshold).lookup(), "id", "left"
    )
    component = F.coalesce("component", "id")
    return labelled.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def num_bucket_bits(n_vectors: int, window: int) -> int:
    """Return the key prefix length that gives at most half a window of uniformly distributed vectors per bucket."""
    return math.ceil(math.log2(2 * n_vectors / window)) if n_vectors > window + 1 else 0


def num_lsh_passes(
    n_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed for ``miss_rate``. A pair's collision probability depends only on its angle."""
    if n_vectors <= window + 1:
        return 1
    bit_collision_prob = 1 - math.acos(threshold) / math.pi
    return math.ceil(
        math.log(miss_rate)
        / math.log1p(-(bit_collision_prob ** num_bucket_bits(n_vectors, window)))
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep the greatest vector for each id. Vectors are only shuffled if there are duplicate ids."""
    if rows.groupBy("id").agg(uses()).where("uses > 1").isEmpty():
        return rows
    return store(
        rows.groupBy("id")
        .agg(F.max(F.struct("space", "vector")).alias("row"))
        .select("id", "row.*")
    ).rows


def _max_abs_scale_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(float)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _max_abs_scale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantize_to_int8(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to the int8 range and round to the nearest integer."""
    return np.rint(_max_abs_scale_rows(matrix) * _CODE_RANGE).astype(np.int8)


def dequantize_directions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's unit vector and an upper bound on its angular quantization error."""
    norms = np.linalg.norm(codes, axis=1)
    max_error_norm = math.sqrt(codes.shape[1]) / 2
    return codes / norms[:, None], np.arcsin(np.minimum(max_error_norm / norms, 1))


def _encode(
    passes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize each vector and compute one LSH key per pass by packing its projection signs into an integer."""
    bit_weights = 1 << np.arange(_KEY_BITS)[::-1]

    @lru_cache(maxsize=4)
    def get_hyperplanes(dim: int) -> list[np.ndarray]:
        return [
            np.random.default_rng([seed, pass_no]).standard_normal((dim, _KEY_BITS))
            for pass_no in range(passes)
        ]

    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for chunk in slice_bounds(dims):
            for dim in np.unique(dims[chunk]).tolist():
                rows = batch[chunk].filter(dims[chunk] == dim)
                matrix = _max_abs_scale_rows(
                    rows["vector"].flatten().to_numpy().reshape(-1, dim)
                )
                keys = np.column_stack(
                    [
                        (matrix @ normals > 0) @ bit_weights
                        for normals in get_hyperplanes(dim)
                    ]
                )
                codes = [code.tobytes() for code in quantize_to_int8(matrix)]
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "space": rows["space"],
                        "code": codes,
                        "keys": matrix_to_list_array(keys),
                    }
                )


def _scan_neighbours(
    keyed_codes: DataFrame, partitions: int, threshold: float, window: int
) -> list[DataFrame]:
    """Compare all vectors within ``window`` rows of each other in any pass, and return the scan results.

    Neighbours split across partitions are both near a partition boundary, so boundary rows are recursively re-sorted
    into fewer partitions until they fit in one.
    """
    sorted_codes = keyed_codes.repartitionByRange(
        partitions, *_ORDER
    ).sortWithinPartitions(*_ORDER)
    results = store(
        sorted_codes.drop("key").mapInArrow(
            partial(_scan_partition, threshold, window), _FINDING_SCHEMA
        )
    ).rows
    if partitions == 1:
        return [results]
    boundary_ids = MaterializedTable(
        results.where(F.col("kind") == _END), size=2 * window * partitions
    )
    next_partitions = min(
        math.ceil(boundary_ids.size / SORTED_ROWS_PER_TASK), partitions // 2
    )
    boundary_rows = keyed_codes.join(
        boundary_ids.lookup("id", "pass_no"), ["id", "pass_no"], "left_semi"
    )
    return [
        results,
        *_scan_neighbours(boundary_rows, next_partitions, threshold, window),
    ]


def _build_scan_results(
    kind: int,
    pass_no: ArrayLike,
    ids: np.ndarray,
    other: ArrayLike = 0,
    partners: pa.Array | None = None,
) -> pa.RecordBatch:
    int_fields = {"kind": kind, "pass_no": pass_no, "id": ids, "other": other}
    columns = {
        name: np.full(len(ids), value, np.int64) for name, value in int_fields.items()
    }
    return pa.record_batch(
        columns | {"partners": partners or pa.nulls(len(ids), pa.list_(pa.int64()))}
    )


def _scan_partition(
    threshold: float, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the scan results for a sorted partition, followed by its boundary rows."""
    head = tail = None
    for batch in batches:
        rows = batch if tail is None else pa.concat_batches([tail, batch])
        if head is None or len(head) < window:
            head = rows[:window]
        tail = rows[-window:]
        run_ends = [
            pc.run_end_encode(rows[name]).run_ends.to_numpy()
            for name in ("pass_no", "space")
        ]
        for start, stop in pairwise([0, *np.union1d(*run_ends).tolist()]):
            if results := list(_scan_bucket(rows[start:stop], threshold, window)):
                yield pa.concat_batches(results)
    for boundary in filter(None, (head, tail)):
        yield _build_scan_results(
            _END, boundary["pass_no"].to_numpy(), boundary["id"].to_numpy()
        )


def _scan_bucket(
    rows: pa.RecordBatch, threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Compare neighbouring rows from a single pass and space, one block at a time.

    Pairs confirmed by their quantized codes are reduced to one edge per vector. Pairs within the quantization error
    of the threshold are emitted as undecided, unless the confirmed edges already connect them.
    """
    ids = rows["id"].to_numpy()
    pass_no = rows["pass_no"][0].as_py()
    max_angle = math.acos(threshold)
    unit_vectors, angle_errors = dequantize_directions(
        np.frombuffer(concat_bytes(rows["code"]), np.int8).reshape(len(ids), -1)
    )
    min_cosine = math.cos(min(max_angle + 2 * angle_errors.max(), math.pi)) - _ROUNDING
    for start in range(0, len(ids), _ROWS_PER_PRODUCT):
        block = slice(max(start - window, 0), start + _ROWS_PER_PRODUCT)
        cosines = unit_vectors[start : block.stop] @ unit_vectors[block].T
        offset = start - block.start
        row_indices, col_indices = np.divmod(
            np.flatnonzero(cosines >= min_cosine), cosines.shape[1]
        )
        distances = row_indices + offset - col_indices
        pairs = np.stack((row_indices + offset, col_indices))[
            :, (distances > 0) & (distances <= window)
        ]
        if not pairs.size:
            continue
        angle_deltas = (
            np.arccos(cosines[pairs[0] - offset, pairs[1]].clip(-1, 1)) - max_angle
        )
        margins = angle_errors[block][pairs].sum(axis=0) + _ROUNDING
        nodes, roots = local_connected_components(*pairs[:, angle_deltas < -margins])
        yield _build_scan_results(_LINK, pass_no, ids[block][nodes], ids[block][roots])

        labels = np.arange(cosines.shape[1])
        labels[nodes] = roots
        undecided = pairs[
            :,
            (np.abs(angle_deltas) <= margins) & (labels[pairs[0]] != labels[pairs[1]]),
        ]
        if undecided.size:
            members = np.unique(undecided)
            offsets = np.append(
                np.searchsorted(undecided[0], members), undecided.shape[1]
            )
            partners = to_list_array(offsets, ids[block][undecided[1]])
            yield _build_scan_results(
                _UNDECIDED, pass_no, ids[block][members], ids[start], partners
            )


def _verify_edges(
    scan_results: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return the confirmed edges plus the undecided pairs that meet the threshold in full precision.

    Each vector is fetched once per block, regardless of how many candidates it has in that block.
    """
    tile_key = (
        F.col("other").alias("group"),
        F.col("pass_no").alias("low_block"),
        F.lit(0).alias("high_block"),
    )
    undecided = scan_results.where(F.col("kind") == _UNDECIDED).select(
        *tile_key, "id", "partners"
    )
    undecided = store(undecided, row_size=1 + F.floor(F.size("partners") / 4))
    members = vectors.select("id", "vector").join(undecided.lookup(), "id")
    verified_edges = map_tiles(members, partial(_verify_pairs, threshold), EDGE_SCHEMA)
    return verified_edges.union(
        scan_results.where(F.col("kind") == _LINK).select("id", "other")
    )


def _verify_pairs(threshold: float, members: list[dict]) -> Iterator[tuple[int, int]]:
    ids = np.array([row["id"] for row in members])
    unit_vectors = _normalize_rows(np.array([row["vector"] for row in members]))
    index_by_id = {row["id"]: idx for idx, row in enumerate(members)}
    pairs = np.array(
        [
            (idx, index_by_id[partner_id])
            for idx, row in enumerate(members)
            for partner_id in row["partners"]
        ]
    ).T
    is_similar = (unit_vectors @ unit_vectors.T)[pairs[0], pairs[1]] >= threshold
    return zip(*local_connected_components(*ids[pairs[:, is_similar]]))


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(
        left, right, lambda value, other: value.cast("double") * other
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _cosine_similarity(left: str, right: str) -> Column:
    return F.try_divide(
        _dot(left, right), F.sqrt(_dot(left, left) * _dot(right, right))
    )


def _compute_centroids(members: DataFrame) -> MaterializedTable:
    centroid = vector_to_array(Summarizer.sum(array_to_vector("vector")))
    return store(
        members.groupBy("group").agg(centroid.alias("centre"), uses()),
        row_size=F.ceil(F.size("centre") / 4),
    )


def _find_oversized_buckets(
    encoded: DataFrame, bucket_bits: int, window: int
) -> MaterializedTable:
    """Return (run, space, id) for the members of every bucket, in any pass, that is too large for the window."""
    keyed = encoded.select("id", "space", F.posexplode("keys").alias("pass_no", "key"))
    bucket_key = F.concat_ws(
        " ", "pass_no", F.shiftright("key", _KEY_BITS - bucket_bits), "space"
    )
    members = keyed.select(bucket_key.alias("run"), "space", "id")
    oversized_buckets = store(
        members.groupBy("run").agg(uses()).where(F.col("uses") > window + 1)
    )
    return store(oversized_buckets.attach_to(members, "run").drop("uses"))


def _find_oversized_bucket_edges(
    bucket_members: DataFrame,
    vectors: DataFrame,
    components: MaterializedTable,
    threshold: float,
    window: int,
) -> DataFrame:
    """Return edges that, together with ``components``, connect every similar pair in an oversized bucket.

    Each component larger than the window forms a group, whose members need not be compared with each other again.
    All other vectors are ungrouped.
    """
    grouped = components.rows.withColumnRenamed("component", "group")
    large_components = store(
        grouped.groupBy("group").agg(uses()).where(F.col("uses") > window)
    )
    groups = store(large_components.attach_to(grouped, "group").select("id", "group"))
    bucket_members = bucket_members.join(groups.lookup(), "id", "left")
    vectors = vectors.select("id", "vector")
    tiled_dfs = [
        _build_ungrouped_tiles(bucket_members.where(F.col("group").isNull()), vectors)
    ]
    if groups.size:
        tiled_dfs.append(_build_group_tiles(bucket_members, vectors, groups, threshold))
    return reduce(
        DataFrame.union,
        (
            map_tiles(rows, partial(_find_tile_edges, threshold), EDGE_SCHEMA)
            for rows in tiled_dfs
        ),
    )


def _build_ungrouped_tiles(ungrouped: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build tiles that compare ungrouped vectors per bucket, or per space if that produces fewer pairs."""
    per_bucket_cost = (
        ungrouped.groupBy("space", "run")
        .count()
        .groupBy("space")
        .agg(F.sum(F.pow("count", 2)).alias("in_runs"))
    )
    all_pairs_cost = ungrouped.groupBy("space").agg(
        F.pow(F.count_distinct("id"), 2).alias("at_once"), uses()
    )
    with_costs = store(per_bucket_cost.join(all_pairs_cost, "space")).attach_to(
        ungrouped, "space"
    )
    group = F.when(F.col("in_runs") < F.col("at_once"), F.col("run")).otherwise(
        F.concat(F.lit("all "), "space")
    )
    assignments = store(
        with_costs.groupBy("id").agg(F.collect_set(group).alias("groups")),
        row_size=F.size("groups"),
    )
    members = vectors.join(assignments.lookup(), "id").select(
        "id", "vector", F.explode("groups").alias("group")
    )
    return build_tiles(
        members.withColumn("settled", F.lit(False)), F.lit(1 / BLOCK_VECTORS)
    )


def _build_group_tiles(
    bucket_members: DataFrame,
    vectors: DataFrame,
    groups: MaterializedTable,
    threshold: float,
) -> DataFrame:
    """Build tiles that compare each group, once across all passes, with non-members that share any of its buckets.

    A candidate is pruned if its angle to the group's centroid exceeds the group's radius plus the threshold angle,
    since it cannot match any member. Each pair of groups is compared in one direction only.
    """
    # Scale the vectors so that their products neither overflow nor underflow.
    scale = F.array_repeat(
        F.array_max(F.transform("vector", lambda x: F.abs(x))), F.size("vector")
    )
    vectors = vectors.withColumn(
        "scaled", F.zip_with("vector", scale, lambda x, max_abs: x / max_abs)
    )
    angle = F.acos(
        F.greatest(
            F.least(_cosine_similarity("scaled", "centre"), F.lit(1.0)), F.lit(-1.0)
        )
    )
    members = vectors.join(groups.lookup(), "id")
    centroids = _compute_centroids(
        members.select("group", F.col("scaled").alias("vector"))
    )
    radii = store(
        centroids.attach_to(members, "group")
        .groupBy("group")
        .agg(F.max(angle).alias("radius"))
    )

    bucket_groups = store(
        bucket_members.groupBy("run").agg(
            F.collect_set("group").alias("hosts"), uses()
        ),
        1 + F.size("hosts"),
    )
    assignments = bucket_groups.attach_to(bucket_members, "run").select(
        "id", "group", F.explode("hosts").alias("host")
    )
    assignments = assignments.where(
        F.col("group").isNull() | (F.col("group") > F.col("host"))
    )
    assignments = store(
        assignments.groupBy("id").agg(F.collect_set("host").alias("hosts")),
        row_size=F.size("hosts"),
    )
    candidates = vectors.join(assignments.lookup(), "id").select(
        *vectors.columns, F.explode("hosts").alias("group")
    )
    candidates = radii.attach_to(
        centroids.select("group", "centre").attach_to(candidates, "group"), "group"
    )
    is_within_bound = angle <= F.col("radius") + math.acos(threshold) + _ANGLE_ROUNDING
    candidates = store(
        candidates.where(is_within_bound).select(
            "group", "id", "vector", F.lit(False).alias("settled")
        )
    ).rows
    members = members.select("group", "id", "vector", F.lit(True).alias("settled"))
    return build_tiles(candidates.union(members), F.lit(1 / BLOCK_VECTORS), across=True)


def _find_tile_edges(
    threshold: float, members: list[dict]
) -> Iterator[tuple[int, int]]:
    left, right = split_tile(members)
    if not left or not right:
        return
    left_ids, right_ids = (
        np.array([row["id"] for row in side]) for side in (left, right)
    )
    left_indices, right_indices = np.nonzero(
        _tile_adjacency_matrix(threshold, left, right)
    )
    yield from zip(
        *local_connected_components(left_ids[left_indices], right_ids[right_indices])
    )


def _tile_adjacency_matrix(
    threshold: float, left: list[dict], right: list[dict]
) -> np.ndarray:
    """Return a tile's boolean adjacency matrix, upper triangular for a single-block tile so each pair appears once."""
    left_normalized, right_normalized = (
        _normalize_rows(np.array([row["vector"] for row in side]))
        for side in (left, right)
    )
    adjacency = left_normalized @ right_normalized.T >= threshold
    return np.triu(adjacency, 1) if left[0]["side"] == 0 else adjacency


def _compute_degrees(
    vectors: DataFrame, components: MaterializedTable, threshold: float
) -> MaterializedTable:
    """Return (id, component, n_links), where ``n_links`` is the vector's exact degree within its component.

    Vectors within half the threshold angle of their component's centroid form a clique, so a tight cluster of any
    size needs no pairwise comparisons. Only the remaining vectors are compared with all members, in tiles.
    """
    members = vectors.join(
        components.lookup("id", F.col("component").alias("group")), "id"
    )
    centroids = _compute_centroids(members)
    is_in_clique = _cosine_similarity("vector", "centre").between(
        math.sqrt((1 + threshold) / 2) + _ROUNDING, 1 + _ROUNDING
    )
    members = centroids.attach_to(members, "group").withColumn(
        "settled", F.coalesce(is_in_clique, F.lit(False))
    )
    members = store(members.select("group", "id", "settled", "vector")).rows

    clique_members = members.where("settled")
    clique_sizes = store(clique_members.groupBy("group").agg(uses()))
    clique_degrees = clique_sizes.attach_to(clique_members, "group").select(
        "group", "id", (F.col("uses") - 1).alias("n_links")
    )
    tiles = build_tiles(members, F.lit(1 / BLOCK_VECTORS))
    tile_degrees = map_tiles(
        tiles,
        partial(_count_tile_edges, threshold),
        "group long, id long, n_links long",
    )
    degrees_by_id = clique_degrees.union(tile_degrees).groupBy(
        "id", F.col("group").alias("component")
    )
    return store(degrees_by_id.agg(F.sum("n_links").alias("n_links")))


def _count_tile_edges(
    threshold: float, members: list[dict]
) -> Iterator[tuple[int, int, int]]:
    left, right = split_tile(members)
    if not left or not right:
        return
    adjacency = _tile_adjacency_matrix(threshold, left, right)
    for side, counts in ((left, adjacency.sum(axis=1)), (right, adjacency.sum(axis=0))):
        yield from (
            (row["group"], row["id"], count)
            for row, count in zip(side, counts.tolist())
        )
