"""Near-duplicate detection: MinHash LSH candidate generation, odd sketch filtering and exact Jaccard verification.

Buckets are never exploded into all their pairs. Identical shingle sets are deduplicated first. Each bucket member is
then compared with one pivot, which connects most duplicate clusters in linear time. If a bucket still spans several
connected components, all its remaining pairs are checked in tiles of bounded size, so that no edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from barcast.llm.batches import (
    to_valid_utf8,
    iter_document_slices,
    matrix_to_list_array,
)
from barcast.llm.components import EDGE_SCHEMA, connected_components
from barcast.llm.frames import (
    TILE,
    MaterializedTable,
    left_join_as_struct,
    map_tiles,
    temp_column_name,
    store,
    split_tile,
    build_tiles,
    uses,
)
from barcast.llm.minhash import SKETCH_WORDS, MinHasher, hamming_distances

# Capacity of one tile block, in documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 1_000_000

_SKETCH_SCHEMA = "id long, text_hash long, n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
_CANDIDATE_SCHEMA = "group long, low_block long, high_block long, id long, component long, partners array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents share an edge if their shingle sets have
    a Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected component,
    and that document is kept. An edge exactly at the threshold is missed with a probability of about ``miss_rate``.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have no shingles and
    never match. Texts are never truncated. Rows with the same id count as one document, represented by the text with
    the most shingles. Rows with a null id are dropped. Other columns are ignored.
    """
    hasher = MinHasher(threshold, shingle_words, miss_rate)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        to_valid_utf8(text_column).cast("binary").alias("text"),
    )
    texts = texts.where(F.col("id").isNotNull()).withColumn(
        "text_hash", F.xxhash64("text")
    )

    sketches = _add_canonical_ids(_compute_sketches(texts, hasher))
    colliding = _find_band_collisions(
        sketches.where((F.col("id") == F.col("original")) & (F.col("n_shingles") > 0))
    )
    candidate_texts = texts.join(
        colliding.lookup("id", "text_hash"), ["id", "text_hash"], "left_semi"
    )
    candidate_texts = store(
        candidate_texts.select("id", "text").dropDuplicates(["id"])
    ).rows

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return map_tiles(
            candidates.join(candidate_texts, "id"),
            partial(_verify_pairs, hasher),
            EDGE_SCHEMA,
        )

    components = connected_components(
        verify_candidates(_pivot_candidates(colliding.rows, hasher))
    )
    if (
        remaining := _remaining_candidates(colliding.rows, components, hasher)
    ) is not None:
        components = connected_components(
            verify_candidates(remaining).union(components.rows)
        )

    labelled = components.select(F.col("id").alias("original"), "component").attach_to(
        sketches, "original", "left"
    )
    component = F.coalesce("component", "original")
    is_representative = F.col("id") == component
    return labelled.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows of ``docs`` that ``near_duplicate_groups`` marks as duplicates, leaving the rest unchanged.

    Rows with the same id are kept or dropped together, then deduplicated on id and text. Rows with a null id are
    never treated as near-duplicates.
    """
    groups = near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    duplicate_ids = store(groups.where(~F.col("kept")).select(id_column))
    match_column = temp_column_name()
    joined = left_join_as_struct(
        docs, duplicate_ids.lookup(), {id_column: F.col(id_column)}, match_column
    )
    deduplicated = joined.where(F.col(match_column).isNull()).drop(match_column)

    non_unique_ids = store(
        docs.groupBy(F.col(id_column).alias("id")).agg(uses()).where("uses > 1")
    )
    if not non_unique_ids.size:
        return deduplicated
    joined = left_join_as_struct(
        deduplicated, non_unique_ids.lookup(), {"id": F.col(id_column)}, match_column
    )
    is_unique = F.col(match_column).isNull()
    return (
        joined.where(is_unique)
        .union(joined.where(~is_unique).dropDuplicates([id_column, text_column]))
        .drop(match_column)
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute one fixed-size sketch row per id, used instead of the text in every step except exact verification."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_document_slices(batches):
            shingle_sets = [hasher.shingles(text) for text in batch["text"].to_pylist()]
            signatures = hasher.signatures(shingle_sets)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": matrix_to_list_array(hasher.band_keys(signatures)),
                    "sketch": matrix_to_list_array(hasher.odd_sketches(signatures)),
                }
            )

    sketches = texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    row_with_most_shingles = F.max_by(
        F.struct(*sketches.columns), F.struct("n_shingles", "text_hash")
    )
    return store(
        sketches.groupBy("id").agg(row_with_most_shingles.alias("row")).select("row.*")
    ).rows


def _add_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with an identical shingle set. Documents without shingles use their own id."""
    by_fingerprint = sketches.where(F.col("n_shingles") > 0).groupBy("fingerprint")
    canonical_ids = store(
        by_fingerprint.agg(F.min("id").alias("original"), uses()).where("uses > 1")
    )
    joined = canonical_ids.attach_to(sketches, "fingerprint", "left")
    return joined.withColumn("original", F.coalesce("original", "id")).drop(
        "fingerprint", "uses"
    )


def _find_band_collisions(sketches: DataFrame) -> MaterializedTable:
    """Return the sketches that collide in at least one band, with their shared ``buckets`` and total bucket size."""
    members = sketches.select("id", F.explode("bands").alias("bucket"))
    shared_buckets = store(members.groupBy("bucket").agg(uses()).where("uses > 1"))
    collisions = shared_buckets.attach_to(members, "bucket").groupBy("id")
    collisions = collisions.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("uses").alias("collisions")
    )
    return store(collisions.join(sketches.drop("original"), "id"))


def _block_fraction(n_shingles: Column) -> Column:
    return F.greatest(F.lit(1 / BLOCK_DOCUMENTS), n_shingles / BLOCK_SHINGLES)


def _pivot_candidates(colliding: DataFrame, hasher: MinHasher) -> DataFrame:
    """Build tiles that pair each document with the pivots of its buckets, filtered by odd sketch distance.

    The pivot is the member with the most collisions, which is the most central one in a near-duplicate cluster.
    """
    members = colliding.select(
        "id", "collisions", "n_shingles", "sketch", F.explode("buckets").alias("bucket")
    )
    pivot_agg = F.max_by(
        F.struct("id", "collisions", "n_shingles", "sketch"),
        F.struct("collisions", "id"),
    )
    pivots = store(
        members.groupBy("bucket").agg(pivot_agg.alias("pivot"), uses()),
        row_size=F.lit(3),
    )

    pivot = F.col("pivot")
    distance = sum(
        F.bit_count(F.col("sketch")[word].bitwiseXOR(pivot["sketch"][word]))
        for word in range(SKETCH_WORDS)
    )
    candidates = pivots.attach_to(members, "bucket").where(
        distance <= hasher.max_distance
    )
    block = F.pmod(
        F.xxhash64("id"),
        F.ceil(pivot["collisions"] * _block_fraction(pivot["n_shingles"])),
    )
    pivot_pairs = candidates.select(
        pivot["id"].alias("group"),
        block.alias("low_block"),
        block.alias("high_block"),
        "id",
    )
    partners_by_tile = (
        pivot_pairs.where("id != group")
        .groupBy(*TILE)
        .agg(F.collect_set("id").alias("partners"))
    )
    tile_rows = partners_by_tile.withColumn(
        "id", F.explode(F.array_append("partners", F.col("group")))
    )
    partners = F.when(F.col("id") == F.col("group"), F.col("partners")).otherwise(
        F.array()
    )
    return tile_rows.select(
        *TILE, "id", F.col("id").alias("component"), partners.alias("partners")
    )


def _remaining_candidates(
    colliding: DataFrame, components: MaterializedTable, hasher: MinHasher
) -> DataFrame | None:
    """Return tiles of all unconnected pairs that share a bucket and pass the sketch filter, or None if none do."""
    members = colliding.join(components.lookup(), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    members = members.withColumn("group", F.explode("buckets"))
    component_counts = members.groupBy("group", "component").count().groupBy("group")
    buckets = component_counts.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("components"),
        F.sum("count").alias("uses"),
    )
    # Skip buckets of size two: their only pair includes the pivot and has already been checked.
    unresolved_buckets = store(
        buckets.where("components > 1 AND uses > 2").drop("components")
    )
    if not unresolved_buckets.size:
        return None
    unresolved = unresolved_buckets.attach_to(members, "group").withColumn(
        "settled", F.col("component") == F.col("largest")
    )
    unresolved = unresolved.select(
        "group", "id", "settled", "component", "n_shingles", "bands", "sketch"
    )
    tile_rows = build_tiles(unresolved, _block_fraction(F.col("n_shingles")))
    candidates = store(
        map_tiles(tile_rows, partial(_filter_candidates, hasher), _CANDIDATE_SCHEMA)
    )
    return candidates.rows if candidates.size else None


def _filter_candidates(hasher: MinHasher, members: list[dict]) -> Iterator[tuple]:
    """Yield the tile members that belong to a candidate pair, listing each pair under only one of its members."""
    left, right = (
        {
            name: np.array([row[name] for row in side], np.int64)
            for name in ("id", "component", "bands", "sketch")
        }
        for side in split_tile(members)
    )
    if not len(left["id"]) or not len(right["id"]):
        return
    bucket, low_block, high_block = (members[0][key] for key in TILE)
    is_candidate = (
        hamming_distances(left["sketch"], right["sketch"]) <= hasher.max_distance
    )
    is_candidate &= left["component"][:, None] != right["component"]
    if low_block == high_block:
        is_candidate = np.triu(is_candidate)
    # A pair that collides in several bands is only emitted for the first one.
    for band in range(members[0]["bands"].index(bucket)):
        is_candidate &= left["bands"][:, band, None] != right["bands"][:, band]

    partners = dict.fromkeys(right["id"][is_candidate.any(axis=0)].tolist(), ())
    partners |= {
        int(left["id"][row]): right["id"][is_candidate[row]]
        for row in np.flatnonzero(is_candidate.any(axis=1))
    }
    for row in members:
        if row["id"] in partners:
            yield bucket, low_block, high_block, row["id"], row["component"], partners[
                row["id"]
            ]


def _verify_pairs(hasher: MinHasher, members: list[dict]) -> Iterator[tuple[int, int]]:
    """Yield the pairs in a tile that pass the exact Jaccard check, skipping those that are already connected."""
    shingles_by_id = {row["id"]: hasher.shingles(row["text"]) for row in members}
    labels = {row["id"]: row["component"] for row in members}
    for row in members:
        for partner in row["partners"]:
            row_label, partner_label = labels[row["id"]], labels[partner]
            if row_label != partner_label and hasher.are_similar(
                shingles_by_id[row["id"]], shingles_by_id[partner]
            ):
                labels = {
                    doc_id: row_label if label == partner_label else label
                    for doc_id, label in labels.items()
                }
                yield row["id"], partner
