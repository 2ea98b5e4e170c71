"""Join and grouping helpers that keep task sizes bounded under key skew."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barcast.llm.batches import map_rows
from barcast.session import shuffle_partition_count
from barcast.sinks.scratch import materialize

# Keeps a broadcast below about 50 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 500_000

# Approximate number of rows per salt value when a hot key is split in a shuffle join.
ROWS_PER_SALT = 100_000

TILE = ("group", "low_block", "high_block")


@dataclass(frozen=True)
class MaterializedTable:
    """A table materialized to shared storage, with its size as measured during the write."""

    rows: DataFrame
    size: int

    def lookup(self, *columns: str | Column) -> DataFrame:
        """Select ``columns`` (all by default) as the lookup side of a join, which has one row per key.

        Hints a broadcast join for small tables, else a shuffle hash join. Use :meth:`attach_to` if keys may be skewed.
        """
        rows = self.rows.select(*columns or "*")
        return (
            F.broadcast(rows)
            if self.size <= MAX_BROADCAST_ROWS
            else rows.hint("shuffle_hash")
        )

    def select(self, *columns: str | Column) -> MaterializedTable:
        return MaterializedTable(self.rows.select(*columns), self.size)

    def where(self, condition: Column) -> MaterializedTable:
        return MaterializedTable(self.rows.where(condition), self.size)

    def attach_to(
        self,
        rows: DataFrame,
        key: str,
        how: str = "inner",
        spread_by: Sequence[str] = ("id",),
    ) -> DataFrame:
        """Join ``rows``, which may be arbitrarily skewed on ``key``, to this table, which has one row per key.

        The table's ``uses`` column gives the approximate row count per key; if absent, counts are computed from
        ``rows``. If the table is too large to broadcast, hot keys are salted by a hash of ``spread_by`` and their
        lookup rows are replicated for each salt value.
        """
        if self.size <= MAX_BROADCAST_ROWS:
            return rows.join(self.lookup(), key, how)
        key_counts = (
            self.rows if "uses" in self.rows.columns else rows.groupBy(key).agg(uses())
        )
        salt_counts = key_counts.select(
            key, F.ceil(F.col("uses") / ROWS_PER_SALT).alias("salts")
        )
        hot_keys = store(salt_counts.where("salts > 1"))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys.lookup(), key, "left")
                .fillna({"salts": 1})
                .withColumn("salt", salt)
                .drop("salts")
            )

        salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread_by), "salts"))
        replicated_lookup = add_salt(
            self.rows, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        return salted_rows.join(
            replicated_lookup.hint("shuffle_hash"), [key, "salt"], how
        ).drop("salt")


def uses() -> Column:
    """Return a row count aggregate aliased to ``uses``, as expected by ``MaterializedTable.attach_to``."""
    return F.count("*").alias("uses")


def store(rows: DataFrame, row_size: Column | None = None) -> MaterializedTable:
    """Materialize ``rows`` to shared storage so they survive executor loss.

    The recorded size is the row count, or the sum of ``row_size`` if given.
    """
    observation = Observation()
    size = F.count("*") if row_size is None else F.sum(row_size)
    materialized = materialize(rows.observe(observation, size.alias("size")))
    return MaterializedTable(materialized, observation.get["size"] or 0)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_as_struct(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    struct_column: str,
) -> DataFrame:
    """Left join ``lookup_df`` as a single ``struct_column`` (null if unmatched), leaving existing columns unchanged.

    ``keys`` maps columns of ``lookup_df`` to expressions over ``rows``. Join keys use null-safe equality.
    """
    struct_df = lookup_df.select(F.struct("*").alias(struct_column))
    return rows.join(
        struct_df,
        [F.col(struct_column)[key].eqNullSafe(value) for key, value in keys.items()],
        "left",
    )


def build_tiles(
    members: DataFrame, block_fraction: Column, across: bool = False
) -> DataFrame:
    """Replicate rows of (group, id, settled, ...) into bounded-size tiles for pairwise comparison within each group.

    Each group is hash-partitioned into blocks, with each member taking up ``block_fraction`` of a block. A tile is a
    single block or a pair of blocks. Every pair of members is compared in exactly one tile, except that pairs of
    ``settled`` members are skipped, so a large group with few unsettled members takes linear time. ``side`` is 0 in
    a single-block tile, and otherwise -1 or 1 depending on the block. With ``across``, pairs of unsettled members are
    also skipped, and each group must have at least one settled member.
    """
    is_settled = F.col("settled")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1.0))).otherwise(0))
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(~is_settled).alias("open"),
        count_blocks(is_settled).alias("closed"),
        uses(),
    )
    n_unsettled_blocks = F.col("open")
    n_settled_blocks = F.col("closed")
    id_hash = F.xxhash64("id")
    block = F.when(
        is_settled, n_unsettled_blocks + F.pmod(id_hash, n_settled_blocks)
    ).otherwise(F.pmod(id_hash, n_unsettled_blocks))
    paired_block_stop = F.when(is_settled, n_unsettled_blocks).otherwise(
        n_unsettled_blocks + n_settled_blocks
    )
    paired_block_start = (
        F.when(is_settled, 0).otherwise(n_unsettled_blocks) if across else F.lit(0)
    )
    replicated = (
        store(block_counts.where(n_unsettled_blocks > 0))
        .attach_to(members, "group")
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(paired_block_start, paired_block_stop - 1)).alias(
                "other"
            ),
        )
    )
    return replicated.select(
        *members.columns,
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
    )


def map_tiles(
    rows: DataFrame, func: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. Unlike a grouped map, this has low overhead for many small tiles."""

    def process_partition(partition: Iterator[dict]) -> Iterator[tuple]:
        for _, members in groupby(partition, itemgetter(*TILE)):
            yield from func(list(members))

    return map_rows(
        rows.repartition(shuffle_partition_count(rows), *TILE).sortWithinPartitions(
            *TILE
        ),
        process_partition,
        schema,
    )


def split_tile(members: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split a tile into its left and right blocks. A single-block tile returns that block for both sides."""
    return [row for row in members if row["side"] <= 0], [
        row for row in members if row["side"] >= 0
    ]
