"""Pack conversations into prefix trees, so that shared leading turns are tokenized and stored once.

A tree's nodes, ordered by ``node_no``, form one training sequence. Position ids and attention intervals give every
token exactly the context it would have in each of its conversations alone.

Conversations are grouped using hashes, so their texts are shuffled directly to the partition that builds their tree.
A second shuffle is needed only when too many conversations share a prefix for a broadcast join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.batches import (
    to_valid_utf8,
    map_rows,
    lengths_to_offsets,
    slice_bounds,
)
from barcast.llm.chat_template import format_turn, parse_turn, unescape
from barcast.llm.frames import MaterializedTable, store, uses
from barcast.llm.token_counts import TokenCounter
from barcast.llm.transducer import Decoder
from barcast.llm.vocabulary import Vocabulary

# Conversations are sorted by the hashes of this many leading turns, which bounds the size of the sort key.
_SORT_KEY_TURNS = 64

# Turns are batched for tokenization until the batch reaches this many characters.
_TOKENIZE_BATCH_CHARS = 2 << 20

_NODE_SCHEMA = (
    "tree_id long, node_no long, parent_no long, turn_no long, conv_ids array<long>, formatted string, "
    "token_start long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>, "
    "ancestor_intervals array<struct<start: long, end: long>>"
)
_TURN_SCHEMA = "conv_ids array<long>, tree_id long, turn_no long, role string, text string, loss_text string, formatted_chars long"


class _Turn(NamedTuple):
    conv_id: int | None
    formatted: str
    token_ids: np.ndarray
    loss: slice


class _Node(NamedTuple):
    tree_id: int | None
    node_no: int
    parent_no: int | None
    turn_no: int
    conv_ids: list[int | None]
    formatted: str
    token_start: int
    token_ids: np.ndarray
    position_ids: np.ndarray
    loss_mask: np.ndarray
    ancestor_intervals: list[tuple[int, int]]

    def visible_intervals(self) -> list[tuple[int, int]]:
        """Return the token intervals a child can attend to (this node and its ancestors), merging adjacent ones."""
        intervals = list(self.ancestor_intervals)
        start = self.token_start
        if intervals and intervals[-1][1] == start:
            start, _ = intervals.pop()
        return [*intervals, (start, self.token_start + len(self.token_ids))]


def build_chat_trees(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 32_768,
    max_conversations: int = 1_024,
) -> DataFrame:
    """Build prefix trees from (conv_id, turn, role, text) rows, returning one row per node.

    A node is a ``formatted`` turn shared by all its ``conv_ids`` at index ``turn_no``. Nodes are in depth-first order,
    and ``tree_id`` is the id of the tree's first conversation. ``token_ids`` begin at ``token_start`` in the tree's
    sequence, while ``position_ids`` are relative to the start of the conversation. A token attends to earlier tokens in
    its node and to the ``ancestor_intervals`` of the sequence. ``loss_mask`` selects the assistant's text.

    A new tree is started when the current one reaches ``max_tokens`` or ``max_conversations``, and at partition
    boundaries, but only between conversations. A common prefix can therefore be spread over any number of tasks, and
    nothing is truncated. Turns are streamed, so a conversation does not need to fit in memory.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are kept as separate turns.
    Null roles and texts become empty strings. Different texts with the same ``turn`` and role may not be fully
    deduplicated across conversations. Rows with a null ``conv_id`` form one conversation. Empty input produces no
    nodes. Other columns are ignored.
    """
    if not vocabulary.is_lossless:
        raise ValueError(
            "chats need a vocabulary whose tokens spell their text exactly"
        )
    df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8("text").alias("text"),
    )
    # Hash the id to get a non-null join key, so both joins can reuse one shuffle if they need it.
    df = df.withColumn("conv_key", F.xxhash64("conv_id"))
    prefixes = _find_shared_prefixes(df)
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"
    build_nodes = partial(
        _build_prefix_trees, vocabulary, max_tokens, max_conversations
    )

    def build_trees(sorted_df: DataFrame) -> DataFrame:
        return map_rows(
            sorted_df.select("conv_id", "role", "text"), build_nodes, _NODE_SCHEMA
        )

    unshared_df = df.join(
        prefixes.lookup("conv_key"), "conv_key", "left_anti"
    ).repartition("conv_key")
    shared_df = df.join(prefixes.lookup(), "conv_key").repartitionByRange(
        "opening", "conv_id"
    )
    return build_trees(unshared_df.sortWithinPartitions(*sort_keys)).union(
        build_trees(shared_df.sortWithinPartitions("opening", *sort_keys))
    )


def _find_shared_prefixes(rows: DataFrame) -> MaterializedTable:
    """Return the ``conv_key`` and leading turn hashes (``opening``) of conversations that share their first turn."""
    hashes_df = rows.select(
        "conv_key", "turn", "role", F.xxhash64("role", "text").alias("hash")
    )
    turn_rank = F.row_number().over(
        Window.partitionBy("conv_key").orderBy(F.asc_nulls_last("turn"), "role", "hash")
    )
    leading_df = hashes_df.withColumn("place", turn_rank).where(
        F.col("place") <= _SORT_KEY_TURNS
    )
    prefix = F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"]
    prefixes_df = store(
        leading_df.groupBy("conv_key").agg(
            prefix.alias("opening"), prefix[0].alias("first")
        )
    ).rows
    shared_first_turns = store(
        prefixes_df.groupBy("first").agg(uses()).where("uses > 1")
    )
    shared_df = shared_first_turns.attach_to(
        prefixes_df, "first", spread_by=["conv_key"]
    ).select("conv_key", "opening")
    return store(shared_df, row_size=F.ceil(F.size("opening") / 4))


def read_chat_trees(nodes_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation's turns from the tokens and masks produced by ``build_chat_trees``.

    The output columns are ``conv_id``, ``tree_id``, ``turn_no``, ``role``, ``text``, ``loss_text`` (the unescaped text
    selected by the loss mask) and ``formatted_chars``. Each node is decoded once, regardless of how many conversations
    share it, and node order is preserved.
    """

    def decode_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary, readable=True)
        slices = (
            rows[bounds]
            for rows in batches
            for bounds in slice_bounds(rows["token_ids"].value_lengths().to_numpy())
        )
        for batch in slices:
            offsets = lengths_to_offsets(batch["token_ids"].value_lengths().to_numpy())
            tokens = batch["token_ids"].flatten().to_numpy()
            loss_indices = np.flatnonzero(
                batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
            )
            formatted = decoder.decode_each(tokens, offsets)
            loss_texts = decoder.decode_each(
                tokens[loss_indices], np.searchsorted(loss_indices, offsets)
            )
            roles, texts = zip(*map(parse_turn, formatted))
            yield pa.record_batch(
                {
                    "conv_ids": batch["conv_ids"],
                    "tree_id": batch["tree_id"],
                    "turn_no": batch["turn_no"],
                    "role": roles,
                    "text": texts,
                    "loss_text": [unescape(text) for text in loss_texts],
                    "formatted_chars": [len(turn) for turn in formatted],
                }
            )

    turns_df = nodes_df.select(
        "conv_ids", "tree_id", "turn_no", "token_ids", "loss_mask"
    ).mapInArrow(decode_nodes, _TURN_SCHEMA)
    return turns_df.select(
        F.explode("conv_ids").alias("conv_id"), *turns_df.columns[1:]
    )


class _PrefixTree:
    """A prefix tree built turn by turn. Input is sorted, so each conversation is compared only to the previous one."""

    def __init__(self, tree_id: int | None):
        self._tree_id = tree_id
        self.n_tokens = self.n_conversations = self._n_nodes = 0
        self._unreleased: list[_Node] = []
        self._path: list[_Node] = []
        self._current: _Node | None = None

    def begins_with(self, turn: _Turn) -> bool:
        return self._path[0].formatted == turn.formatted

    def add(self, depth: int, turn: _Turn) -> None:
        self.n_conversations += depth == 0
        if depth < len(self._path) and self._path[depth].formatted == turn.formatted:
            self._current = self._path[depth]
        else:
            self._current = self._new_node(self._current, depth, turn)
            self._path[depth:] = [self._current]
            self._unreleased.append(self._current)
        self._current.conv_ids.append(turn.conv_id)

    def release(self) -> list[_Node]:
        """Flush and return the buffered nodes. Afterwards, only the current conversation can be extended."""
        nodes, self._unreleased, self._path = self._unreleased, [], []
        return nodes

    def _new_node(self, parent: _Node | None, depth: int, turn: _Turn) -> _Node:
        start_position = parent.position_ids[-1] + 1 if parent else 0
        n_tokens = len(turn.token_ids)
        loss_mask = np.zeros(n_tokens, bool)
        loss_mask[turn.loss] = True
        node = _Node(
            tree_id=self._tree_id,
            node_no=self._n_nodes,
            parent_no=parent.node_no if parent else None,
            turn_no=depth,
            conv_ids=[],
            formatted=turn.formatted,
            token_start=self.n_tokens,
            token_ids=turn.token_ids,
            position_ids=np.arange(start_position, start_position + n_tokens),
            loss_mask=loss_mask,
            ancestor_intervals=parent.visible_intervals() if parent else [],
        )
        self._n_nodes += 1
        self.n_tokens += n_tokens
        return node


def _batch_formatted_turns(
    rows: Iterator[dict],
) -> Iterator[list[tuple[dict, tuple[str, str, str]]]]:
    batch, n_chars = [], 0
    for row in rows:
        parts = format_turn(row["role"], row["text"])
        batch.append((row, parts))
        n_chars += sum(map(len, parts))
        if n_chars >= _TOKENIZE_BATCH_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _tokenize_turns(vocabulary: Vocabulary, rows: Iterator[dict]) -> Iterator[_Turn]:
    """Tokenize delimiters and text separately, so no token spans both and the loss mask covers exactly the text."""
    tokenizer = None
    for batch in _batch_formatted_turns(rows):
        tokenizer = tokenizer or TokenCounter(vocabulary)
        unique_parts = list({part for _, parts in batch for part in parts})
        tokens_by_part = dict(
            zip(
                unique_parts,
                tokenizer.encode_ordinary(pa.array(unique_parts, pa.large_string())),
            )
        )
        for row, parts in batch:
            prefix_ids, text_ids, suffix_ids = (tokens_by_part[part] for part in parts)
            loss_slice = (
                slice(len(prefix_ids), -len(suffix_ids))
                if row["role"] == "assistant"
                else slice(0)
            )
            yield _Turn(
                row["conv_id"],
                "".join(parts),
                np.concatenate((prefix_ids, text_ids, suffix_ids)),
                loss_slice,
            )


def _build_prefix_trees(
    vocabulary: Vocabulary,
    max_tokens: int,
    max_conversations: int,
    rows: Iterator[dict],
) -> Iterator[_Node]:
    tree = None
    conversations = groupby(_tokenize_turns(vocabulary, rows), attrgetter("conv_id"))
    for depth, turn in chain.from_iterable(
        enumerate(turns) for _, turns in conversations
    ):
        if depth == 0:
            has_capacity = (
                tree
                and tree.n_tokens < max_tokens
                and tree.n_conversations < max_conversations
            )
            if not (has_capacity and tree.begins_with(turn)):
                yield from tree.release() if tree else ()
                tree = _PrefixTree(turn.conv_id)
        tree.add(depth, turn)
        if tree.n_tokens >= max_tokens:
            yield from tree.release()
    yield from tree.release() if tree else ()
