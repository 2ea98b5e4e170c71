"""Detect and drop documents that contain exact or approximate matches of benchmark passages."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import (
    CharacterLookupTable,
    to_valid_utf8,
    to_code_points,
    iter_document_slices,
)
from barcast.llm.frames import left_join_as_struct, temp_column_name, store
from barcast.llm.qgrams import Match, QGramIndex, build_indexes

# A block's index uses up to about 50 bytes per character in each task.
BLOCK_CHARS = 2_000_000

_CONTAMINATION_SCHEMA = (
    "id long, item_id long, start long, end long, edits long, coverage double"
)
_SPACE = ord(" ")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 64,
    error_rate: float = 0.08,
    min_chars: int = 20,
    block_chars: int = BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) that it contains in whole or in part.

    Texts are normalized by lowercasing and collapsing each run of non-alphanumeric characters to one space. Each item
    is split into sliding windows of ``window`` characters with stride 1; a shorter item is a single window. A document
    is contaminated if it matches any window with at most ``error_rate`` edits per character. Items shorter than
    ``min_chars``, including null and empty ones, are skipped because they would match by chance.

    The output columns are the document id, ``item_id``, the ``start`` and ``end`` code point offsets of the span
    covering all matches (accurate to within the edit budget), ``edits`` (the best window's edit distance), and
    ``coverage`` (the fraction of the item that matched).

    Documents are not shuffled. They are scanned in full once per ``block_chars`` characters of the benchmark.
    Null and empty documents never match. Benchmark items are deduplicated, duplicate documents produce duplicate
    rows, null ids are reported as null, and other columns are ignored.
    """
    if not 0 <= error_rate <= 0.25:
        raise ValueError("the error rate must lie between 0 and 0.25")
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        to_valid_utf8(text_column).alias("text"),
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    ).distinct()
    items = store(items, row_size=F.length("text") + 1)
    n_blocks = max(math.ceil(items.size / block_chars), 1)

    block_results = []
    for block in range(n_blocks):
        block_items = items.rows.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        passages = _build_passages(block_items["text"].combine_chunks(), min_chars)
        sizes = {item_idx: len(passage) for item_idx, passage in passages.items()}
        scan = partial(
            _scan_documents,
            build_indexes(passages, window, error_rate),
            block_items["item_id"].combine_chunks(),
            sizes,
        )
        block_results.append(store(texts.mapInArrow(scan, _CONTAMINATION_SCHEMA)).rows)
    return reduce(DataFrame.union, block_results).withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the rest unchanged.

    Rows with the same id are kept or dropped together, as are all rows with a null id.
    """
    matches = find_contamination(docs, benchmark, id_column=id_column, **options)
    contaminated_ids = store(matches.select(id_column).distinct())
    match_column = temp_column_name()
    joined = left_join_as_struct(
        docs, contaminated_ids.lookup(), {id_column: F.col(id_column)}, match_column
    )
    return joined.where(F.col(match_column).isNull()).drop(match_column)


def _normalize_char(character: str) -> int:
    if not character.isalnum():
        return _SPACE
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def _normalize_texts(
    texts: pa.Array, char_table: CharacterLookupTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized characters, their original positions, and the original text offsets."""
    code_points, offsets = to_code_points(texts)
    characters = char_table(code_points)
    keep_mask = characters != _SPACE
    keep_mask[1:] |= characters[:-1] != _SPACE
    keep_mask[offsets[offsets < len(keep_mask)]] = True
    source_positions = np.flatnonzero(keep_mask)
    return characters.take(source_positions), source_positions, offsets


def _build_passages(items: pa.Array, min_chars: int) -> dict[int, np.ndarray]:
    characters, source_positions, offsets = _normalize_texts(
        items, CharacterLookupTable(_normalize_char)
    )
    passages = {}
    for item_idx, passage in enumerate(
        np.split(characters, np.searchsorted(source_positions, offsets[1:-1]))
    ):
        alnum_positions = np.flatnonzero(passage != _SPACE)
        if (
            len(alnum_positions)
            and alnum_positions[-1] + 1 - alnum_positions[0] >= min_chars
        ):
            passages[item_idx] = passage[alnum_positions[0] : alnum_positions[-1] + 1]
    return passages


class _ContaminationStats:
    """Aggregated match statistics for one benchmark item in one document."""

    def __init__(self):
        self.start = math.inf
        self.end = -math.inf
        self.edits = math.inf
        self.windows = set()

    def add(self, match: Match) -> None:
        self.start, self.end = min(self.start, match.end - match.length), max(
            self.end, match.end
        )
        self.edits = min(self.edits, match.edits)
        self.windows.add((match.first, match.first + match.length))

    @property
    def covered_chars(self) -> int:
        window_pairs = pairwise([(0, 0), *sorted(self.windows)])
        return sum(
            stop - max(start, prev_stop)
            for (_, prev_stop), (start, stop) in window_pairs
        )


def _scan_documents(
    indexes: list[QGramIndex],
    item_ids: pa.Array,
    sizes: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    char_table = CharacterLookupTable(_normalize_char)
    for batch in iter_document_slices(batches, limit=200_000):
        characters, source_positions, offsets = _normalize_texts(
            batch["text"], char_table
        )
        bounds = np.searchsorted(source_positions, offsets)
        stats_by_pair = defaultdict(_ContaminationStats)
        for index in indexes:
            for match in index.search(characters, bounds):
                stats_by_pair[match.text, match.passage].add(match)
        if not stats_by_pair:
            continue
        doc_indices, item_indices = np.array(list(stats_by_pair)).T
        spans = np.array(
            [(stats.start, stats.end - 1) for stats in stats_by_pair.values()]
        ).T
        first, last = (
            source_positions[
                spans.clip(bounds[doc_indices], bounds[doc_indices + 1] - 1)
            ]
            - offsets[doc_indices]
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indices),
                "item_id": item_ids.take(item_indices),
                "start": first,
                "end": last + 1,
                "edits": [stats.edits for stats in stats_by_pair.values()],
                "coverage": [
                    stats.covered_chars / sizes[item_idx]
                    for (_, item_idx), stats in stats_by_pair.items()
                ],
            }
        )
