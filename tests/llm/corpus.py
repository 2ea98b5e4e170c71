"""Test documents and helpers. All data is synthetic, including the edge-case and malformed rows."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "line",
    "site",
    "group",
    "component",
    "text_hash",
    "kept",
    "score",
    "n_lines",
    "spans",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's we're I'LL 'tis o''s !'s they've\n\n\n  x  \n y \x1c z ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endoftext| <|ENDOFTEXT|>",
    "Stra\N{LATIN SMALL LETTER SHARP S}e e\N{COMBINING ACUTE ACCENT} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}z",
    "\N{GREEK CAPITAL LETTER ALPHA}\N{GREEK CAPITAL LETTER SIGMA} \N{GRINNING FACE}\N{NO-BREAK SPACE}\x00 12345",
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{IDEOGRAPHIC SPACE}\N{VULGAR FRACTION ONE HALF}",
    "a" * 3001 + " " * 700 + "=" * 999 + "ab" * 800,
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split()
    for index, word in zip(
        rng.sample(range(len(words)), count), random_words(rng, count), strict=True
    ):
        words[index] = word
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or [None] * len(texts)
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def smallest_connected(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, propagating labels until convergence."""
    labels = {node: node for node in ids}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
