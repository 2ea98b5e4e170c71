"""Report queries that each apply one operator to a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import posixpath
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.batches import to_valid_utf8, map_rows
from barcast.llm.bpe import encode_and_decode
from barcast.llm.chat_trees import build_chat_trees, read_chat_trees
from barcast.llm.decontamination import find_contamination
from barcast.llm.embedding_dedup import embedding_duplicate_groups
from barcast.llm.line_dedup import remove_boilerplate_lines
from barcast.llm.near_dedup import near_duplicate_groups
from barcast.llm.page_archive import archive_pages, index_archive
from barcast.llm.pii import PII_PATTERNS, find_pii, fit_pii_tagger
from barcast.llm.quality import fit_quality_model, score_quality
from barcast.llm.token_counts import count_tokens
from barcast.llm.vocabulary import load_vocabulary, tokenizer_path
from barcast.sinks.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
TOKEN_LIMIT = 512


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` to WARC files, in a scratch directory by default, and return the per-page archive index."""
    archive_dir = archive_dir or new_scratch_path(spark)
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_archive(spark, archive_dir)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched ``benchmark`` items and maximum coverage of any one item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    matches = matches.agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.concat_ws(",", F.col("items").cast("array<string>")).alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        )
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    vocabulary = load_vocabulary(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Round-trip conversations through prefix trees and summarize each recovered conversation.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover all text under the loss mask, and ``formatted_chars`` covers the full templated text.
    """
    vocabulary = load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return map_rows(
        read_chat_trees(build_chat_trees(turns, vocabulary), vocabulary),
        _compute_conversation_digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


class _ChatDigest:
    def __init__(self):
        self._all_text = hashlib.sha256()
        self._loss_text = hashlib.sha256()
        self._n_turns = self._loss_chars = self._formatted_chars = 0

    def add(self, turn: dict) -> None:
        self._all_text.update(f"{turn['role']}\n{turn['text']}\n".encode())
        self._loss_text.update(turn["loss_text"].encode())
        self._n_turns += 1
        self._loss_chars += len(turn["loss_text"])
        self._formatted_chars += turn["formatted_chars"]

    def figures(self) -> tuple:
        loss_summary = self._loss_chars, self._loss_text.hexdigest()
        return (
            self._n_turns,
            self._all_text.hexdigest(),
            *loss_summary,
            self._formatted_chars,
        )


def _compute_conversation_digests(recovered: Iterator[dict]) -> Iterator[tuple]:
    """Yield one digest row per conversation.

    No sort is needed: turns come directly from the builder, grouped by tree and ordered within each conversation.
    """
    for _, turns in groupby(recovered, itemgetter("tree_id")):
        digests = defaultdict(_ChatDigest)
        for turn in turns:
            digests[turn["conv_id"]].add(turn)
        yield from ((conv_id, *digest.figures()) for conv_id, digest in digests.items())


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out as the classifier's test set."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more sources, returning the cleaned text with original and removed line counts."""
    cleaned = remove_boilerplate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label and its number of direct matches."""
    return embedding_duplicate_groups(read_corpus_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    vocabulary = load_vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.octet_length(to_valid_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pii_report(docs: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """Detect PII with a tagger trained on ``labelled_docs``.

    Each document's row has a match count per pattern, ``spans`` with all detections as comma-separated
    ``kind:start:end`` entries, and ``base_sha256``, the digest of that list restricted to pattern matches.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(docs, fit_pii_tagger(labelled_docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
