"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.bpe import encode_and_decode
from barcast.llm.decontamination import drop_contaminated
from barcast.llm.frames import temp_column_name
from barcast.llm.line_dedup import remove_boilerplate_lines
from barcast.llm.near_dedup import drop_near_duplicates
from barcast.llm.quality import fit_quality_model, score_quality
from barcast.llm.queries import (
    MIN_QUALITY,
    WORD_TOKENIZER,
    is_held_out,
    read_corpus_table,
)
from barcast.llm.vocabulary import load_vocabulary, tokenizer_path
from barcast.sinks.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents that score below ``MIN_QUALITY``.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_column=score_col)
        .where(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping each only in its first document, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents that were already null or blank are kept.
    """
    n_lines_col = temp_column_name()
    n_removed_col = temp_column_name()
    cleaned = remove_boilerplate_lines(
        docs, keep_first=True, count_columns=(n_lines_col, n_removed_col)
    )
    is_changed = F.col(n_removed_col) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
    return cleaned.where(~is_changed | F.col("text").rlike(r"\S")).drop(
        n_lines_col, n_removed_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of near-duplicates (at least 80% similarity on five-word shingles).

    Null and blank texts never match other documents and are kept. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and the SHA-256 of its decoded text. Null text has no tokens."""
    vocabulary = load_vocabulary(tokenizer_path(WORD_TOKENIZER))
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory.

    Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
