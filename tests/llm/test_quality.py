"""Tests for the quality classifier."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm.quality import fit_temperature, fit_quality_model, score_quality
from barcast.llm.queries import quality_scores
from barcast.llm.random_indexing import fit_word_vectors
from barcast.llm.words import WordSplitter
from barcast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tests.support import index_by_key, to_records, run_sql

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    scores = index_by_key(quality_scores(spark, sample_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labelled = [
        scores[row["doc_id"]] | row
        for row in to_records(run_sql(sample_dir, "FROM labels"))
    ]
    held_out = [row for row in labelled if row["held_out"]]
    assert np.mean([row["predicted"] == row["quality"] for row in held_out]) > 0.95
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in held_out]) < 0.04


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    sentences = [
        "my cat eats food",
        "my dog eats food",
        "a bus needs fuel",
        "a van needs fuel",
    ]
    docs = documents(spark, [*sentences, random_text(random.Random(1), 300), None])
    vectors = fit_word_vectors(docs)
    cat, dog, bus = vectors.pool(WordSplitter()(pa.array(["cat", "dog", "bus"])))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog > 0.99 and cat @ bus < 0.5
    np.testing.assert_array_equal(
        fit_word_vectors(docs.coalesce(1)).table, vectors.table
    )


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    vocabulary = random_words(rng, 200)
    good_texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(30, 90))) for _ in range(80)
    ]
    junk_texts = [
        rng.choice([text.replace(" ", " $$$ "), f"{text.split()[0]} " * 50])
        for text in good_texts
    ]
    texts = [*good_texts, *junk_texts, *EDGE_CASE_TEXTS, " ".join(good_texts * 60)]
    docs = add_conflicting_columns(
        documents(
            spark, [*texts, good_texts[0], good_texts[0]], [*range(len(texts)), 0, None]
        ),
        "quality",
        "label",
    )
    label_rows = [(doc_id, int(doc_id < 80)) for doc_id in range(160) if doc_id % 4]
    labels = create_small_dataframe(
        spark,
        [*label_rows, *label_rows[:9], (None, 0), (0, None), (4, 7), (10**9, 0)],
        LABEL_SCHEMA,
    )

    rows = to_records(
        score_quality(docs, fit_quality_model(docs, labels, max_examples=100))
    )
    assert len(rows) == len(texts) + 2 and list(rows[0]) == docs.columns
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["score"] > 0.5 for row in rows[:160:4]] == [True] * 20 + [False] * 20
    assert len({row["score"] for row in rows if row["text"] == good_texts[0]}) == 1
    assert len({row["score"] for row in rows if not (row["text"] or "").strip()}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, create_small_dataframe(spark, [], LABEL_SCHEMA))
    assert {row["score"] for row in to_records(score_quality(docs, model))} == {0.5}


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
