"""Tests for near-duplicate document detection, checked against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from barcast.llm import near_dedup
from barcast.llm.minhash import MinHasher, hamming_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    smallest_connected,
    add_conflicting_columns,
    replace_random_words,
    random_words,
)
from tests.support import assert_same_rows, index_by_key

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_CASE))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_groups(texts, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * n_shared
        >= threshold_percent
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in smallest_connected(shingle_sets, edges).items()
    }


def make_near_duplicate_texts():
    """Generate copies on both sides of the threshold, pairs exactly at and below it, and a chain of shifted texts."""
    rng = random.Random(1)
    original = random_text(rng, 200)
    chain_words = random_words(rng, 400)
    long_text = random_text(rng, 30_000)
    boundary_words = random_words(rng, 208)
    texts = [original] * 20 + [
        original.upper().replace(" ", "\n\t"),
        long_text,
        replace_random_words(rng, long_text, 50),
    ]
    for _ in range(120):
        texts.append(
            replace_random_words(
                rng, rng.choice([original, *texts[23:]]), rng.randint(1, 5)
            )
        )
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 9)]
    texts += [
        " ".join(words)
        for words in (
            boundary_words[:104],
            boundary_words[:89],
            boundary_words[104:],
            boundary_words[104:192],
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "b a",
        "\xc9",
        "\xe9",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("percent", "is_cramped"), [(85, True), (80, False)])
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, request, percent, is_cramped
):
    if is_cramped:
        monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
        request.getfixturevalue("without_broadcasts")
    texts = make_near_duplicate_texts()
    groups = near_dedup.near_duplicate_groups(
        add_conflicting_columns(documents(spark, texts)), percent / 100
    )
    assert index_by_key(groups, "doc_id") == expected_groups(texts, percent)


def test_drop_near_duplicates_preserves_columns_with_null_and_duplicate_ids(spark):
    text = random_text(random.Random(2), 80)
    other_text = random_text(random.Random(3), 20)
    ids = [1, 1, 2, 2, None, 3, 3, 4, 5]
    docs = add_conflicting_columns(
        documents(
            spark, [text, text, text, text, text, text, other_text, None, None], ids
        )
    )
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert_same_rows(near_dedup.drop_near_duplicates(docs), expected)


@pytest.mark.parametrize("similarity", [0.85, 0.95])
def test_odd_sketches_estimate_high_similarity_accurately_and_retain_similar_pairs(
    similarity,
):
    hasher = MinHasher(0.85, 5, 1e-6)
    n_shared = round(400 * similarity)
    unions = np.random.default_rng(0).integers(
        1 << 63, size=(300, 400), dtype=np.uint64
    )
    left_signatures = hasher.signatures(list(unions))
    right_signatures = hasher.signatures(list(unions[:, :n_shared]))
    distances = hamming_distances(
        hasher.odd_sketches(left_signatures), hasher.odd_sketches(right_signatures)
    )
    errors = hasher.estimate(distances.diagonal()) - similarity
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025
    assert (distances <= hasher.max_distance).tolist() == np.eye(
        300, dtype=bool
    ).tolist()
    assert (
        (hasher.band_keys(left_signatures) == hasher.band_keys(right_signatures))
        .any(axis=1)
        .all()
    )
