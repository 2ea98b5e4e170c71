"""Tests for benchmark decontamination, checked against brute-force alignment."""

import random

import numpy as np
import pytest

from barcast.llm import qgrams
from barcast.llm.batches import lengths_to_offsets
from barcast.llm.decontamination import drop_contaminated, find_contamination
from barcast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key

BENCHMARK_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using the full DP table."""
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (text_char != pattern_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(rng, characters, count):
    result = list(characters)
    for _ in range(count):
        pos = rng.randrange(len(result) + 1)
        result[pos : pos + rng.randint(0, 1)] = rng.choices(
            range(3), k=rng.randint(0, 1)
        )
    return result


@pytest.mark.parametrize("seed", range(12))
def test_qgram_filter_and_banded_alignment_match_brute_force(monkeypatch, seed):
    monkeypatch.setattr(qgrams, "MAX_HITS" if seed % 2 else "MAX_STRETCH", 50)
    rng = random.Random(seed)
    passages = [rng.choices(range(3), k=length) for length in (9, 13, 24, 41)] + [
        [1] * 30
    ]
    texts = [[], [1] * 60] + [
        rng.choices(range(3), k=rng.choice([0, 20]))
        + apply_random_edits(rng, passage[rng.choice([0, 2]) :], rng.randint(0, 7))
        for passage in passages * 4
    ]
    expected = {}
    for passage_idx, passage in enumerate(passages):
        length = min(len(passage), 24)
        for start in range(len(passage) - length + 1):
            for text_idx, text in enumerate(texts):
                if (
                    edits := substring_edit_distance(
                        passage[start : start + length], text
                    )
                ) <= int(0.15 * length):
                    expected[text_idx, passage_idx, start] = edits

    characters = np.array(sum(texts, []), np.int32)
    offsets = lengths_to_offsets([len(text) for text in texts])
    indexes = qgrams.build_indexes(
        {i: np.array(chars, np.int32) for i, chars in enumerate(passages)}, 24, 0.15
    )
    matches = [
        match for index in indexes for match in index.search(characters, offsets)
    ]
    worst_first = sorted(matches, key=lambda match: -match.edits)
    assert {
        (match.text, match.passage, match.first): match.edits for match in worst_first
    } == expected


def test_detects_exact_reformatted_edited_and_partial_leaks(spark):
    rng = random.Random(1)
    item = random_text(rng, 50)
    short_item = "Which planet has the most moons?"
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, None),
        (4, "one"),
        (5, random_text(rng, 50)),
    ]
    long_text = random_text(rng, 80_000)
    texts = [
        f"{long_text} {item} end",
        "\N{GRINNING FACE}.. " + item.upper().replace(" ", "!!\n "),
        "".join(
            "0" if pos % 20 == 7 else character for pos, character in enumerate(item)
        ),
        f"so {item[100:190]} then",
        "which planet has the mosst moons",
        item[:45],
        item[45:90],
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_contamination(
        documents(spark, texts),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        block_chars=400,
    )
    leaks = index_by_key(leaks_df, "doc_id")
    assert {doc_id: leak["item_id"] for doc_id, leak in leaks.items()} == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: None,
    }
    assert texts[0][leaks[0]["start"] : leaks[0]["end"]] == item
    assert (leaks[1]["start"], leaks[1]["end"], leaks[1]["coverage"]) == (
        4,
        len(texts[1]),
        1,
    )
    assert [leaks[doc_id]["edits"] for doc_id in range(5)] == [0, 0, 3, 0, 1]
    assert leaks[3]["coverage"] < 0.4


def test_detects_single_window_excerpt_at_any_offset(spark):
    item = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=120))
    # Synthetic data: each excerpt unchanged, and with five or six characters replaced by zeros.
    cases = [(start, edits) for start in range(len(item) - 63) for edits in (0, 5, 6)]
    texts = [
        "".join(
            "0" if pos in range(7, 10 * edits, 10) else item[start + pos]
            for pos in range(64)
        )
        for start, edits in cases
    ]
    leaks = index_by_key(
        find_contamination(
            documents(spark, texts),
            create_small_dataframe(spark, [(1, item)], BENCHMARK_SCHEMA),
        ),
        "doc_id",
    )
    assert {doc_id: leak["edits"] for doc_id, leak in leaks.items()} == {
        doc_id: edits for doc_id, (_, edits) in enumerate(cases) if edits <= 5
    }


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_benchmark(spark):
    item = random_text(random.Random(2), 30)
    docs = add_conflicting_columns(
        documents(
            spark, [item, item, "clean", "clean", None, item], [1, 1, 2, 2, 3, None]
        ),
        "item_id",
    )
    benchmark = create_small_dataframe(spark, [(1, item)], BENCHMARK_SCHEMA)
    assert_same_rows(drop_contaminated(docs, benchmark), docs.where("doc_id > 1"))
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
