"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import random
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm.crf import PackedSequenceOrder, forward_backward, viterbi
from barcast.llm.pii import PII_PATTERNS, find_pii, fit_pii_tagger, find_pattern_spans
from barcast.llm.queries import pii_report
from barcast.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    add_conflicting_columns,
)
from tests.support import to_records

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_emissions in filter(len, np.split(emissions, np.cumsum(lengths)[:-1])):
        paths = np.array(list(product(range(3), repeat=len(seq_emissions))))
        scores = seq_emissions[np.arange(len(seq_emissions)), paths].sum(
            axis=1
        ) + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        probabilities = np.exp(scores) / np.exp(scores).sum()
        best_tags += paths[scores.argmax()].tolist()
        marginals += [np.bincount(tags, probabilities) for tags in paths.T]
        np.add.at(
            transition_counts, (paths[:, :-1], paths[:, 1:]), probabilities[:, None]
        )

    assert (
        viterbi(emissions, transitions, PackedSequenceOrder(lengths)).tolist()
        == best_tags
    )
    for actual, expected in zip(
        forward_backward(emissions, transitions, PackedSequenceOrder(lengths)),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([*"a_@.- (7", "+1", "1.2", "x@y.z"]), max_size=25).map(
        "".join
    )
)
def test_linear_time_patterns_match_reference_patterns(text):
    for kind, (pattern, _) in PII_PATTERNS.items():
        reference_matches = re.finditer(REFERENCE_PATTERNS[kind], text)
        assert [match.span() for match in pattern.finditer(text)] == [
            match.span() for match in reference_matches
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\N{GRINNING FACE} kim@mail.example.", [("email", 2, 18)]),
        ("192.0.2.0255 192.0.2.256 999.192.0.2.1", [("ip", 0, 12)]),
        (
            "4111-1111 1111 1111, 4111111111111112, 4111111111111111 11111",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0100, +1 555 0100", [("phone", 0, 17)]),
        ("192.0.2.1@mail.example", [("email", 0, 22), ("ip", 0, 9)]),
    ],
)
def test_matches_failing_validation_are_dropped_entirely(text, expected):
    assert find_pattern_spans(text) == expected


def test_long_runs_take_linear_time():
    start_time = time.process_time()
    assert (
        find_pattern_spans(
            "a" * 300_000 + " @ " + "1" * 300_000 + " " + "9" * 9000 + ".1.1.1"
        )
        == []
    )
    assert time.process_time() - start_time < 10


def make_labelled_examples(count, seed):
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name = random_text(rng, 2).title()
        id_number = "-".join(f"{rng.randrange(10**size):0{size}}" for size in (3, 2, 4))
        variants = [
            ("name", "Dr. ", name),
            ("id", "", id_number),
            (None, "", name),
            (None, "", "2024"),
        ]
        kind, title, value = rng.choice(variants)
        prefix = f"{random_text(rng, rng.randint(0, 6))} {title}"
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        rows.append(
            (
                f"{prefix}{value}{rng.choice('., ')} {random_text(rng, rng.randint(0, 6))}",
                spans,
            )
        )
    return rows


@pytest.fixture(scope="module")
def tagger(spark):
    invalid_spans = [
        None,
        {"kind": None, "start": 0, "end": 1},
        {"kind": "x", "start": 2, "end": 99},
    ]
    malformed_rows = [(None, None), ("short", invalid_spans)]
    return fit_pii_tagger(
        create_small_dataframe(
            spark,
            [*make_labelled_examples(400, seed=1), *malformed_rows],
            LABELLED_SCHEMA,
        )
    )


def test_tagger_is_accurate_on_held_out_texts(spark, tagger):
    rows = to_records(
        find_pii(
            create_small_dataframe(
                spark, make_labelled_examples(300, seed=2), LABELLED_SCHEMA
            ),
            tagger,
            spans_column="found",
        )
    )
    assert np.mean([row["found"] == row["spans"] for row in rows]) > 0.97


def test_preserves_edge_case_rows_and_prefers_pattern_spans_over_tagger_spans(
    spark, tagger
):
    long_text = (
        random_text(random.Random(3), 30_000)
        + " Dr. Kim Sample wrote from 192.0.2.1 or +1 123-45-6789 but 123-45-6789"
    )
    docs = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS[:4], long_text, long_text], [None, 1, 1, 1, 2, 2]
        )
    )
    rows = to_records(find_pii(docs, tagger))
    actual = [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        for row in rows
    ]
    expected_pii = [
        ("name", "Kim Sample"),
        ("ip", "192.0.2.1"),
        ("phone", "+1 123-45-6789"),
        ("id", "123-45-6789"),
    ]
    assert (
        actual == [[], [], [], [], expected_pii, expected_pii]
        and list(rows[0]) == docs.columns
    )


def test_report_uses_only_patterns_without_training_examples(spark):
    docs = documents(spark, ["Dr. Kim Sample, kim@mail.example 192.0.2.1"])
    labelled = create_small_dataframe(spark, [], LABELLED_SCHEMA)
    report = pii_report(docs, labelled)
    (row,) = to_records(
        report.selectExpr("*", "base_sha256 = sha2(spans, 256) AS is_all_base").drop(
            "base_sha256"
        )
    )
    assert list(row.values()) == [0, 1, 1, 0, 0, "email:16:32,ip:33:42", True]
    assert pii_report(docs.limit(0), labelled).isEmpty()
