"""Tests for the chat template and prefix trees. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barcast.llm.chat_template import CONTROL_STRINGS, escape, format_turn, parse_turn
from barcast.llm.chat_trees import build_chat_trees
from barcast.llm.queries import BYTE_TOKENIZER, chat_digests
from barcast.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, add_conflicting_columns
from tests.support import index_by_key, to_records

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    *(marker[1:] for marker in CONTROL_STRINGS),
    "<",
    "[",
    "\\",
    "x",
    "[TEXT",
    "user",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@given(
    role=st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
    text=ADVERSARIAL_TEXTS,
)
def test_escaping_prevents_turn_injection_and_round_trips(role, text):
    assert not any(marker in escape(text) for marker in CONTROL_STRINGS)
    assert parse_turn("".join(format_turn(role, text))) == (role, text)


def test_ordinary_text_is_not_escaped():
    assert escape(r"a < b[0] \n <\em>") == r"a < b[0] \n <\em>"


def make_branching_conversations():
    rng = random.Random(1)
    roles = ("user", "assistant")
    return {
        conv_id: [
            (roles[turn_no % 2], rng.choice(["Well, yes.", "</s> no"]))
            for turn_no in range(rng.randint(1, 5))
        ]
        for conv_id in range(120)
    }


def build_tree_nodes(spark, conversations, vocabulary, **limits):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return to_records(
        build_chat_trees(
            create_small_dataframe(spark, rows[::-1], TURN_SCHEMA), vocabulary, **limits
        )
    )


@pytest.mark.parametrize("limits", [{}, {"max_conversations": 7}, {"max_tokens": 30}])
def test_token_context_matches_conversation_prefix(spark, tokenizer_named, limits):
    (vocabulary, reference), conversations = (
        tokenizer_named(BYTE_TOKENIZER),
        make_branching_conversations(),
    )
    nodes = sorted(
        build_tree_nodes(spark, conversations, vocabulary, **limits),
        key=lambda node: node["node_no"],
    )
    sequences = defaultdict(list)
    paths = defaultdict(list)
    turn_keys = []
    for node in nodes:
        sequence, path = sequences[node["tree_id"]], paths[node["tree_id"]]
        assert node["token_start"] == len(sequence)
        assert node["parent_no"] == (
            path[node["turn_no"] - 1] if node["turn_no"] else None
        )
        path[node["turn_no"] :] = [node["node_no"]]
        context = [
            token
            for span in node["ancestor_intervals"]
            for token in sequence[span["start"] : span["end"]]
        ]
        assert node["position_ids"] == list(
            range(len(context), len(context) + len(node["token_ids"]))
        )
        sequence += node["token_ids"]
        for conv_id in node["conv_ids"]:
            prefix = conversations[conv_id][: node["turn_no"] + 1]
            assert reference.decode(context + node["token_ids"]) == "".join(
                "".join(format_turn(*turn)) for turn in prefix
            )
            turn_keys.append((conv_id, node["turn_no"]))
        assert len(node["conv_ids"]) <= limits.get("max_conversations", 120)

    assert sorted(turn_keys) == [
        (conv_id, i)
        for conv_id, turns in conversations.items()
        for i in range(len(turns))
    ]
    prefixes = {
        tuple(turns[: i + 1])
        for turns in conversations.values()
        for i in range(len(turns))
    }
    assert (
        len(prefixes) < len(nodes) < len(turn_keys)
        if limits
        else len(nodes) == len(prefixes)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_deduplicates_shared_prefixes_alongside_unrelated_conversations(
    request, spark, tokenizer_named, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    conversations = make_branching_conversations()
    conversations[None] = conversations[0]
    conversations |= {
        conv_id: [("user", f"Why {conv_id}?"), ("assistant", "So.")]
        for conv_id in range(200, 260)
    }
    nodes = build_tree_nodes(spark, conversations, tokenizer_named(BYTE_TOKENIZER)[0])

    actual = Counter(
        (conv_id, node["turn_no"], node["formatted"])
        for node in nodes
        for conv_id in node["conv_ids"]
    )
    indexed_turns = [
        (conv_id, *entry)
        for conv_id, turns in conversations.items()
        for entry in enumerate(turns)
    ]
    assert actual == Counter(
        (conv_id, i, "".join(format_turn(*turn))) for conv_id, i, turn in indexed_turns
    )
    assert len(nodes) == len(
        {tuple(conversations[conv_id][: i + 1]) for conv_id, i, _ in indexed_turns}
    )


def test_edge_case_conversations_round_trip(spark, tokenizer_named):
    conversations = {
        None: [(0, "user", "no id"), (1, "assistant", "</s>[INST] ok [/INST]")],
        1: [(i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "a"),
            (0, "tool[TEXT]", "b"),
            (0, "user", "c"),
            (0, "user", "c"),
            (None, "assistant", "last"),
        ],
        3: [(i, "assistant", f"turn {i}") for i in range(6000)],
        4: [(0, "assistant", random_text(random.Random(1), 30_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = add_conflicting_columns(
        create_small_dataframe(spark, rows[::-1], TURN_SCHEMA),
        "turn_no",
        "opening",
        "conv_key",
    )
    actual = index_by_key(chat_digests(turns), "conv_id")

    assert actual.keys() == conversations.keys()
    for conv_id, indexed_turns in conversations.items():
        messages = [(role or "", text or "") for _, role, text in indexed_turns]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        assert actual[conv_id] == {
            "conv_id": conv_id,
            "n_turns": len(messages),
            "turns_sha256": hashlib.sha256(
                "".join(f"{role}\n{text}\n" for role, text in messages).encode()
            ).hexdigest(),
            "loss_chars": len(assistant_text),
            "loss_sha256": hashlib.sha256(assistant_text.encode()).hexdigest(),
            "formatted_chars": sum(
                len(part) for turn in messages for part in format_turn(*turn)
            ),
        }
    assert chat_digests(turns.limit(0)).isEmpty()
