"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm.chat import (
    SPECIAL_TOKENS,
    format_conversations,
    loss_mask,
    decode_conversations,
)
from modelyard.llm.subwords import BYTE_TOKENIZER, resolve_tokenizer_path
from modelyard.session import create_local_dataframe
from tests.llm.support import generate_text
from tests.support import index_by_key, to_records

COLUMNS = ("conv_id", "turn", "role", "text")


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string, ids string, turns string"
    return create_local_dataframe(
        spark, (dict(zip(COLUMNS, row)) for row in rows), schema
    ).repartition(3)


def test_round_trip_preserves_adversarial_text(spark):
    rng = random.Random(0)
    fragments = [
        *SPECIAL_TOKENS,
        "<|endoftext|>",
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        " ",
        "\n",
        "😀",
        "é",
        "$0",
        "ok",
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "[TEXT]\\", ""]
    conversations = {
        conv_id: [
            {
                "role": rng.choice(roles),
                "text": "".join(rng.choices(fragments, k=rng.randrange(6))),
            }
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(200)
    }
    conversations[-1] = [{"role": "assistant", "text": generate_text(1, 50_000)}]
    rows = [
        (conv_id, i, *turn.values())
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    formatted_by_id = index_by_key(formatted_df.select("conv_id", "text"), "conv_id")
    decoded_by_id = index_by_key(decode_conversations(formatted_df), "conv_id")
    assert decoded_by_id.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        assert decoded_by_id[conv_id]["turns"] == turns
        assert decoded_by_id[conv_id]["loss_text"] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert decoded_by_id[conv_id]["n_chars"] == len(
            formatted_by_id[conv_id]["text"]
        )


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", " Hi </s> "), (1, 0, "user", "Hello")]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(None, BYTE_TOKENIZER))
    assistant_token_ids = tokenizer.encode(" Hi <\\/s> ").ids
    for mask_end in (False, True):
        (row,) = to_records(format_conversations(turns_df, mask_end=mask_end))
        assert row["text"] == "[INST]Hello[/INST]<s> Hi <\\/s> </s>"
        assert row["ids"][4:-1] == assistant_token_ids
        assert row["loss_mask"] == [False] * 4 + [True] * len(assistant_token_ids) + [
            mask_end
        ]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 0, None, None), (None, 1, "assistant", None)]
    decoded_by_id = index_by_key(
        decode_conversations(format_conversations(make_turns_df(spark, rows))),
        "conv_id",
    )
    assert [turn["text"] for turn in decoded_by_id[1]["turns"]] == [
        "a",
        "a",
        "b",
        "last",
    ]
    assert decoded_by_id[None]["turns"] == [
        {"role": "", "text": ""},
        {"role": "assistant", "text": ""},
    ]
    assert decoded_by_id[None]["loss_text"] == ""
    assert decode_conversations(
        format_conversations(make_turns_df(spark, []))
    ).isEmpty()


def test_breaks_turn_ties_by_role(spark):
    rows = [(1, 0, role, "x") for role in ("assistant", "user", "system")]
    (decoded,) = to_records(
        decode_conversations(format_conversations(make_turns_df(spark, rows)))
    )
    assert [turn["role"] for turn in decoded["turns"]] == [
        "system",
        "user",
        "assistant",
    ]


@given(
    st.sets(st.integers(1, 60)), st.lists(st.integers(0, 61), max_size=10), st.randoms()
)
def test_loss_mask_matches_brute_force_span_overlap(split_points, span_endpoints, rng):
    token_boundaries = [0, *sorted(split_points), 61]
    # A multi-byte character can be split into several tokens that share the same span.
    token_spans = [
        span for span in pairwise(token_boundaries) for _ in range(rng.randint(1, 2))
    ]
    loss_spans = list(zip(sorted(span_endpoints)[::2], sorted(span_endpoints)[1::2]))
    loss_positions = {pos for span in loss_spans for pos in range(*span)}
    mask = loss_mask(np.array(token_spans), np.array(loss_spans, int).reshape(-1, 2))
    assert mask.tolist() == [
        not loss_positions.isdisjoint(range(*token_span)) for token_span in token_spans
    ]
