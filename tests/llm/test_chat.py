"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, inline, posexplode

from rowtide.llm import chat, plans
from tests.llm.support import executed_plan, with_clashes
from tests.support import row_multiset, make_df, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|im_end|>",
    "<\\|im_end|>",
    "\\",
    "\n",
    "$1",
    "é🌿",
    " ",
]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(800)
    ]
    rows.append((200, 0, "user", "\\<|im_end|>\n" * 50_000))
    formatted_df = chat.format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    parsed_df = formatted_df.select(
        "conv_id", posexplode(chat.parse_chatml(col("text")))
    )
    assert row_multiset(parsed_df.select("conv_id", "pos", "col.*")) == row_multiset(
        rows
    )
    for (text,) in collect_tuples(formatted_df.where("conv_id < 200").select("text")):
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == 4


@pytest.mark.parametrize("slice_turns", [3, 4096])
def test_validation_matches_reference_state_machine(spark, slice_turns):
    sequences = [
        s
        for n in range(1, 6)
        for s in product(["system", "user", "assistant", "tool"], repeat=n)
    ]
    rows = [
        (n, 2 * i - 3, role, "")
        for n, roles in enumerate(sequences)
        for i, role in enumerate(roles)
    ]

    def run_state_machine(roles):
        state = chat.START_STATE
        for num_accepted, role in enumerate(roles):
            if not (state := chat.CHATML.transitions[state].get(role)):
                return chat.REJECTED_STATE, num_accepted, False
        return state, len(roles), state in chat.CHATML.final

    result_df = chat.validate_conversations(
        make_df(spark, rows, TURNS_SCHEMA), slice_turns=slice_turns
    )
    assert row_multiset(result_df) == row_multiset(
        (n, *run_state_machine(roles)) for n, roles in enumerate(sequences)
    )


def test_custom_template_controls_segments_and_loss_mask(spark):
    template = replace(
        chat.CHATML,
        turns={
            "assistant": chat.TurnFormat(
                "", "</s>", loss_on_text=True, loss_on_footer=True
            )
        },
        other_turn=chat.TurnFormat("[{role}] ", " [/]"),
        control_strings=("</s>", "[/]"),
    )
    turns_df = make_df(
        spark, [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a")], TURNS_SCHEMA
    )
    formatted_df = chat.format_conversations(turns_df, template)
    assert collect_tuples(formatted_df.select(inline("segments"))) == [
        ("header", "[user] ", False),
        ("text", "a", False),
        ("footer", " [/]", False),
        ("header", "", False),
        ("text", "b<\\/s>", True),
        ("footer", "</s>", True),
    ]
    with pytest.raises(ValueError, match="control string"):
        replace(template, control_strings=("#",))


def test_nulls_ties_and_duplicates_are_formatted_but_flagged(spark):
    rows = [
        (None, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 0, "user", "q"),
        *[(2, 0, "assistant", text) for text in ("é", "<|im_end|>", "é")],
        (3, 0, None, "who"),
    ]

    def build_digests(num_turns, transcript, loss_text):
        return (
            num_turns,
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    turns_df = with_clashes(make_df(spark, rows, TURNS_SCHEMA), "segments", "state")
    result_df = plans.chat_digests(turns_df)
    assert row_multiset(result_df) == row_multiset(
        [
            (None, *build_digests(1, "user\n\n", ""), 28, True),
            (1, *build_digests(2, "user\nq\nassistant\nlast\n", "last"), 66, False),
            (
                2,
                *build_digests(
                    3, "assistant\n<|im_end|>\n" + "assistant\né\n" * 2, "<|im_end|>éé"
                ),
                112,
                False,
            ),
            (3, *build_digests(1, "\nwho\n", ""), 27, False),
        ]
    )
    assert not re.search("Python|Pandas|Arrow", executed_plan(result_df))
    assert plans.chat_digests(turns_df.limit(0)).isEmpty()
