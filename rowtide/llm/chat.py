"""Render conversations as training text from a declarative template, using only DataFrame functions.

A template is a finite-state machine over roles: `ChatTemplate.transitions` defines the roles allowed
in each state, and `ChatTemplate.turns` defines how their turns are formatted. A turn's format depends
only on its role, so `segments` needs no shuffle. `validate_conversations` runs the state machine on
the roles alone, in slices that are composed afterwards, so no task holds a long conversation in full.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each row is
one turn, and duplicates are kept. Turns are ordered by number with nulls last, and ties are broken
by role and text. A null role or text is treated as an empty string, and all rows with a null
``conv_id`` form a single conversation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

START_STATE = "start"
REJECTED_STATE = "rejected"


@dataclass(frozen=True)
class TurnFormat:
    """The header, footer and loss mask for a turn. ``{role}`` is replaced with the turn's role."""

    header: str
    footer: str
    loss_on_text: bool = False
    loss_on_footer: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format, defined by its allowed role sequences and per-role turn formats.

    ``transitions`` maps a state and a role to the next state, beginning at `START_STATE`. Undefined
    transitions lead to the absorbing `REJECTED_STATE`. A conversation must end in a ``final`` state.
    Roles missing from ``turns`` fall back to ``other_turn``. ``control_strings`` are always escaped
    in texts and roles.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final: frozenset[str]
    turns: Mapping[str, TurnFormat]
    other_turn: TurnFormat
    control_strings: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        if START_STATE not in self.transitions or REJECTED_STATE in self.transitions:
            raise ValueError(
                f"transitions must leave {START_STATE!r} and may not leave {REJECTED_STATE!r}"
            )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and put one behind the first character of each control string."""
        pattern = "|".join(map(re.escape, ["\\", *self.control_strings]))
        return regexp_replace(text, f"(?s)(?={pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"

CHATML = ChatTemplate(
    transitions={
        START_STATE: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final=frozenset({"asked", "answered"}),
    turns={
        "assistant": TurnFormat(_OPEN + "{role}\n", _CLOSE + "\n", loss_on_text=True)
    },
    other_turn=TurnFormat(_OPEN + "{role}\n", _CLOSE + "\n"),
    control_strings=(_OPEN, _CLOSE),
)


def segments(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``turn``, ``role`` and three ``segments``.

    Each segment has a ``kind`` (header, text or footer), its ``text`` and a ``loss`` flag.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    escaped_role = replace(template.escape(role), lit("\n"), lit("\\\n"))

    def get_format_field(field: str) -> Column:
        value = lit(getattr(template.other_turn, field))
        for role_name, turn_format in template.turns.items():
            value = when(role == role_name, getattr(turn_format, field)).otherwise(
                value
            )
        return value

    def build_segment(kind: str, content: Column, loss: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), content.alias("text"), loss.alias("loss")
        )

    header, footer = (
        replace(get_format_field(field), lit("{role}"), escaped_role)
        for field in ("header", "footer")
    )
    turn_segments = array(
        build_segment("header", header, lit(False)),
        build_segment("text", template.escape(text), get_format_field("loss_on_text")),
        build_segment("footer", footer, get_format_field("loss_on_footer")),
    )
    return turns.select(
        "conv_id", "turn", role.alias("role"), turn_segments.alias("segments")
    )


def validate_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, slice_turns: int = 4096
) -> DataFrame:
    """Return each conversation's last ``state``, ``accepted_turns`` count and ``is_valid`` flag.

    Turns with a null or duplicate number cannot be ordered and are rejected. Each slice of
    ``slice_turns`` turn numbers is evaluated from every state, and the results are composed in order.
    """
    transition_map = _literal_map(
        {
            state: _literal_map(next_states)
            for state, next_states in template.transitions.items()
            if next_states
        }
    )
    states = lit(list(template.transitions))

    def build_result(state: Column, accepted_turns: Column) -> Column:
        state = coalesce(state, lit(REJECTED_STATE))
        return struct(
            state.alias("state"), accepted_turns.cast("long").alias("accepted_turns")
        )

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = try_element_at(try_element_at(transition_map, acc.state), turn.role)
        return build_result(state, acc.accepted_turns + state.isNotNull().cast("int"))

    def apply_slice(acc: Column, slice_summary: Column) -> Column:
        slice_result = try_element_at(
            map_from_arrays(states, slice_summary.runs), acc.state
        )
        return build_result(
            slice_result.state,
            acc.accepted_turns + zeroifnull(slice_result.accepted_turns),
        )

    has_unique_number = (count("*") == 1) & isnotnull("turn")
    turn_roles = turns.groupBy("conv_id", "turn").agg(
        when(has_unique_number, F.min("role")).alias("role")
    )
    slices = turn_roles.groupBy(
        "conv_id", expr(f"turn DIV {slice_turns}").alias("slice")
    ).agg(sort_array(collect_list(struct("turn", "role"))).alias("turns"))
    results_by_state = transform(
        states,
        lambda state: aggregate("turns", build_result(state, lit(0)), apply_turn),
    )
    summary = struct(isnull("slice"), "slice", results_by_state.alias("runs"))
    final_result = aggregate(
        sort_array(collect_list("summary")),
        build_result(lit(START_STATE), lit(0)),
        apply_slice,
    )
    conversations = (
        slices.withColumn("summary", summary)
        .groupBy("conv_id")
        .agg(final_result.alias("end"))
    )
    is_valid = col("end.state").isin(*sorted(template.final))
    return conversations.select("conv_id", "end.*", is_valid.alias("is_valid"))


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return one row per conversation with its validation result, ``segments`` and full ``text``.

    Invalid conversations are formatted too, so filter on ``is_valid``. The text is shuffled once.
    For conversations too large for one row, use `segments` and `validate_conversations` directly.
    """
    sortable_turn = struct(isnull("turn"), "turn", "role", "segments")
    formatted_turns = segments(turns, template).select(
        "conv_id", sortable_turn.alias("placed")
    )
    validation_results = validate_conversations(turns, template).selectExpr(
        "conv_id", "struct(state, accepted_turns, is_valid) AS verdict"
    )
    grouped = formatted_turns.unionByName(
        validation_results, allowMissingColumns=True
    ).groupBy("conv_id")
    conversations = grouped.agg(
        flatten(sort_array(collect_list("placed")).segments).alias("segments"),
        collect_list("verdict")[0].alias("verdict"),
    )
    text = array_join("segments.text", "")
    return conversations.select("conv_id", "verdict.*", "segments", text.alias("text"))


def parse_chatml(text: Column) -> Column:
    """Parse `CHATML` text into an array of turns, each with a ``role`` and ``text``."""
    turn_pattern = rf"(?s)\A{re.escape(_OPEN)}((?:[^\\\n]++|\\.)*+)\n(.*)"

    def parse_turn(raw_turn: Column) -> Column:
        role, content = (
            CHATML.unescape(regexp_extract(raw_turn, turn_pattern, group))
            for group in (1, 2)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        array_remove(split(text, re.escape(_CLOSE) + "\n"), ""), parse_turn
    )


def _literal_map(entries: Mapping[str, str | Column]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))
