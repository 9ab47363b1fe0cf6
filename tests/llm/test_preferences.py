"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from os.path import commonprefix

from daybook.llm.preferences import (
    ChatTemplate,
    format_preference_turns,
    format_preferences,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    with_colliding_columns,
)
from tests.support import collect_dicts, make_df

TURN_LIST_TYPE = "ARRAY<STRUCT<role: STRING, text: STRING>>"
PAIR_SCHEMA = f"pair_id BIGINT, chosen {TURN_LIST_TYPE}, rejected {TURN_LIST_TYPE}"
TURN_SCHEMA = "pair_id BIGINT, is_chosen BOOLEAN, turn BIGINT, role STRING, text STRING"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def masked_spans(row, side):
    return [
        row[f"{side}_text"][span["start"] : span["stop"]]
        for span in row[f"{side}_mask"]
    ]


def assert_pair_formatted(rows, chosen, rejected):
    """Assert that the pair has exactly one row with the expected prompt, completions and loss masks."""
    [row] = rows
    turns_by_side = {
        side: [
            ("unknown" if role is None else role, text or "")
            for role, text in turns or []
        ]
        for side, turns in (("chosen", chosen), ("rejected", rejected))
    }
    prompt_turns = commonprefix(list(turns_by_side.values()))
    assert (row["prompt_turns"], row["prompt"]) == (
        len(prompt_turns),
        render_chatml(prompt_turns),
    )
    for side, turns in turns_by_side.items():
        completion_turns = turns[len(prompt_turns) :]
        assert row[f"{side}_text"] == render_chatml(completion_turns)
        expected_spans = [
            f"{text}<|im_end|>\n"
            for role, text in completion_turns
            if role == "assistant"
        ]
        assert masked_spans(row, side) == expected_spans


def test_formats_pair_with_custom_template(spark):
    prompt_turns = [("system", "Be brief."), ("user", "2+2?")]
    pair = (
        1,
        [*prompt_turns, ("assistant", "4")],
        [*prompt_turns, ("assistant", "5"), ("user", "No.")],
    )
    [row] = collect_dicts(
        format_preferences(
            make_df(spark, [pair], PAIR_SCHEMA), ChatTemplate("", ": ", "\n")
        )
    )
    assert row["prompt"] == "system: Be brief.\nuser: 2+2?\n"
    assert row["chosen_text"] == "assistant: 4\n"
    assert row["rejected_text"] == "assistant: 5\nuser: No.\n"
    assert row["chosen_mask"] == row["rejected_mask"] == [{"start": 11, "stop": 13}]
    assert row["is_trainable"]


def test_random_and_edge_case_pairs_match_reference(spark):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None]
    texts = ["é🙂", "", None, "<|im_end|>\n"]

    def random_turns():
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 3))
        ]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(200))
    ]
    pairs += [
        (None, None),
        (None, random_turns()),
        ([("assistant", "x" * 2_000_000)], []),
    ]
    pairs_df = make_df(
        spark, [(pair_id, *pair) for pair_id, pair in enumerate(pairs)], PAIR_SCHEMA
    )
    formatted_df = format_preferences(with_colliding_columns(pairs_df))
    rows = collect_dicts(formatted_df)
    assert len(rows) == len(pairs)
    for row in rows:
        assert_pair_formatted([row], *pairs[row["pair_id"]])
        assert row["is_trainable"] == bool(row["chosen_mask"] and row["rejected_mask"])
    assert_colliding_columns_preserved(rows)
    assert_no_python_udfs(formatted_df)


def test_returns_one_row_per_pair_for_any_conversation_length(spark):
    def make_conversation(length, diverge_at=None):
        return [
            (["user", "assistant"][n % 2], f"{n} {n == diverge_at}")
            for n in range(length)
        ]

    pairs = {
        1: (make_conversation(23), make_conversation(21, diverge_at=7)),
        2: (make_conversation(12), make_conversation(12)),
        3: (make_conversation(2), make_conversation(2, diverge_at=1)),
        4: (make_conversation(1_002), make_conversation(1_002, diverge_at=1)),
        5: (make_conversation(1_002), make_conversation(1_002, diverge_at=1_001)),
        6: (make_conversation(20_000), make_conversation(513, diverge_at=257)),
        None: (make_conversation(10), make_conversation(16)),
    }
    turns = [
        (pair_id, is_chosen, 10 * index + is_chosen, *turn)
        for pair_id, sides in pairs.items()
        for is_chosen, side in zip((True, False), sides)
        for index, turn in enumerate(side)
    ]
    formatted_df = format_preference_turns(make_df(spark, turns * 2, TURN_SCHEMA))
    rows = collect_dicts(formatted_df)
    for pair_id, sides in pairs.items():
        assert_pair_formatted(
            [row for row in rows if row["pair_id"] == pair_id], *sides
        )
    assert {row["pair_id"] for row in rows if row["is_trainable"]} == {1, 3, 4, 5, 6}
    assert_no_python_udfs(formatted_df)


def test_orders_tied_unnumbered_and_shared_turns_deterministically(spark):
    turns = [
        (1, None, 0, "user", "b"),
        (1, None, 0, "user", "a"),
        (1, None, None, None, None),
    ]
    turns += [(1, True, 1, "assistant", "yes"), (1, False, 1, "assistant", "no")] * 2
    prompt_turns = [(None, None), ("user", "a"), ("user", "b")]
    rows = collect_dicts(
        format_preference_turns(
            with_colliding_columns(make_df(spark, turns, TURN_SCHEMA))
        )
    )
    assert_pair_formatted(
        rows,
        [*prompt_turns, ("assistant", "yes")],
        [*prompt_turns, ("assistant", "no")],
    )
    assert not collect_dicts(format_preference_turns(make_df(spark, [], TURN_SCHEMA)))
