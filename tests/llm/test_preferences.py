"""All chat turns in these tests are synthetic."""

import re
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from starloom.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.prose import create_dataframe, with_conflicting_columns
from tests.tables import assert_same_rows, get_executed_plan

TURNS_SCHEMA = pa.schema(
    {
        "pair_id": "int64",
        "side": "string",
        "turn": "int64",
        "role": "string",
        "text": "string",
    }
)
SHORT_TEMPLATE = ChatTemplate("<<", ":", ">>", "")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_examples_match_reference_chatml_rendering(spark, turns_per_part):
    rng = Random(1)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "é𝄞"]))
            for _ in range(rng.randrange(5))
        ]

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in ([("system", "Hi"), *generate_turns()] for _ in range(200))
    ]
    rows = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair, strict=True)
        for turn_index, turn in enumerate(turns)
    ]
    result = format_preferences(
        create_dataframe(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))),
        turns_per_part=turns_per_part,
    )
    examples = result.orderBy("part").collect()
    for pair_id, pair in enumerate(pairs):
        parts, prompt_turns = [
            row for row in examples if row.pair_id == pair_id
        ], commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_chatml(prompt_turns)
        assert sum(part.shared_turns for part in parts) == len(prompt_turns)
        for side, turns in zip(SIDES, pair, strict=True):
            completion_turns = turns[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render_chatml(
                completion_turns
            )
            masked_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert masked_texts == [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
    assert not re.search("EvalPython|MapIn", get_executed_plan(result))


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "x" * 500_000
    rows = [
        (pair_id, side, None, None, None)
        for pair_id in (1, 2, 3, None)
        for side in (*SIDES, *SIDES, None)
    ]
    rows += [
        (1, "chosen", 1, "assistant", long_text),
        (1, "rejected", 1, "assistant", "a>>"),
    ]
    rows += [
        (3, "chosen", 1, "assistant", "b"),
        (3, "chosen", 1, "assistant", "a"),
        (4, "neither", 0, "user", "a"),
    ]
    expected = [
        (
            1,
            "ok",
            "<<unknown:>>",
            f"<<assistant:{long_text}>>",
            "<<assistant:a>\N{ZERO WIDTH SPACE}>>>",
        ),
        (2, "identical", "<<unknown:>>", "", ""),
        (3, "no_answer", "<<unknown:>>", "<<assistant:a>><<assistant:b>>", ""),
    ]
    result = format_preferences(
        with_conflicting_columns(create_dataframe(spark, TURNS_SCHEMA, rows)),
        SHORT_TEMPLATE,
    )
    assert_same_rows(result.select("pair_id", "status", "prompt", *SIDES), expected)


def test_empty_input(spark):
    assert format_preferences(create_dataframe(spark, TURNS_SCHEMA, [])).isEmpty()
