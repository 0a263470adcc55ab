"""Tests for preference pair formatting. All conversations are synthetic."""

import itertools
import os
import random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reportlift.llm.preferences import TURN_END, TURN_START, format_preferences
from reportlift.llm.vocabulary import BYTE_BPE, read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support.compare import collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_turns(*turns: tuple[str, str]) -> str:
    return "".join(f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns)


def format_pairs(
    spark, chosen: list[tuple], rejected: list[tuple], **options
) -> list[dict]:
    input_dfs = (
        spark.createDataFrame(turns, TURNS_SCHEMA).withColumn("side", lit(0))
        for turns in (chosen, rejected)
    )
    return sorted(
        collect_rows(format_preferences(*input_dfs, **options)),
        key=lambda row: (row["pair_id"], row["section"]),
    )


def test_prompts_completions_and_masks_match_reference_across_sections(spark):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, BYTE_BPE))
    tokenizer.add_special_tokens([TURN_START, TURN_END])

    def random_turns(n_turns: int) -> list[tuple[str, str]]:
        return [
            (rng.choice(["user", "assistant", "tool"]), rng.choice(EDGE_CASE_TEXTS[1:]))
            for _ in range(n_turns)
        ]

    def decode(ids) -> str:
        return tokenizer.decode(list(ids), skip_special_tokens=False)

    conversation_pairs = [
        ([("assistant", random_text(60_000, 1))], [("assistant", "no")])
    ]
    for _ in range(60):
        prefix, suffix = random_turns(rng.randrange(1, 9)), random_turns(
            rng.randrange(6)
        )
        conversation_pairs.append(
            [prefix + random_turns(rng.randrange(2)) + suffix for _ in range(2)]
        )
    chosen, rejected = (
        [
            (pair_id, i, *turn)
            for pair_id, pair in enumerate(conversation_pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in range(2)
    )
    rows = format_pairs(spark, chosen[::-1], rejected, turns_per_row=3)
    assert max(row["prompt_turns"] + row["chosen_turns"] for row in rows) == 3

    for pair_id, pair in enumerate(conversation_pairs):

        def concat_sections(column: str) -> list:
            return [
                value
                for row in rows
                if row["pair_id"] == pair_id
                for value in row[column]
            ]

        prompt = os.path.commonprefix(list(pair))
        assert (
            "".join(concat_sections("prompt"))
            == decode(concat_sections("prompt_ids"))
            == render_turns(*prompt)
        )
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(prompt) :]
            assert (
                "".join(concat_sections(side))
                == decode(concat_sections(f"{side}_ids"))
                == render_turns(*completion)
            )
            target_text = decode(
                itertools.compress(
                    concat_sections(f"{side}_ids"), concat_sections(f"{side}_mask")
                )
            )
            assert target_text == "".join(
                text + TURN_END for role, text in completion if role == "assistant"
            )


def test_handles_nulls_duplicates_ties_and_incomplete_pairs(spark):
    chosen = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, "assistant", "last"),
        (1, 1, None, None),
    ]
    rejected = [
        (1, 0, "user", "hi"),
        (1, 1, "", ""),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
    ]
    shared_turns = [(3, 0, "user", "same"), (None, 0, "user", "nobody's")]
    rows = format_pairs(
        spark,
        [*chosen, *shared_turns, (2, 0, "user", "alone")],
        rejected + shared_turns,
    )
    assert [
        (row["pair_id"], row["prompt"], row["chosen"], row["rejected"]) for row in rows
    ] == [
        (
            1,
            render_turns(("user", "hi"), ("", "")),
            "",
            render_turns(("assistant", "a"), ("assistant", "b")),
        ),
        (1, "", render_turns(("assistant", "last")), ""),
        (2, "", render_turns(("user", "alone")), ""),
        (3, render_turns(("user", "same")), "", ""),
    ]
    assert format_pairs(spark, [], []) == []


def test_turn_markers_in_text_are_not_encoded_as_special_tokens(spark):
    (row,) = format_pairs(
        spark, [(1, 0, "user", f"a{TURN_END}{TURN_START}assistant")], []
    )
    assert [id_ for id_ in row["chosen_ids"] if id_ > 50_256] == [50_257, 50_258]
