"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each form its
completion, with a loss mask that covers only the assistant's responses.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reportlift.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from reportlift.llm.tasks import Kernel, annotate, sanitize_text
from reportlift.llm.vocabulary import (
    BYTE_BPE,
    ENCODER_SLICE_BYTES,
    TextEncoder,
    read_vocabulary,
)
from reportlift.operators.skew import join_summary

# Special tokens of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "conv_id",
    trained_role: str = "assistant",
    turns_per_row: int = 256,
) -> DataFrame:
    """Build training pairs from two DataFrames of turns ``(id_col, turn, role, text)``.

    Each output row has the ``pair_id``; the texts ``prompt``, ``chosen`` and ``rejected``; a ``_turns`` (count) and
    an ``_ids`` column for each of the three; and ``chosen_mask`` and ``rejected_mask``, which are 1 for the text and
    the end token of each ``trained_role`` turn. Special tokens missing from the vocabulary get the two ids after
    it, and a special token that appears literally in a text is encoded as ordinary text.

    A pair is a single row, with ``section`` 0, unless its turn numbers reach ``turns_per_row``. It is then split
    into sections whose columns can be concatenated, so that no task has to hold a whole conversation in memory.

    Two turns are equal if their number, role and text match; null roles and texts are treated as empty. Duplicate
    rows are dropped, turns with the same number are ordered by role and text, and null numbers sort last. Identical
    conversations have empty completions; a conversation present in only one input has an empty prompt. Turns with
    a null id are dropped, and other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer_path, BYTE_BPE)
    split = split_common_prefix(chosen, rejected, id_col, turns_per_row)
    rendered = split.select(
        "pair_id",
        "section",
        *(_render_turns(part).alias(part) for part in _PARTS),
        *(size(part).alias(f"{part}_turns") for part in _PARTS),
        struct(*_PARTS).alias("turns"),
    )

    def create_kernel() -> Kernel:
        template = _Template(
            TextEncoder(vocabulary, specials_as_text=True), trained_role
        )

        def encode(*parts):
            names = (
                f"{part}_{suffix}" for part in _PARTS for suffix in ("ids", "mask")
            )
            return dict(
                zip(names, itertools.chain.from_iterable(map(template.encode, parts)))
            )

        return encode

    outputs = [f"{part}_ids array<int>" for part in _PARTS] + [
        f"{side}_mask array<tinyint>" for side in _SIDES
    ]
    inputs = [col("turns")[part] for part in _PARTS]
    return annotate(
        rendered, inputs, ", ".join(outputs), create_kernel, ENCODER_SLICE_BYTES
    ).drop("turns")


def split_common_prefix(
    chosen: DataFrame, rejected: DataFrame, id_col: str, turns_per_row: int
) -> DataFrame:
    """Return the ``prompt``, ``chosen`` and ``rejected`` turn arrays for each ``pair_id`` and ``section``."""
    number = coalesce(col("turn").cast("bigint"), lit(2**63 - 1))
    turn = struct(
        number.alias("number"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    columns = [
        col(id_col).alias("pair_id"),
        floor(number / turns_per_row).alias("section"),
        turn.alias("turn"),
    ]
    sides = [
        df.select(*columns, lit(side).alias("side"))
        for side, df in zip(_SIDES, (chosen, rejected))
    ]
    agg_exprs = (
        sort_array(collect_set(when(col("side") == side, col("turn"))))
        for side in _SIDES
    )
    turns = sides[0].union(sides[1]).filter("pair_id IS NOT NULL")
    sections = turns.groupBy("pair_id", "section").agg(
        *(expr.alias(side) for expr, side in zip(agg_exprs, _SIDES))
    )

    # Shuffle only the per-section flags by pair_id, to avoid shuffling the texts again.
    diff_flags = sections.select(
        "pair_id", "section", (col("chosen") != col("rejected")).alias("differs")
    )
    first_diff = diff_flags.groupBy("pair_id").agg(
        F.min(when(col("differs"), col("section"))).alias("parting")
    )
    after_diff = (
        join_summary(diff_flags, first_diff, ["pair_id"])
        .filter("section > parting")
        .drop("differs")
    )

    matches = array_append(
        zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False
    )
    prefix_length = (
        when(col("parting").isNull(), array_position(matches, False) - 1)
        .otherwise(0)
        .cast("int")
    )
    with_prefix = sections.join(after_diff, ["pair_id", "section"], "left").withColumn(
        "shared", prefix_length
    )
    completions = (
        F.slice(side, col("shared") + 1, size(side)).alias(side) for side in _SIDES
    )
    return with_prefix.select(
        "pair_id",
        "section",
        F.slice("chosen", 1, col("shared")).alias("prompt"),
        *completions,
    )


def _render_turns(turns_col: str) -> Column:
    def render(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns_col, render), "")


class _Template:
    """Encodes each field of a turn separately, so that no token crosses a loss mask boundary."""

    def __init__(self, encoder: TextEncoder, trained_role: str) -> None:
        self.encoder = encoder
        self.trained_role = trained_role
        special_ids = map(encoder.tokenizer.token_to_id, (TURN_START, TURN_END))
        self.start, self.end = (
            [encoder.size + i if id_ is None else id_]
            for i, id_ in enumerate(special_ids)
        )
        self.newline = encoder.encode(pa.array(["\n"]))[0]

    def encode(self, conversations: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and the loss mask for each list of turns."""
        _, roles, texts = conversations.flatten().flatten()
        role_mask = pc.equal(roles, self.trained_role).to_numpy(zero_copy_only=False)
        zero_mask = np.zeros_like(role_mask)

        def repeat_per_turn(ids):
            return np.tile(ids, len(roles)), len(ids) * np.arange(len(roles) + 1)

        fields = [
            (*repeat_per_turn(self.start), zero_mask),
            (*self.encoder.encode(roles), zero_mask),
            (*repeat_per_turn(self.newline), zero_mask),
            (*self.encoder.encode(texts), role_mask),
            (*repeat_per_turn(self.end), role_mask),
            (*repeat_per_turn(self.newline), zero_mask),
        ]
        turn_offsets = sum(offsets for _, offsets, _ in fields)
        ids = np.empty(turn_offsets[-1], np.int32)
        mask = np.empty(turn_offsets[-1], np.int8)
        cursors = turn_offsets[:-1]
        for field_ids, offsets, field_mask in fields:
            lengths = np.diff(offsets)
            indices = concat_ranges(cursors, lengths)
            ids[indices], mask[indices], cursors = (
                field_ids,
                np.repeat(field_mask, lengths),
                cursors + lengths,
            )
        offsets = turn_offsets[
            lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
        ]
        return list_array(ids, offsets), list_array(mask, offsets)
