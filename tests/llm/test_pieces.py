"""Tests for SentencePiece segmentation sampling."""

import math
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from reportlift.llm.pieces import decode_pieces, load_piece_model, sample_pieces
from reportlift.llm.queries import sampled_pieces
from reportlift.llm.vocabulary import PIECE_MODEL, read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, by_id, make_documents, random_text
from tests.support.compare import collect_rows
from tests.support.samples import sample_dir, table_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


def all_segmentations(
    data: bytes, pieces: dict[bytes, tuple[int, float]]
) -> dict[tuple, float]:
    if not data:
        return {(): 0.0}
    return {
        (pieces[data[:end]][0], *suffix_ids): pieces[data[:end]][1] + log_prob
        for end in range(1, len(data) + 1)
        if data[:end] in pieces
        for suffix_ids, log_prob in all_segmentations(data[end:], pieces).items()
    }


@pytest.mark.parametrize("alpha", [0.0, 0.15])
def test_sampled_segmentations_follow_exact_distribution(spark, model, alpha):
    pieces = {
        model.surfaces[id_]: (id_, log_prob)
        for id_, log_prob in zip(model.ordinary, model.log_probs)
    }
    weights = {
        ids: math.exp(alpha * log_prob)
        for ids, log_prob in all_segmentations(b" the the", pieces).items()
    }
    docs_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'the the' AS text"
    )
    observed_counts = Counter(
        map(tuple, by_id(sample_pieces(docs_df, model, alpha), "piece_ids").values())
    )
    assert observed_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def test_decoding_is_lossless_and_matches_sentencepiece_library(spark, model):
    docs_df = make_documents(
        spark,
        [
            *enumerate(
                [*EDGE_CASE_TEXTS, random_text(200_000, 4), "x" + "о" * 600_000]
            ),
            (None, "no key"),
        ],
    )
    docs_df = docs_df.withColumns({"piece_ids": lit("old"), "decoded": lit(0)})
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(None, PIECE_MODEL)
    )
    rows = collect_rows(decode_pieces(sample_pieces(docs_df, model, alpha=0.1), model))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert (
            row["decoded"] == processor.decode(row["piece_ids"]) == (row["text"] or "")
        )
        assert bool(row["piece_ids"]) == bool(row["text"])


def test_sampling_runs_individually_matches_batched_sampling(spark, model):
    runs = [
        "=" * 9000,
        " " * 5000 + "end",
        "the" * 3000,
        "о" * 3000,
        "internationalization and other words",
    ]
    docs_df = make_documents(spark, enumerate([*EDGE_CASE_TEXTS, *runs]))
    individual, mixed, batched = (
        by_id(
            sample_pieces(docs_df, model, alpha=0.2, long_run_bytes=threshold),
            "piece_ids",
        )
        for threshold in (0, 4096, 10**6)
    )
    assert individual == mixed == batched


def test_sampling_depends_only_on_seed_key_and_text(spark, model):
    text = "internationalization and other considerations " * 5
    rows = [(1, text), (2, "日本語 Достопримечательности"), (3, text), (1, text)]
    batch_rows = collect_rows(
        sample_pieces(make_documents(spark, rows).coalesce(1), model, 0.1)
    )
    single_row, reseeded_row = (
        sample_pieces(make_documents(spark, [(3, text)]), model, 0.1, seed).first()
        for seed in (0, 1)
    )
    assert batch_rows[0] == batch_rows[3]
    assert (
        batch_rows[0]["piece_ids"]
        != batch_rows[2]["piece_ids"]
        == single_row.piece_ids
        != reseeded_row.piece_ids
    )


def test_handles_invalid_ids_special_ids_and_empty_input(spark, model):
    letter_a_id = int(model.byte_ids[ord("a")])
    invalid_utf8_id = int(model.byte_ids[0xFF])
    rows = [
        (1, None),
        (2, []),
        (3, [1, letter_a_id, None, -4, 10**6, 2]),
        (4, [invalid_utf8_id]),
    ]
    piece_ids_df = spark.createDataFrame(rows, "doc_id int, piece_ids array<int>")
    assert by_id(decode_pieces(piece_ids_df, model), "decoded") == {
        1: "",
        2: "",
        3: "a",
        4: "�",
    }
    assert by_id(
        sample_pieces(make_documents(spark, [(1, None)]), model), "piece_ids"
    ) == {1: []}
    assert (
        by_id(
            decode_pieces(sample_pieces(make_documents(spark, []), model), model),
            "decoded",
        )
        == {}
    )


def test_sample_documents_round_trip_losslessly(spark):
    input_dir = sample_dir("sf0.001")
    expected = {row["doc_id"]: True for row in table_rows(input_dir, "documents")}
    assert by_id(sampled_pieces(spark, input_dir), "lossless") == expected
