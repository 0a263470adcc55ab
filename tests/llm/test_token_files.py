"""Tests for tokenization, Huffman coding and the token store."""

import heapq
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reportlift.llm.huffman import CanonicalCode, code_lengths
from reportlift.llm.queries import token_file_digests
from reportlift.llm.token_files import read_token_files, write_token_files
from reportlift.llm.vocabulary import BYTE_BPE, TextEncoder, read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support.compare import collect_rows, collect_tuples
from tests.support.samples import sample_dir, table_rows


def reference_token_ids(
    texts: list[str | None], vocab_name: str = BYTE_BPE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, vocab_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_encoding_distinct_words_matches_full_text_tokenization(name):
    rng = random.Random(3)
    encoder = TextEncoder(read_vocabulary(None, name))
    fragments = [
        *" \n\t\r,.'!aZ9é日🙂 \u0085 　\x1c",
        " ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_batches = [
        ["".join(rng.choices(fragments, k=30)) for _ in range(500)] for _ in range(3)
    ]
    for texts in [EDGE_CASE_TEXTS[1:], [""], [], EDGE_CASE_TEXTS[1:], *random_batches]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == reference_token_ids(texts, name)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    candidates = itertools.product(range(1, max_length + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    lengths = code_lengths(np.array(counts), max_length).astype(int)
    assert (
        np.dot(counts, lengths) == min_cost
        and lengths.max() <= max_length
        and (2.0**-lengths).sum() <= 1
    )


def test_loose_length_limit_matches_huffman_cost_and_infeasible_limit_raises():
    counts = np.random.default_rng(0).integers(1, 5000, 500)
    heap, huffman_cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        huffman_cost += merged
        heapq.heappush(heap, merged)
    assert counts @ code_lengths(counts, 24) == huffman_cost
    with pytest.raises(ValueError):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    bits, checkpoints = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([0, 1, 3, 4]), 2
    )
    assert bits == bytes([0b10_0_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 9),
    st.sampled_from([6, 13, 24]),
)
def test_blocks_decode_independently(symbols, block_size, max_length):
    code = CanonicalCode(code_lengths(2 ** np.arange(40), max_length))
    bits, checkpoints = code.encode(np.array(symbols), block_size)
    for block in range(len(checkpoints)):
        expected = symbols[block * block_size : (block + 1) * block_size]
        assert (
            code.decode(bits, checkpoints[[block]], block_size)[
                0, : len(expected)
            ].tolist()
            == expected
        )


def test_token_store_contains_all_rows_sorted_by_doc_id(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(60_000, 1),
        *(random_text(30, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts, -5), (900, "twice"), (900, "twice"), (None, "no id")]
    docs_df = make_documents(spark, rows[::-1]).withColumns(
        {"tokens": lit(1), "shard": lit("x")}
    )
    write_token_files(
        docs_df, str(tmp_path), end_id=70_000, block_size=7, frame_tokens=300
    )

    expected = [
        ids + [70_000] for ids in reference_token_ids([text for _, text in rows])
    ]
    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start")) == [
        {"doc_id": doc_id, "start": start, "ids": ids}
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    files = sorted(Path(tmp_path, "frames").glob("part-*"))
    stored_doc_ids = [
        doc_id
        for file in files
        for frame in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in frame
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_token_store_handles_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(make_documents(spark, rows), str(tmp_path), end_id=2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == [
        {"doc_id": 1, "start": 0, "ids": [2]}
    ] * len(rows)


def test_sample_digests_match_reference(spark):
    input_dir = sample_dir("sf0.001")
    rows = sorted(
        (row["doc_id"], row["text"]) for row in table_rows(input_dir, "documents")
    )
    expected = [
        np.array(ids + [2], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    offsets = itertools.accumulate(map(len, expected), initial=0)
    assert collect_tuples(
        token_file_digests(spark, input_dir), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
