"""Tests for BM25 retrieval and benchmark decontamination. All questions and answers are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reportlift.llm.arrays import lengths_to_offsets
from reportlift.llm.bm25 import BlockMaxIndex, normalized_bm25_weights
from reportlift.llm.decontamination import LeakSettings, find_leaks
from reportlift.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    random_words,
    random_text,
)
from tests.support.compare import collect_rows, collect_tuples
from tests.support.samples import sample_dir, table_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_items", [1, 4, 16, 1000])
@pytest.mark.parametrize("threshold", [0.2, 0.55, 0.9])
def test_wand_threshold_search_matches_brute_force(block_items, threshold):
    rng = np.random.default_rng(5)
    term_probs = 0.9 / np.arange(1, 121) ** 0.6
    weights = rng.random((90, 120)) * (rng.random((90, 120)) < term_probs)
    weights /= weights.sum(axis=1, keepdims=True)
    queries = rng.random((150, 120)) < 3 * term_probs
    items, terms = np.nonzero(weights)
    index = BlockMaxIndex(
        terms,
        weights[items, terms],
        lengths_to_offsets(np.bincount(items)),
        block_items,
    )

    query_ids, query_terms = np.nonzero(queries)
    in_vocab, term_ids = index.look_up(query_terms)
    hits = sorted(index.search(query_ids[in_vocab], term_ids, threshold, work=3000))
    scores = queries @ weights.T
    assert (
        [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold))) != []
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_normalized_weights_match_bm25_formula(spark):
    items = [[1, 1, 2], [1, 3], [4, 1, 3, 3, 3, 5, 6]]
    rows = collect_rows(
        normalized_bm25_weights(
            spark.createDataFrame(enumerate(items), "item bigint, words array<bigint>")
        )
    )
    assert len(rows) == 3
    for row in rows:
        words, weights = items[row["item"]], {}
        for term, term_freq in Counter(words).items():
            doc_freq = sum(term in item for item in items)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            weights[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / 4))
            )
        expected = {
            term: weight / sum(weights.values()) for term, weight in weights.items()
        }
        assert {
            posting["term"]: posting["weight"] for posting in row["postings"]
        } == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [2_000_000, 400])
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_words):
    items = [
        (item_id, random_text(20, 100 + item_id), random_text(10, 200 + item_id))
        for item_id in range(30)
    ]
    items += [
        items[0],
        (40, None, None),
        (41, "Où est Zanthor?", None),
        (None, None, random_text(12, 7)),
    ]
    items.append((42, random_text(900, 11), "yes"))
    _, question, answer = items[0]
    edited_words = f"{question} {answer}".split()
    edited_words[9] = "changed"
    texts = {
        "cased": f"“{question.upper()}”\n{answer.replace(' ', ', ')}!",
        "edited": " ".join(edited_words),
        "question": f"{question} {random_text(50, 8)}",
        "answer": f"{random_text(50, 9)} {answer}",
        "reversed": " ".join(f"{question} {answer}".split()[::-1]),
        "short": "Et OÙ EST ZANTHOR donc",
        "nameless": random_text(12, 7),
        "essay": f"{random_text(700, 12)} {random_text(900, 11)} no",
        "long": f"{random_text(100_000, 10)} {question} {answer}",
    }
    padded_texts = [
        " ".join(
            [*random_words(offset, 1), question, answer, random_text(offset % 7, 2)]
        )
        for offset in range(260)
    ]
    docs_df = make_documents(
        spark, enumerate([*texts.values(), *padded_texts, *EDGE_CASE_TEXTS])
    ).withColumn("leaks", lit("old"))
    leaks_by_doc = by_id(
        find_leaks(
            docs_df,
            spark.createDataFrame(items, ITEMS_SCHEMA),
            LeakSettings(index_words=index_words),
        ),
        "leaks",
    )

    leak_fields = ("item_id", "question_overlap", "answer_overlap")
    leaks = [
        [tuple(leak[name] for name in leak_fields) for leak in leaks_by_doc[doc_id]]
        for doc_id in sorted(leaks_by_doc)
    ]
    assert dict(zip(texts, leaks)) == {
        "cased": [(0, 1.0, 1.0)],
        "edited": [(0, 0.95, 1.0)],
        "question": [(0, 1.0, 0.0)],
        "answer": [],
        "reversed": [],
        "short": [(41, 1.0, None)],
        "nameless": [(None, None, 1.0)],
        "essay": [(42, 1.0, 0.0)],
        "long": [(0, 1.0, 1.0)],
    }
    assert leaks[len(texts) :] == [[(0, 1.0, 1.0)]] * len(padded_texts) + [[]] * len(
        EDGE_CASE_TEXTS
    )


def test_flags_long_excerpts_and_long_answers_regardless_of_overlap_ratio(spark):
    short_item = random_words(59, 1)
    long_item = random_words(300, 2)
    items = [
        (1, " ".join(short_item[:40]), " ".join(short_item[40:])),
        (2, " ".join(long_item[:280]), " ".join(long_item[280:])),
    ]
    cases = [
        (short_item[-35:], [1]),
        (long_item[90:190], [2]),
        ([*long_item[280:290], "aside", *long_item[290:]], [2]),
        ([*long_item[280:289], "changed", *long_item[290:]], []),
        (long_item[100:112], []),
        (long_item[112:124], []),
        *[(long_item[start : start + 13], [2]) for start in range(288)],
    ]
    docs_df = make_documents(spark, enumerate(" ".join(words) for words, _ in cases))
    leaks_by_doc = by_id(
        find_leaks(docs_df, spark.createDataFrame(items, ITEMS_SCHEMA)), "leaks"
    )
    assert [
        [leak["item_id"] for leak in leaks_by_doc[doc_id]]
        for doc_id in sorted(leaks_by_doc)
    ] == [item_ids for _, item_ids in cases]
    expected_leak = {
        "item_id": 2,
        "score": 1 / 3,
        "question_overlap": 100 / 280,
        "answer_overlap": 0,
    }
    assert leaks_by_doc[1] == [pytest.approx(expected_leak, abs=0.005)]


def test_handles_empty_tables_and_duplicate_rows(spark):
    docs_df = make_documents(spark, [(None, "a b c d")] * 2)
    items_df = spark.createDataFrame([(1, "a b", "c d")], ITEMS_SCHEMA)
    assert [
        len(row["leaks"]) for row in collect_rows(find_leaks(docs_df, items_df))
    ] == [1, 1]
    assert [
        row["leaks"] for row in collect_rows(find_leaks(docs_df, items_df.limit(0)))
    ] == [[], []]
    assert collect_rows(find_leaks(docs_df.limit(0), items_df)) == []


def test_sample_leaks_match_substring_search(spark):
    def normalize_text(row: dict) -> str:
        return "".join(filter(str.isalnum, row["text"].lower()))

    input_dir = sample_dir("sf0.01")
    items = {
        row["item_id"]: normalize_text(row)
        for row in table_rows(input_dir, "benchmark")
    }
    docs = {
        row["doc_id"]: normalize_text(row) for row in table_rows(input_dir, "documents")
    }
    expected = sorted(
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    )
    assert (
        collect_tuples(benchmark_leaks(spark, input_dir), "doc_id", "item_id")
        == expected
        != []
    )
