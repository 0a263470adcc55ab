"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import create_map, desc, lit

from reportlift.llm.linking import BlockLimits, settle_through_others
from reportlift.llm.near_duplicates import (
    NearDuplicateSettings,
    could_be_linked,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    add_signatures,
    with_typicality,
)
from reportlift.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_text,
    reference_connected_components,
)
from tests.support.compare import collect_tuples
from tests.support.samples import sample_dir, table_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets, 2)
        if (n_shared := len(left & right))
        and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared)
    ]
    components = reference_connected_components(dict(shingle_sets), edges)
    return sorted(
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


@pytest.mark.parametrize("limits", [BlockLimits(), BlockLimits(rows=8, bytes=4000)])
def test_groups_match_all_pairs_reference(spark, limits):
    rng = random.Random(7)
    base_words = random_words(150, 1)
    chain_words = random_words(600, 2)

    def replace_random_words(words: list[str], n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            f"e{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    texts = [replace_random_words(base_words, rng.randrange(2, 7)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 10)]
    texts += [
        f"{random_text(60, 3)} {random_text(rng.randrange(5, 60), seed)}"
        for seed in range(100, 180)
    ]
    # The first pair has a Jaccard similarity of exactly 0.75; the second is one shingle below the threshold.
    texts += [
        random_text(79, 4),
        random_text(104, 4),
        random_text(78, 5),
        random_text(104, 5),
    ]
    texts += [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        random_text(50_000, 6),
        replace_random_words(random_words(50_000, 6), 99),
    ]
    texts += EDGE_CASE_TEXTS * 2 + [random_text(30, 8)] * 100
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(
        make_documents(spark, rows), NearDuplicateSettings(limits=limits)
    )
    assert collect_tuples(groups_df, *COLUMNS) == reference_duplicate_groups(rows)


def test_all_pairs_within_max_hamming_distance_are_connected(spark):
    settings = NearDuplicateSettings(chunks=4, limits=BlockLimits(rows=16))
    rng = np.random.default_rng(8)
    signatures = rng.integers(0, 9, (300, 16)).astype(np.uint16)
    # Worst case: two mismatches in all but one chunk.
    worst_case_pair = np.tile(np.arange(100, 116, dtype=np.uint16), (2, 1))
    worst_case_pair[1, [0, 1, 4, 6, 9, 11, 14]] = 999
    signatures = np.vstack([signatures, worst_case_pair])
    expected_pairs = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= settings.max_distance
    ).tolist()

    signatures_df = spark.createDataFrame(
        enumerate(map(bytes, signatures)), "node bigint, signature binary"
    )
    edges = hamming_links(signatures_df, settings).collect()
    assert (
        all(list(edge) in expected_pairs for edge in edges)
        and [300, 301] in expected_pairs
    )
    assert reference_connected_components(
        range(302), edges
    ) == reference_connected_components(range(302), expected_pairs)


def test_candidate_filter_prunes_boilerplate_pages_and_keeps_near_duplicates(spark):
    def make_page(seed: int, n_words: int = 30) -> str:
        return f"{random_text(100, 1)} {random_text(n_words, seed)}"

    rows = [(seed, make_page(seed)) for seed in range(10, 60)]
    # Pages 1 and 2 have a Jaccard similarity of exactly 0.75. Page 3 has two texts, and the second matches page 4.
    rows += [
        (1, make_page(2)),
        (2, make_page(2, 72)),
        (3, make_page(3)),
        (3, make_page(4)),
        (4, make_page(4, 31)),
    ]
    texts_df = make_documents(spark, rows).toDF("node", "text")
    members_df = texts_df.select(lit(0).alias("leader"), "node").distinct()
    assert {row[0] for row in reference_duplicate_groups(rows) if not row[3]} == {2, 4}
    candidates_df = could_be_linked(members_df, texts_df, NearDuplicateSettings())
    assert collect_tuples(candidates_df, "leader", "node") == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
    ]


def test_members_transitively_connected_to_leader_are_marked_settled(spark):
    rows = [
        (1, 3, True),
        (1, 4, False),
        (1, 5, False),
        (2, 3, True),
        (2, 4, True),
        (6, 5, True),
    ]
    members_df = settle_through_others(
        spark.createDataFrame(rows, "leader bigint, node bigint, settled boolean")
    )
    assert collect_tuples(members_df, "leader", "node", "settled") == [
        (a, b, (a, b) != (1, 5)) for a, b, _ in rows
    ]


def test_original_has_higher_typicality_than_edited_copies(spark):
    rng = random.Random(3)
    original_words = random_words(150, 1)
    settings = NearDuplicateSettings()
    rows = [(100, " ".join(original_words))]
    for node in range(100):
        edit_positions = rng.sample(range(150), 3)
        rows.append(
            (
                node,
                " ".join(
                    f"e{node}" if i in edit_positions else word
                    for i, word in enumerate(original_words)
                ),
            )
        )
    signatures_df = add_signatures(
        make_documents(spark, rows).toDF("node", "text"), settings
    ).withColumn("component", lit(0))
    assert (
        with_typicality(signatures_df, settings)
        .orderBy(desc("typicality"), "node")
        .first()
        .node
        == 100
    )


def test_handles_null_ids_duplicate_ids_and_column_name_conflicts(spark):
    text_a = random_text(20, 1)
    text_b = random_text(20, 2)
    rows = [
        (None, text_a),
        (None, text_a),
        (2, text_a),
        (2, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (8, None),
    ]
    docs_df = make_documents(spark, rows).select(
        lit("old").alias("kept"), lit(1).alias("node"), "text", "doc_id"
    )
    expected = [(None, 16, None, True)] * 2 + reference_duplicate_groups(rows[2:])
    assert collect_tuples(near_duplicate_groups(docs_df), *COLUMNS) == expected
    deduplicated_df = drop_near_duplicates(
        docs_df.withColumn("tags", create_map(lit(1), lit(2)))
    )
    assert deduplicated_df.columns == [*docs_df.columns, "tags"]
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (None, "old"),
        (None, "old"),
        (2, "old"),
        (8, "old"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sample_groups_match_reference(spark):
    input_dir = sample_dir("sf0.01")
    rows = [(row["doc_id"], row["text"]) for row in table_rows(input_dir, "documents")]
    assert collect_tuples(
        near_duplicates(spark, input_dir), *COLUMNS
    ) == reference_duplicate_groups(rows)
