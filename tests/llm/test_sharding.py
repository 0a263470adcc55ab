"""Tests for shard assignment using balanced label propagation."""

import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import lit

from reportlift.llm.queries import balanced_shards
from reportlift.llm.sharding import assign_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support.compare import collect_rows, collect_tuples

SIZES = "doc_id bigint, size bigint"
LINKS = "a bigint, b bigint"


def assert_balanced_shards(rows: list[dict], n_shards: int, slack: float) -> None:
    sizes = defaultdict(list)
    slots = defaultdict(list)
    for row in rows:
        sizes[row["shard"]].append(max(row["size"] or 0, 0))
        slots[row["shard"]].append(row["slot"])
    mean_shard_size = sum(map(sum, sizes.values())) / n_shards
    max_doc_size = max(map(max, sizes.values()))
    assert sizes.keys() <= set(range(n_shards))
    assert max(map(sum, sizes.values())) <= (1 + slack) * mean_shard_size + max_doc_size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_colocates_communities_and_keeps_shards_balanced(spark):
    rng = random.Random(9)
    edges = [
        (node, rng.randrange(node % 8, 480, 8)) for node in range(480) for _ in range(6)
    ]
    docs_df = spark.createDataFrame(
        [(node, rng.randrange(50, 150)) for node in range(480)], SIZES
    )
    rows = collect_rows(
        assign_shards(
            docs_df, spark.createDataFrame(edges, LINKS), 4, slack=0.1, max_steps=8
        )
    )
    assert_balanced_shards(rows, 4, 0.1)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    # Random assignment would cut about 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_duplicate_texts_share_a_shard_unless_they_exceed_capacity(spark, folder_of):
    hot_text = random_text(10, 0)
    paired_texts = [random_text(12, seed) for seed in range(1, 40)]
    texts = (
        [hot_text] * 700
        + paired_texts * 2
        + [random_text(20, seed) for seed in range(100, 1500)]
        + EDGE_CASE_TEXTS[:-1]
    )
    rows = collect_rows(
        balanced_shards(
            spark, folder_of(documents=make_documents(spark, enumerate(texts)))
        )
    )
    assert_balanced_shards(rows, 24, 0)
    encoded = [(text or "").encode() for text in texts]
    assert collect_tuples(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
        for doc_id, data in enumerate(encoded)
    ]
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert len(shards_by_text[hot_text]) > 1
    assert all(len(shards_by_text[text]) == 1 for text in paired_texts)


def test_colocates_small_groups_despite_skewed_group_sizes(spark):
    hot_group = range(6000)
    small_groups = [
        range(start, start + 3 + start % 3) for start in range(10_000, 12_000, 10)
    ]
    sizes = [(node, 1000) for node in [*hot_group, *range(20_000, 32_000)]] + [
        (node, 10) for group in small_groups for node in group
    ]
    edges = [
        (group[0], node) for group in [hot_group, *small_groups] for node in group[1:]
    ]
    rows = collect_rows(
        assign_shards(
            spark.createDataFrame(sizes, SIZES),
            spark.createDataFrame(edges, LINKS),
            8,
            slack=0,
        )
    )
    assert_balanced_shards(rows, 8, 0)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert [
        group
        for group in small_groups
        if len({shard_by_doc[node] for node in group}) > 1
    ] == []


def test_edge_case_assignments_are_independent_of_input_partitioning(spark):
    sizes = [(1, 5), (2, 5), (3, None), (4, -2), *[(None, 5)] * 20, *[(9, 5)] * 20]
    docs_df = spark.createDataFrame(sizes, SIZES).withColumns(
        {"shard": lit("old"), "node": lit("mine")}
    )
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 2), (3, 3), (None, 1), (9, 1), (77, 2)], LINKS
    )
    rows, repartitioned_rows = (
        collect_rows(assign_shards(docs_df.repartition(n), edges_df, 3)) for n in (1, 5)
    )
    assert_balanced_shards(rows, 3, 0.03)
    assert len(rows) == len(sizes) and {row["node"] for row in rows} == {"mine"}
    assert len({row["shard"] for row in rows if row["doc_id"] in (1, 2)}) == 1
    assert collect_tuples(rows, "doc_id", "shard", "slot") == collect_tuples(
        repartitioned_rows, "doc_id", "shard", "slot"
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        balanced_shards(spark, folder_of(documents=make_documents(spark, []))).collect()
        == []
    )
