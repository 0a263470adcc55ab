"""Synthetic texts, small DataFrames and helpers for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "\x00 nul \x00",
    "  Two  spaces,\ta tab.\r\n\r\nAnd a trailing one ",
    "Straße İstanbul ÉCOLE ﬁne café  　 wide  line",
    "日本語のテキスト と 🙂🙂 emoji 𝔘𝔫𝔦",
    "it's they'll 'quoted' a▁b ▁ <s> </s> <0x41>  <|endoftext|> x<|endoftext|>",
    "x" * 3000,
]


def random_words(n_words: int, seed: int, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size):x}q" for _ in range(n_words)]


def random_text(n_words: int, seed: int, vocab_size: int = 50_000) -> str:
    return " ".join(random_words(n_words, seed, vocab_size))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def by_id(df: DataFrame, column: str) -> dict:
    table = df.select("doc_id", column).toArrow()
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
