"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND.

Blocks are item ranges shared by all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013). Summing the block
maxima of a query's terms prunes most blocks without reading them, and WAND (Broder et al., 2003) runs on the rest.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
)

from reportlift.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    lookup_positions,
    concat_ranges,
    row_numbers,
    run_starts,
    sorted_distinct,
)
from reportlift.operators.skew import join_summary

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6


def normalized_bm25_weights(
    items: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Convert ``(item, words)`` to ``(item, postings)``, listing each distinct term with its normalized weight.

    BM25 weights are divided by the score of a query containing all of the item's terms, so the same threshold
    applies to both short and long items.
    """
    n_items, mean_length = items.agg(count("*"), avg(size("words"))).first()
    terms = items.select(
        "item", size("words").alias("length"), explode("words").alias("term")
    )
    term_counts = terms.groupBy("item", "length", "term").agg(count("*").alias("tf"))
    term_counts = join_summary(
        term_counts, term_counts.groupBy("term").agg(count("*").alias("df")), ["term"]
    )

    idf = log1p((n_items - col("df") + 0.5) / (col("df") + 0.5))
    saturation = (
        col("tf")
        * (k1 + 1)
        / (col("tf") + k1 * (1 - b + b * col("length") / (mean_length or 1)))
    )
    term_weights = term_counts.withColumn("weight", idf * saturation)
    item_postings = term_weights.groupBy("item").agg(
        sort_array(collect_list(struct("term", "weight"))).alias("own")
    )
    with_totals = item_postings.withColumn(
        "total", aggregate("own.weight", lit(0.0), lambda acc, weight: acc + weight)
    )
    normalized_postings = transform(
        "own",
        lambda posting: posting.withField("weight", posting["weight"] / col("total")),
    )
    return with_totals.select("item", normalized_postings.alias("postings"))


class BlockMaxIndex:
    """Posting lists sorted by term and item, with each term's maximum weight per block."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        item_offsets: np.ndarray,
        block_size: int = 4,
    ) -> None:
        self.vocabulary = sorted_distinct(terms)
        self.n_blocks = (len(item_offsets) - 2) // block_size + 1
        order = np.argsort(terms, kind="stable")
        term_ids = np.searchsorted(self.vocabulary, terms[order])
        self.items = row_numbers(np.diff(item_offsets))[order]
        self.weights = weights[order]
        self._posting_keys = term_ids << 32 | self.items

        block_starts = np.flatnonzero(
            run_starts(term_ids << 32 | self.items // block_size)
        )
        self.block_number = self.items[block_starts] // block_size
        self.block_max = np.maximum.reduceat(self.weights, block_starts)
        self.block_postings = np.append(block_starts, len(term_ids))
        self.term_blocks = np.searchsorted(
            term_ids[block_starts], np.arange(len(self.vocabulary) + 1)
        )

    def look_up(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the word hashes found in the vocabulary, and their term IDs."""
        return lookup_positions(word_hashes, self.vocabulary)

    def search(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        threshold: float,
        work: int = 1 << 17,
    ) -> list[tuple]:
        """Return ``(query, item, score)`` for every score of at least ``threshold``, which must be positive.

        Queries are given as parallel arrays of query and term IDs; duplicate terms in a query count once. They are
        evaluated in batches that each touch about ``work`` blocks.
        """
        pairs = sorted_distinct(query_ids << 32 | term_ids)
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        is_start = run_starts(query_ids)
        original_ids, query_ids, offsets = (
            query_ids[is_start],
            np.cumsum(is_start) - 1,
            np.append(np.flatnonzero(is_start), len(query_ids)),
        )
        n_blocks = np.diff(self.term_blocks)[term_ids]

        hits = []
        for batch in slice_by_budget(
            np.diff(lengths_to_offsets(n_blocks)[offsets]) + self.n_blocks, work
        ):
            pair_slice = slice(offsets[batch.start], offsets[batch.stop])
            blocks = concat_ranges(
                self.term_blocks[term_ids[pair_slice]], n_blocks[pair_slice]
            )
            lanes = (
                np.repeat(
                    (query_ids[pair_slice] - batch.start) * self.n_blocks,
                    n_blocks[pair_slice],
                )
                + self.block_number[blocks]
            )
            candidates = np.flatnonzero(
                (
                    np.bincount(lanes, self.block_max[blocks])
                    >= threshold - _ROUNDING_TOLERANCE
                )[lanes]
            )
            for hit_lanes, items, scores in self._wand(
                lanes[candidates], blocks[candidates], threshold
            ):
                hits += zip(
                    original_ids[batch.start + hit_lanes // self.n_blocks].tolist(),
                    items.tolist(),
                    scores.tolist(),
                )
        return hits

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run WAND vectorized across lanes, where a lane is a (query, block) pair with one cursor per term."""
        cursors = self.block_postings[blocks]
        while len(lanes):
            order = np.argsort(lanes << 32 | self.items[cursors], kind="stable")
            lanes = lanes[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self.items[cursors]
            is_start = run_starts(lanes)
            lane_starts = np.flatnonzero(is_start)
            lane_idx = np.cumsum(is_start) - 1

            # The pivot is the first cursor at which the lane's cumulative upper bound reaches the threshold.
            upper_bounds = np.concatenate([[0], np.cumsum(self.block_max[blocks])])
            pivots = np.maximum(
                lane_starts,
                np.searchsorted(
                    upper_bounds,
                    upper_bounds[lane_starts] + threshold - _ROUNDING_TOLERANCE,
                )
                - 1,
            )
            has_pivot = pivots < np.append(lane_starts[1:], len(lanes))
            pivot_items = items[np.where(has_pivot, pivots, lane_starts)]

            is_aligned = has_pivot & (items[lane_starts] == pivot_items)
            scores = np.add.reduceat(
                self.weights[cursors] * (items == pivot_items[lane_idx]), lane_starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield lanes[lane_starts[is_hit]], pivot_items[is_hit], scores[is_hit]

            skips = (pivot_items + is_aligned)[lane_idx] - items
            to_advance = np.flatnonzero((skips > 0) & has_pivot[lane_idx])
            cursors[to_advance] = np.searchsorted(
                self._posting_keys,
                self._posting_keys[cursors[to_advance]] + skips[to_advance],
            )
            active = np.flatnonzero(
                has_pivot[lane_idx] & (cursors < self.block_postings[blocks + 1])
            )
            lanes = lanes[active]
            blocks = blocks[active]
            cursors = cursors[active]
