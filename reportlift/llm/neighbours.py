"""Maximum inner product search with collision-counting LSH (Huang, Feng, Zhang, Fang and Ng, 2015).

Each block of vectors is indexed by sorting it along many random projections. A query looks up a window around its
projected value in each sorted array, and vectors that fall in enough windows are scored exactly. The windows
expand, without rebuilding the index, until they cover the distance to the k-th nearest vector found.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from reportlift.scratch import materialize_counted

# Inner product search is reduced to Euclidean distance between unit vectors, which is at most 2.
_MIN_RADIUS = 0.25
_RADIUS_GROWTH = 2.0
_MAX_RADIUS = 2.0
# Windows extend one radius to either side, so a vector at that distance collides with this probability.
_COLLISION_PROBABILITY = math.erf(1 / math.sqrt(2))
_PAGES = 128
_QUERY_BATCH_SIZE = 8

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 256,
    miss_rate: float = 0.03,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product as ``(query_id, rank, vec_id, score)``.

    Each true neighbour is missed with probability at most ``miss_rate``. Scores are exact doubles, ties go to the
    smaller id, and a query never matches its own id. A query with at most ``k`` candidates returns all of them.

    Every vector is indexed. Both inputs are hash-partitioned into blocks of about ``block_rows`` rows, and a task
    holds one block of each. Rows with a null id, or a null, zero or non-finite vector, are dropped. Vectors are only
    compared with queries of the same dimension. Ids are deduplicated by keeping the lexicographically greatest
    valid vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if projections.bit_count() != 1:
        raise ValueError("The number of projections must be a power of two")
    inputs = [
        materialize_counted(_clean_vectors(df, id_col, vector_col))
        for df in (vectors, queries)
    ]
    (index_df, n_index_blocks), (query_df, n_query_blocks) = (
        (df, max(1, math.ceil(count / block_rows))) for df, count in inputs
    )
    min_collisions = collision_threshold(projections, miss_rate)

    def search_tile(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(index_table) or not len(query_table):
            return _RESULT_SCHEMA.empty_table()
        index = _CollisionIndex(
            *_to_matrix(index_table), projections, min_collisions, seed
        )
        return pa.table(
            list(map(list, zip(*index.search(*_to_matrix(query_table), k)))),
            _RESULT_SCHEMA,
        )

    tile_keys = ["index_block", "query_block", "length"]
    index_blocks = index_df.withColumns(
        {
            "index_block": _hash_block_id(n_index_blocks),
            "query_block": _explode_block_ids(n_query_blocks),
        }
    )
    query_blocks = query_df.withColumns(
        {
            "query_block": _hash_block_id(n_query_blocks),
            "index_block": _explode_block_ids(n_index_blocks),
        }
    )
    tiles = index_blocks.groupBy(tile_keys).cogroup(query_blocks.groupBy(tile_keys))
    tile_results = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id array<bigint>, score array<double>"
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = tile_results.select("query_id", inline(arrays_zip("vec_id", "score")))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def collision_threshold(projections: int, miss_rate: float) -> int:
    """Return the highest threshold that misses a vector within the radius with probability at most ``miss_rate``."""
    binomial_pmf = np.ones(1)
    for _ in range(projections):
        binomial_pmf = np.convolve(
            binomial_pmf, [1 - _COLLISION_PROBABILITY, _COLLISION_PROBABILITY]
        )
    return int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right"))


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("id"), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order, and their vectors as the rows of a matrix."""
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(len(table), -1)


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by a common factor so that the largest L2 norm is 1, avoiding overflow."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=-1).max()


def threshold_bitmaps(bitmaps: np.ndarray, min_count: int) -> np.ndarray:
    """Return the bits set in at least ``min_count`` bitmaps. The number of bitmaps must be a power of two.

    Counters are bit-sliced, with one bitmap per binary digit, so each operation updates 64 of them.
    """
    bit_planes = [bitmaps]
    while half := len(bit_planes[0]) // 2:
        carry = None
        for position, plane in enumerate(bit_planes):
            sum_bits = plane[:half] ^ plane[half:]
            carry_out = plane[:half] & plane[half:]
            if carry is not None:
                carry_out |= sum_bits & carry
                sum_bits ^= carry
            bit_planes[position], carry = sum_bits, carry_out
        bit_planes.append(carry)
    meets_threshold = ~np.zeros_like(bitmaps[0])
    for position, (plane,) in enumerate(bit_planes):
        meets_threshold = (
            plane & meets_threshold
            if min_count >> position & 1
            else plane | meets_threshold
        )
    return meets_threshold


class _CollisionIndex:
    """LSH index over one block of vectors, sorted along each projection.

    Each vector is augmented with an extra coordinate to give it unit norm. Queries use 0 for that coordinate, so
    the nearest vector is the one with the largest inner product (Neyshabur and Srebro, 2015).

    Each sorted array is split into pages. A page stores its first value and a prefix bitmap of all preceding
    vectors, so the vectors on the pages that overlap a window are the difference of two bitmaps.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        min_collisions: int,
        seed: int,
    ):
        self.ids = ids
        self.vectors = vectors
        self.least_collisions = min_collisions
        self.shrunk = _scale_by_max_norm(vectors)
        augmented = np.column_stack(
            [self.shrunk, np.sqrt(np.maximum(0, 1 - (self.shrunk**2).sum(axis=1)))]
        )
        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, augmented.shape[1])
        )

        page_size = math.ceil(len(ids) / _PAGES)
        page_ids = np.arange(len(ids)) // page_size
        self.page_values = np.empty((projections, page_ids[-1] + 1))
        self.before_page = np.zeros(
            (projections, page_ids[-1] + 2, math.ceil(len(ids) / 64)), np.uint64
        )
        for direction, page_values, prefix_bitmaps in zip(
            self.directions, self.page_values, self.before_page
        ):
            values = augmented @ direction
            order = np.argsort(values)
            page_values[:] = values[order[::page_size]]
            np.bitwise_or.at(
                prefix_bitmaps,
                (page_ids + 1, order >> 6),
                np.uint64(1) << (order & 63).astype(np.uint64),
            )
            np.bitwise_or.accumulate(prefix_bitmaps, out=prefix_bitmaps)
        # Shift the arrays into disjoint ranges so that one binary search covers all projections.
        max_extent = np.linalg.norm(self.directions, axis=1).max() + _MAX_RADIUS
        self.shifts = 2 * max_extent * np.arange(projections)[:, None]
        self.page_values += self.shifts

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield each query's id with the ids and scores of its top ``k`` vectors."""
        # The guarantee holds for any initial radius. Probe with a few indexed vectors to skip radii that are too small.
        probes = slice(_QUERY_BATCH_SIZE)
        initial_radius = min(
            radius
            for *_, radius in self._widen(
                self.ids[probes], self.vectors[probes], k, _MIN_RADIUS
            )
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            yield from (
                result[:3]
                for result in self._widen(
                    query_ids[batch],
                    queries[batch],
                    k,
                    max(initial_radius, _MIN_RADIUS),
                )
            )

    def _widen(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, initial_radius: float
    ) -> Iterator[tuple]:
        """Search a query batch with expanding radii, yielding each result with its k-th neighbour distance."""
        unit_queries = np.array([_scale_by_max_norm(query) for query in queries])
        centres = self.directions[:, :-1] @ unit_queries.T + self.shifts
        unscored = self.ids != query_ids[:, None]
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        radii = dict.fromkeys(range(len(queries)), initial_radius)
        while active := list(radii):
            for query_idx, is_candidate in zip(
                active,
                self._frequent(centres[:, active], np.array(list(radii.values()))),
            ):
                radius = radii.pop(query_idx)
                new_rows = np.flatnonzero(
                    unscored[query_idx]
                    if radius >= _MAX_RADIUS
                    else is_candidate & unscored[query_idx]
                )
                unscored[query_idx, new_rows] = False
                rows, scores = top_k[query_idx] = _merge_top_k(
                    top_k[query_idx],
                    new_rows,
                    np.vecdot(self.vectors.take(new_rows, 0), queries[query_idx]),
                    k,
                )

                cosine = (
                    self.shrunk[rows[-1]] @ unit_queries[query_idx]
                    if len(rows) == k
                    else -1
                )
                kth_distance = math.sqrt(2 - 2 * min(max(cosine, -1), 1))
                if radius >= kth_distance:
                    yield query_ids[query_idx], self.ids[rows], scores, kth_distance
                else:
                    radii[query_idx] = min(radius * _RADIUS_GROWTH, kth_distance)

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a boolean mask per query of the vectors that meet the collision threshold."""
        projection_idx = np.arange(len(centres))[:, None]
        pages = np.searchsorted(
            self.page_values.ravel(), [centres - radii, centres + radii]
        )
        low, high = pages - projection_idx * self.page_values.shape[1]
        windows = self.before_page[projection_idx, high]
        windows ^= self.before_page[projection_idx, np.maximum(low - 1, 0)]
        candidate_bitmaps = threshold_bitmaps(windows, self.least_collisions).view(
            np.uint8
        )
        return np.unpackbits(
            candidate_bitmaps, axis=1, count=len(self.ids), bitorder="little"
        ).view(bool)


def _merge_top_k(
    top_k: tuple, rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into the top ``k``, breaking ties by the lower row index."""
    rows = np.concatenate([top_k[0], rows])
    scores = np.concatenate([top_k[1], scores])
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
