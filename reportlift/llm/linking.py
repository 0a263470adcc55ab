"""Link similar members within groups without enumerating all pairs.

Each member is first compared with its group's leader, which resolves a group of duplicates in linear time. Members
that do not match the leader are compared with all other members in bounded-size tiles distributed across the
cluster. Each tile emits only a spanning forest of its links, which preserves connectivity.

Groups with the same leader mostly have the same members, so they are merged. The tile count grows quadratically
with the number of unmatched blocks, so large groups are pruned first: members connected to the leader through other
groups are marked as matched, then a caller-supplied filter drops members that cannot have a link.
"""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reportlift.llm.tasks import annotate
from reportlift.operators.components import connected_components
from reportlift.operators.skew import (
    broadcast_if_small,
    join_summary,
    materialize_lookup_table,
)
from reportlift.scratch import materialize, materialize_counted

# Filters ``(leader, node, ...)`` rows to nodes that could link to another node with the same leader.
CandidateFilter = Callable[[DataFrame], DataFrame]


class Similarity(NamedTuple):
    """A symmetric predicate on binary payloads, in row-wise (``pairwise``) and all-pairs (``matrix``) form."""

    pairwise: Callable[[pa.Array, pa.Array], np.ndarray]
    matrix: Callable[[pa.Array, pa.Array], np.ndarray]


class BlockLimits(NamedTuple):
    """Approximate row and payload byte limits for a block, which forms one side of a tile.

    A group is pruned before tiling if its unmatched members fill more than ``crowd`` blocks.
    """

    rows: int = 2048
    bytes: int = 4 << 20
    crowd: int = 2


def assign_leaders(members: DataFrame, leader_agg: Column) -> DataFrame:
    """Map numeric ``(group, node)`` rows to distinct ``(leader, node)`` rows, excluding the leaders themselves.

    ``leader_agg`` is the aggregate expression that selects one node per group. ``members`` is scanned twice.
    """
    groups = members.groupBy("group").agg(
        leader_agg.alias("leader"), count("*").alias("size")
    )
    leaders = materialize_lookup_table(groups.filter("size > 1").drop("size"))
    return (
        members.join(leaders, "group")
        .filter("node != leader")
        .select("leader", "node")
        .distinct()
    )


def spanning_links(
    followers: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    limits: BlockLimits,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return enough links ``(a, b)`` between similar nodes to connect all similar pairs within each group.

    ``followers`` has columns ``(leader, node)`` and ``payloads`` has ``(node, payload)``. ``candidate_filter`` is
    applied to followers in large groups, and the rows it drops are compared only with their leader.
    """
    leader_payloads = payloads.select(
        col("node").alias("leader"), col("payload").alias("leading")
    )
    leader_pairs = followers.join(payloads, "node").join(leader_payloads, "leader")

    def compare(payload, leader_payload):
        return {"settled": similarity.pairwise(payload, leader_payload)}

    compared = annotate(
        leader_pairs,
        [col("payload"), col("leading")],
        "settled boolean",
        lambda: compare,
    )
    block_fraction = greatest(lit(1 / limits.rows), length("payload") / limits.bytes)
    match_results = compared.groupBy("leader", "node").agg(
        F.max("settled").alias("settled"), F.max(block_fraction).alias("share")
    )
    match_results = materialize(match_results)

    tiles = _build_tiles(
        _prune_large_groups(match_results, candidate_filter, limits), payloads
    )
    return _star_edges(match_results).union(_compare_tiles(tiles, similarity))


def spanning_forest(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each component's smallest node to its other nodes. Node ids must be below ``n_nodes``."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(n_nodes))
    return root[non_roots], non_roots


def settle_through_others(followers: DataFrame) -> DataFrame:
    """Set ``settled`` on rows whose leader and node are transitively connected by rows that already have it set."""
    nodes = followers.select(explode(array("leader", "node")).alias("node")).distinct()
    components = materialize_lookup_table(
        connected_components(nodes, _star_edges(followers))
    )
    leader_components = components.selectExpr("node AS leader", "component AS led")
    joined = followers.join(components, "node").join(leader_components, "leader")
    return joined.withColumn("settled", col("component") == col("led")).select(
        *followers.columns
    )


def _star_edges(followers: DataFrame) -> DataFrame:
    return followers.filter("settled").select(
        col("leader").alias("a"), col("node").alias("b")
    )


def _prune_large_groups(
    followers: DataFrame, candidate_filter: CandidateFilter | None, limits: BlockLimits
) -> DataFrame:
    """Reduce the unmatched members of large groups, where pruning costs less than the comparisons it saves."""
    for prune in filter(None, (settle_through_others, candidate_filter)):
        unmatched_blocks = (
            followers.filter("NOT settled")
            .groupBy("leader")
            .agg(F.sum("share").alias("blocks"))
        )
        large_groups, n_large_groups = materialize_counted(
            unmatched_blocks.filter(col("blocks") > limits.crowd)
        )
        if not n_large_groups:
            break
        large_groups = broadcast_if_small(large_groups, n_large_groups)
        large_group_rows, other_rows = (
            followers.join(large_groups, "leader", how)
            for how in ("left_semi", "left_anti")
        )
        followers = materialize(other_rows.unionByName(prune(large_group_rows)))
    return followers


def _build_tiles(followers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Hash each group into blocks, unmatched first, and pair each unmatched block with itself and later blocks."""

    def count_blocks(condition):
        return ceil(F.sum(when(condition, col("share")).otherwise(0))).cast("int")

    is_matched = col("settled")
    n_unmatched_blocks = col("n_open")
    n_matched_blocks = col("n_settled")
    counts = [
        count_blocks(~is_matched).alias("n_open"),
        count_blocks(is_matched).alias("n_settled"),
        count("*").alias("size"),
    ]
    unresolved_groups = (
        followers.groupBy("leader").agg(*counts).filter("n_open > 0 AND size > 1")
    )

    node_hash = xxhash64("node")
    block = (
        when(is_matched, n_unmatched_blocks + pmod(node_hash, n_matched_blocks))
        .otherwise(pmod(node_hash, n_unmatched_blocks))
        .cast("int")
    )
    block_members = (
        join_summary(followers, unresolved_groups, ["leader"])
        .withColumn("block", block)
        .join(payloads, "node")
    )
    paired_block = explode(
        sequence(
            lit(0),
            n_unmatched_blocks + when(is_matched, 0).otherwise(n_matched_blocks) - 1,
        )
    )
    tile_keys = [
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
    ]
    members_agg = collect_list(struct("block", "node", "payload")).alias("members")
    return (
        block_members.withColumn("partner", paired_block)
        .groupBy("leader", *tile_keys)
        .agg(members_agg)
        .filter(size("members") > 1)
    )


def _compare_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, node, payload = batch["members"].flatten().flatten()
            block = block.to_numpy()
            node = node.to_numpy()
            offsets = batch["members"].offsets.to_numpy()
            links = [np.empty((2, 0), np.int64)]
            for start, stop in itertools.pairwise((offsets - offsets[0]).tolist()):
                right_start = start + int(
                    np.searchsorted(block[start:stop], block[stop - 1])
                )
                left = slice(start, right_start if right_start > start else stop)
                right = slice(right_start, stop)
                a, b = np.nonzero(similarity.matrix(payload[left], payload[right]))
                links.append(
                    node[
                        start
                        + np.array(
                            spanning_forest(a, b + right_start - start, stop - start)
                        )
                    ]
                )
            yield pa.record_batch(list(np.concatenate(links, axis=1)), names=["a", "b"])

    return tiles.select(sort_array("members").alias("members")).mapInArrow(
        compare, "a bigint, b bigint"
    )
