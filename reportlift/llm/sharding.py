"""Partition documents into evenly sized shards with a small edge cut, using balanced label propagation.

Linked documents are first distributed evenly. In each step, a join finds the shard that holds most of each
document's neighbours, and the proposed moves are applied as far as shard capacity allows (Ugander and Backstrom,
2013). Unlinked documents are then assigned to even out the shard sizes, with small documents last.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from reportlift.operators.skew import (
    broadcast_if_small,
    join_summary,
    materialize_lookup_table,
    with_position,
    with_running_totals,
)
from reportlift.scratch import keeps_only_result, materialize, materialize_counted

# Moves are accepted in buckets, so that quotas are computed from a table that stays small however many nodes move.
_LOTS, _MAX_PRIORITY = 64, 4


@keeps_only_result
def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.03,
    max_steps: int = 12,
) -> DataFrame:
    """Assign each ``(doc_id, size)`` row a ``shard`` and a ``slot`` in it, numbered consecutively from 0 by id.

    ``links`` are undirected pairs of ids ``(a, b)``. No shard exceeds the mean size by more than the fraction
    ``slack`` plus one row. A null or negative size is treated as 0. Links are deduplicated; self-loops and links to
    null, unknown or duplicate ids are ignored, and rows with such ids are assigned individually. Ties are broken
    by id hash, so the result does not depend on the input partitioning. All rows and columns are kept, so pass a
    narrow DataFrame; existing ``shard`` and ``slot`` columns are replaced.
    """
    size = greatest(col("size").cast("bigint"), lit(0))
    columns = [
        struct("*").alias("row"),
        col("doc_id").cast("bigint").alias("node"),
        size.alias("size"),
    ]
    nodes = materialize(
        docs.drop("shard", "slot").select(
            *columns, monotonically_increasing_id().alias("tie")
        )
    )
    symmetric_links = links.selectExpr(
        "stack(2, bigint(a), bigint(b), bigint(b), bigint(a)) AS (node, neighbour)"
    )
    edges, n_edges = materialize_counted(
        symmetric_links.filter("node != neighbour").distinct()
    )

    by_node = edges.unionByName(nodes.select("node"), allowMissingColumns=True).groupBy(
        "node"
    )
    degrees = by_node.agg(
        count("neighbour").alias("degree"), count("*").alias("mentions")
    )
    degrees = degrees.filter("degree > 0 AND mentions = degree + 1").drop("mentions")
    is_large = col("size") > (nodes.agg(avg("size")).first()[0] or 0)
    kind = (
        when(col("degree").isNotNull(), "linked")
        .when(is_large, "large")
        .otherwise("small")
    )
    classified = nodes.join(
        materialize_lookup_table(degrees), "node", "left"
    ).withColumn("kind", kind)
    sort_keys = [xxhash64("node"), "size", "tie"]
    with_offsets = materialize(
        with_running_totals(classified, sort_keys, ["kind"], end=("sum", col("size")))
    )
    totals = Counter(dict(with_offsets.groupBy("kind").sum("size").collect()))

    quotas = np.full(n_shards, totals["linked"] / n_shards)
    labels = with_offsets.filter("kind = 'linked'").select(
        "node", "size", "degree", _assign_shard_by_quota(quotas).alias("shard")
    )
    capacity = (1 + slack) * totals.total() / n_shards
    labels, loads = _propagate_labels(
        labels, edges, n_edges, _shard_loads(labels, n_shards), capacity, max_steps
    )

    large_doc_shard = _assign_shard_by_quota(_allocate_quotas(loads, totals["large"]))
    loads += _shard_loads(
        with_offsets.filter("kind = 'large'").withColumn("shard", large_doc_shard),
        n_shards,
    )
    unlinked_shard = when(is_large, large_doc_shard).otherwise(
        _assign_shard_by_quota(_allocate_quotas(loads, totals["small"]))
    )
    assigned = with_offsets.join(labels.select("node", "shard"), "node", "left")
    assigned = assigned.withColumn("shard", coalesce("shard", unlinked_shard))
    ranked = with_position(assigned, ["node", "size", "tie"], ["shard"])
    return ranked.select("row.*", "shard", (col("position") - 1).alias("slot"))


def equal_value_links(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each ``doc_id`` to the smallest one with the same keys, producing one link per duplicate."""
    keyed = df.select(struct(*keys).alias("key"), col("doc_id").alias("b"))
    duplicate_groups = (
        keyed.groupBy("key")
        .agg(F.min("b").alias("a"), F.max("b").alias("last"))
        .filter("a < last")
    )
    return (
        join_summary(keyed, duplicate_groups, ["key"]).filter("a != b").select("a", "b")
    )


def _assign_shard_by_quota(quotas: np.ndarray) -> Column:
    """Return the shard whose cumulative quota range contains the midpoint of a row's cumulative size range."""
    midpoint = col("end") - col("size") / 2
    boundaries = lit(np.cumsum(quotas)[:-1].tolist()).cast("array<double>")
    return F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))


def _allocate_quotas(loads: np.ndarray, extra_load: int) -> np.ndarray:
    """Distribute ``extra_load`` by water-filling, so that the least loaded shards reach the same load."""
    target_load = (
        (extra_load + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    return np.maximum(0, target_load - loads)


def _shard_loads(labels: DataFrame, n_shards: int) -> np.ndarray:
    loads = dict(labels.groupBy("shard").sum("size").collect())
    return np.array([loads.get(shard, 0) for shard in range(n_shards)])


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    n_edges: int,
    loads: np.ndarray,
    capacity: float,
    max_steps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes to their neighbours' shards until convergence or ``max_steps``. Return the new labels and loads.

    Convergence takes two consecutive steps without moves, as shards found full in one step change which nodes may
    move in the next.
    """
    bucket_keys = ["shard", "target", "priority", "crowd", "lot"]
    full_shards = []
    idle_steps = 0
    for step in range(max_steps):
        proposals, n_proposals = materialize_counted(
            _propose_moves(
                broadcast_if_small(labels, n_edges), edges, step, full_shards
            )
        )
        accepted, full_shards = [], []
        if n_proposals:
            buckets = (
                proposals.groupBy(bucket_keys)
                .agg(F.sum("size").alias("size"))
                .toArrow()
            )
            accepted = _accept_moves(buckets, loads, capacity)
            full_shards = list(
                Counter(buckets["target"].to_pylist())
                - Counter(accepted["target"].to_pylist())
            )
        if len(accepted):
            source, target, size = (
                accepted[name].to_numpy() for name in ("shard", "target", "size")
            )
            loads = (
                loads
                + np.bincount(target, size, len(loads))
                - np.bincount(source, size, len(loads))
            )
            accepted_df = broadcast_if_small(
                labels.sparkSession.createDataFrame(accepted), len(accepted)
            )
            moves = broadcast_if_small(
                proposals.join(accepted_df, bucket_keys, "left_semi").select(
                    "node", "target"
                ),
                n_proposals,
            )
            labels = labels.join(moves, "node", "left").withColumn(
                "shard", coalesce("target", "shard")
            )
            labels = materialize(labels.drop("target"))
        idle_steps = 0 if len(accepted) else idle_steps + 1
        if idle_steps == 2:
            break
    return labels, loads


def _propose_moves(
    labels: DataFrame, edges: DataFrame, step: int, full_shards: list[int]
) -> DataFrame:
    """Return the nodes that may move in this step and have more neighbours in a ``target`` shard than in their own.

    Two neighbours moving at once would only swap shards. To avoid this, a node may only follow a higher-ranked
    neighbour (higher degree, then smaller id), except for a random half of the nodes in each step after the first.
    ``full_shards`` rejected moves in the previous step; between a full and a non-full shard, nodes may only move out
    of the full one. ``crowd`` is the floor of log2 of the followed neighbour's degree.
    """
    rank = struct("degree", bitwise_not("node").alias("seniority"))
    neighbours = labels.select(
        col("node").alias("neighbour"),
        col("shard").alias("target"),
        rank.alias("standing"),
    )
    votes = edges.join(neighbours, "neighbour").groupBy("node", "target")
    votes = labels.join(
        votes.agg(count("*").alias("votes"), F.max("standing").alias("standing")),
        "node",
    )

    node_hash = xxhash64(lit(step), "node")
    is_eligible = (col("standing") > rank) | (lit(step > 0) & (node_hash < 0))
    from_full = col("shard").isin(full_shards)
    to_full = col("target").isin(full_shards)
    is_allowed = when(from_full == to_full, is_eligible).otherwise(from_full)
    is_current_shard = col("target") == col("shard")
    best_moves = votes.groupBy("node", "size", "shard").agg(
        F.max(
            when(is_allowed & ~is_current_shard, struct("votes", "standing", "target"))
        ).alias("best"),
        F.sum(when(is_current_shard, col("votes")).otherwise(0)).alias("staying"),
    )
    gain = col("best.votes") - col("staying")
    priority = least(floor(log2(gain)), lit(_MAX_PRIORITY))
    log_degree = floor(log2("best.standing.degree")).alias("crowd")
    return best_moves.filter(gain > 0).select(
        "node",
        "size",
        "shard",
        "best.target",
        priority.alias("priority"),
        log_degree,
        pmod(node_hash, _LOTS).alias("lot"),
    )


def _accept_moves(buckets: pa.Table, loads: np.ndarray, capacity: float) -> pa.Table:
    """Return the buckets of moves that fit, highest gain first. Outgoing moves free capacity, which allows swaps.

    For equal gains, small groups go first so that a huge group cannot use up the capacity needed to co-locate them.
    """
    sort_keys = [
        ("target", "ascending"),
        ("priority", "descending"),
        ("crowd", "ascending"),
        ("size", "ascending"),
    ]
    buckets = buckets.sort_by(
        [*sort_keys, ("lot", "ascending"), ("shard", "ascending")]
    )
    while True:
        source, target, size = (
            buckets[name].to_numpy() for name in ("shard", "target", "size")
        )
        free_capacity = np.maximum(0, capacity - loads) + np.bincount(
            source, size, len(loads)
        )
        cumulative_size = np.cumsum(size)
        fits = (
            cumulative_size - (cumulative_size - size)[np.searchsorted(target, target)]
            <= free_capacity[target]
        )
        if fits.all():
            return buckets
        buckets = buckets.filter(fits)
