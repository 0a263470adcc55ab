"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from reportlift.operators.skew import materialize_lookup_table
from reportlift.scratch import materialize_counted

EDGES_PER_TASK = 200_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each numeric ``node`` with a representative node of its ``component``, given edges ``(a, b)``.

    Each iteration merges every node into the lowest-ranked node known to be connected to it. Ranks are hashes
    reseeded on each iteration, so a constant fraction of the nodes is expected to be eliminated regardless of
    the graph's shape, and even a long chain takes a logarithmic number of iterations.
    """
    mappings = []
    edges, n_edges = _simplify_edges(edges)
    while n_edges:
        proposals = _propose_merges(
            edges.coalesce(math.ceil(n_edges / edges_per_task)),
            len(mappings),
            edges_per_task,
        )
        mapping = materialize_lookup_table(
            proposals.groupBy("node").agg(min_by("target", "rank").alias("target"))
        )
        mappings.append(mapping)
        edges, n_edges = _simplify_edges(
            _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
        )

    labelled = nodes.withColumn("component", col("node"))
    for mapping in mappings:
        labelled = _remap_nodes(labelled, "component", mapping)
    return labelled


def _propose_merges(edges: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Find the lowest-ranked ``target`` reachable from each node within each bounded batch of edges."""

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        while batch := next(batches, None):
            table = pa.table(batch)
            while len(table) < batch_size and (batch := next(batches, None)):
                table = pa.concat_tables([table, pa.table(batch)])
            yield table

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(iter(batches)):
            endpoints = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).reshape(-1, 2)
            ranked, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
            pairs = node_indices.reshape(-1, 2)
            root = np.arange(len(ranked))
            while np.any(np.diff(root[pairs])):
                np.minimum.at(root, root[pairs].max(axis=1), root[pairs].min(axis=1))
                while np.any(root != root[root]):
                    root = root[root]
            yield pa.record_batch(
                {
                    "node": ranked[:, 1],
                    "target": ranked[root, 1],
                    "rank": ranked[root, 0],
                }
            )

    ranked_edges = edges.selectExpr(
        f"xxhash64({seed}, a)", "a", f"xxhash64({seed}, b)", "b"
    )
    return ranked_edges.mapInArrow(
        find_local_roots, "node bigint, target bigint, rank bigint"
    )


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, truncate the lineage, and return the edges with their count."""
    return materialize_counted(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")
