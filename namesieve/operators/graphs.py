"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Both algorithms need a number of iterations logarithmic in the length of a chain, and checkpoint
each iteration. Adjacency lists are never collected, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.joins import SizedFrame, checkpoint_with_stats, sized_join

# Arrow batches that a task contracts at a time: one million edges with Spark's defaults.
_MAX_BUFFERED_BATCHES = 100


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the minimum node of its component as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never add edges,
    until every component is a star centred on its root. Edges always point to the smaller node.
    """
    while True:
        contracted_edges = checkpoint_with_stats(
            _contract_local_edges(
                edges.filter("source <> target").select("source", "target").distinct()
            )
        ).frame
        bidirectional_edges = contracted_edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        neighbourhoods = checkpoint_with_stats(
            bidirectional_edges.groupBy("node").agg(
                F.least("node", F.min("neighbour")).alias("root"),
                F.max("neighbour").alias("greatest_neighbour"),
            ),
            unsettled=F.expr("count_if(root < node AND root < greatest_neighbour)"),
        )
        if neighbourhoods.totals["unsettled"] == 0:
            return neighbourhoods.frame.select("node", "root")

        large_stars = sized_join(
            contracted_edges.toDF("source", "node"), neighbourhoods, "node"
        ).select("source", "root")
        min_roots = large_stars.groupBy("source").agg(F.min("root").alias("target"))
        edges = sized_join(large_stars, min_roots, "source").selectExpr(
            "if(root = target, source, root) AS source", "target"
        )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars. This preserves the components and saves most iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pa.chunked_array(
                [batch[column] for column in ("source", "target") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            edge_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = np.arange(len(nodes))
            while (edge_indices[0] != edge_indices[1]).any():
                np.minimum.at(roots, edge_indices.max(axis=0), edge_indices.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edge_indices = roots[edge_indices]
            (leaves,) = np.nonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"source": nodes.take(leaves), "target": nodes.take(roots[leaves])}
            )

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.mapInArrow(
        contract_partition, f"source {node_type}, target {node_type}"
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` for each pair of distinct nodes connected by a directed path.

    Once all paths of up to ``depth`` hops are known, only the frontier (paths of exactly ``depth`` hops)
    is extended, using the known paths of up to ``stride`` hops. The stride ranges from a single edge
    where paths branch to ``depth`` along a chain.
    """
    distinct_edges = (
        edges.filter("source <> target").select("source", "target").distinct()
    )
    paths = checkpoint_with_stats(
        distinct_edges.withColumn("hops", F.lit(1)), longest=F.count("*")
    )
    depth = 1
    while paths.totals["longest"]:
        frontier = paths.frame.filter(F.col("hops") == depth).selectExpr(
            "source AS origin", "target AS source"
        )
        stride = _choose_stride(frontier, paths, depth)
        extended_paths = (
            sized_join(frontier, paths.frame.filter(F.col("hops") <= stride), "source")
            .filter("origin <> target")
            .selectExpr("origin AS source", "target", f"hops + {depth} AS hops")
        )
        depth += stride
        paths = checkpoint_with_stats(
            paths.frame.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops")),
            longest=F.count_if(F.col("hops") == depth),
        )
    return paths.frame


def _choose_stride(frontier: DataFrame, paths: SizedFrame, depth: int) -> int:
    """Return the largest stride whose precomputed join size does not exceed the current path count, at least 1."""
    if depth == 1:
        return 1
    incoming_counts = frontier.groupBy("source").agg(F.count("*").alias("arriving"))
    outgoing_counts = paths.frame.groupBy(
        "source", F.ceil(F.log2("hops")).alias("doublings")
    ).count()
    join_size = F.sum(F.col("arriving") * F.col("count").cast("double"))
    stride, total_rows = 1, 0
    for exponent, row_count in sorted(
        incoming_counts.join(outgoing_counts, "source")
        .groupBy("doublings")
        .agg(join_size)
        .collect()
    ):
        total_rows += row_count
        if total_rows <= paths.rows:
            stride = 2**exponent
    return min(stride, depth)
