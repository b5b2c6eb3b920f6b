"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changefold.frames import aggregate, project, union
from changefold.sources.workspace import Workspace, keep

EDGES_PER_TASK = 500_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) rows for a graph given as edges (a, b) between BIGINT nodes.

    The root is the smallest node in its component and has no row of its own. No step increases the
    edge count or collects a node's neighbours, and the number of iterations is logarithmic. Each
    iteration first contracts edges within each partition, without a shuffle, and ends by writing
    its result to shared storage.
    """
    contract = partial(_contract_edges, limit=edges_per_task)
    with Workspace(input_edges.sparkSession) as workspace:
        directed = project(
            input_edges.filter("a != b"), node="greatest(a, b)", root="least(a, b)"
        )
        edges = workspace.keep(directed.distinct())
        while True:
            num_tasks = edges.count() // edges_per_task + 1
            edges = workspace.keep(
                edges.coalesce(num_tasks).mapInArrow(contract, edges.schema)
            )
            if _is_star_forest(edges):
                return keep(edges)
            edges = _small_star(_large_star(edges, workspace), workspace)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a root and a child."""
    endpoints = union(
        project(edges, "node", up="1", down="0"),
        project(edges, node="root", up="0", down="1"),
    )
    return (
        aggregate(endpoints, ["node"], roles="sum(up) + max(down)")
        .filter("roles > 1")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the minimum of each node's smaller neighbours.

    The result is materialized so Spark can split skewed join partitions for high-degree nodes.
    """
    return workspace.keep(aggregate(edges, ["node"], lowest="min(root)"))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, workspace).withColumnRenamed("node", "root")
    new_edges = project(
        edges.join(min_neighbours, "root", "left"),
        "node",
        root="coalesce(lowest, root)",
    )
    return workspace.keep(new_edges.distinct())


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges.join(_min_neighbours(edges, workspace), "node")
    new_edges = project(joined_df, node="if(root = lowest, node, root)", root="lowest")
    return workspace.keep(new_edges.distinct())


def _contract_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= limit:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Convert a set of edges to a star forest with the same connected components."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    roots = nodes[parent]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
