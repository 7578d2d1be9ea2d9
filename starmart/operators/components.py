"""Connected components by randomized contraction.

Each iteration merges every node into the node with the lowest seeded hash that is reachable over
edges in the same task, then rewrites the edges between the merged nodes. An iteration removes a
constant fraction of the nodes in expectation, so even a path graph takes O(log n) iterations
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The edges of a
high-degree node stay distributed across tasks.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.operators.joins import lookup
from starmart.scratch import SizedCheckpoint, measure, workspace

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task contracts its edges in chunks of about this size to bound memory usage.
EDGES_PER_PARTITION = 1_000_000


def connected_components(
    edges: DataFrame, links_per_piece: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each connected `node` and its `component`, given edges between 64-bit ids `a`, `b`.

    A component is identified by one of its nodes. Which node is unspecified.
    """
    edges = edges.selectExpr("cast(a AS bigint) AS a", "cast(b AS bigint) AS b").filter(
        "a != b"
    )
    mappings: list[SizedCheckpoint] = []
    with workspace(edges.sparkSession) as materialize:
        edges = materialize(edges)
        while not (mappings and edges.isEmpty()):
            mappings.append(
                measure(_find_merge_targets(edges, len(mappings), links_per_piece))
            )
            edges = materialize(_contract_edges(edges, mappings[-1]))
    components = mappings.pop().frame
    for mapping in reversed(mappings):
        final_components = components.withColumnRenamed("component", "_final")
        resolved = lookup(
            mapping.frame, final_components, {"component": "node"}, spread_by="node"
        )
        components = resolved.selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return components


def merge_local_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components in memory along `edges` and return each node's lowest reachable node.

    Nodes are numbered from 0, `roots` holds each node's current root, and `edges` has shape
    (2, n_edges).
    """
    # Union-find: attach each edge's higher root to its lower root and compress paths, until both
    # endpoints of every edge share a root.
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_merge_targets(edges: DataFrame, seed: int, links_per_piece: int) -> DataFrame:
    """Map each node to the lowest-hash node across the local components that contain it."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # Renumber nodes in ascending hash order so each component's root is its lowest-hash node.
        nodes, first_idx, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_idx])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        roots = merge_local_components(np.arange(len(nodes)), endpoints)
        return pa.record_batch({"node": nodes, "component": nodes[roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, links_per_piece):
                chunk.append(batch.slice(start, links_per_piece))
                size += chunk[-1].num_rows
                if size >= links_per_piece:
                    yield contract_chunk(chunk)
                    chunk, size = [], 0
        if chunk:
            yield contract_chunk(chunk)

    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
    )
    local_components = hashed_edges.mapInArrow(
        contract_partition, "node bigint, component bigint"
    )
    merge_target = expr(f"min_by(component, xxhash64({seed}, component)) AS component")
    return local_components.groupBy("node").agg(merge_target)


def _contract_edges(edges: DataFrame, merge_targets: SizedCheckpoint) -> DataFrame:
    """Replace endpoints with their merge targets, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = lookup(
            edges, merge_targets, {endpoint: "node"}, spread_by=other_endpoint
        )
        edges = edges.withColumnRenamed("component", f"new_{endpoint}")
    remaining = edges.filter("new_a != new_b")
    return remaining.selectExpr(
        "least(new_a, new_b) a", "greatest(new_a, new_b) b"
    ).distinct()
