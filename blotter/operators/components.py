"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration partitions the edges by node, and each task contracts its local components into the
node with the smallest hash. Nodes shared by several tasks link the local roots, forming the next
iteration's edges. Each iteration removes a constant fraction of the nodes regardless of topology,
so even long chains converge quickly. Nodes of very high degree are split across tasks.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.storage import materialize, materialize_with_metrics

_EDGES_PER_TASK = 500_000
_BATCHES_AT_ONCE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``a``, ``b`` with the smallest node in its ``component``.

    Self-loops are ignored.
    """
    edges, edge_count = _drop_self_loops(edges)
    mappings = []
    while edge_count:
        local_roots = materialize(_contract_partitions(edges, edge_count))
        mapping = local_roots.groupBy("node").agg(
            F.min_by("root", "root_hash").alias("target")
        )
        mappings.append(mapping)
        root_edges = (
            local_roots.join(mapping, "node").select("root", "target").toDF("a", "b")
        )
        edges, edge_count = _drop_self_loops(root_edges)

    labels = (mappings.pop() if mappings else edges).toDF("node", "root")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        ).select("node", F.coalesce("root", "target").alias("root"))
    labels = materialize(labels)
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(materialize(component_ids), "root").select("node", "component")


def _drop_self_loops(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    materialized, metrics = materialize_with_metrics(non_loop_edges, edges=F.count("*"))
    return materialized, metrics["edges"]


def _contract_partitions(edges: DataFrame, edge_count: int) -> DataFrame:
    """Contract the edges within each partition, mapping every ``node`` to its local ``root``."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            endpoints = np.hstack(
                [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in chunk]
            )
            endpoints = endpoints.ravel().astype(np.int64)
            # Both steps are bijective, so the hashes order the nodes without collisions.
            hashed = endpoints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
            hashes, node_indexes = np.unique(hashed.view(np.int64), return_inverse=True)
            nodes = np.empty_like(hashes)
            nodes[node_indexes] = endpoints
            a, b = node_indexes.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "root_hash": hashes[root]}
            )

    num_tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_count // _EDGES_PER_TASK,
    )
    symmetric_edges = (
        edges.union(edges.select("b", "a")).hint("rebalance", "a").coalesce(num_tasks)
    )
    return symmetric_edges.mapInArrow(contract, "node long, root long, root_hash long")
