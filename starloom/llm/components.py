"""Connected components of the graph of duplicate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.frames import checkpoint, checkpoint_with_count
from starloom.operators.components import connect

EDGE_SCHEMA = "high long, low long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each node to the smallest node in its component.

    Each task first contracts its ``edges_per_task`` edges into star graphs, which resolves most duplicate clusters
    locally. Distributed star contraction then merges the components that span multiple partitions.
    """
    edges, num_edges = checkpoint_with_count(edges.select("high", "low"))
    num_tasks = math.ceil(num_edges / edges_per_task)
    if num_tasks <= 1:
        return checkpoint(
            edges.coalesce(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
    return connect(
        edges.repartitionByRange(num_tasks, "low", "high").mapInArrow(
            _contract_partition, EDGE_SCHEMA
        )
    )


def contract_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract the edges between ``left`` and ``right`` into one star graph per connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots[is_leaf]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield contract_edges(edges["high"].to_numpy(), edges["low"].to_numpy())
