"""Local and distributed connected components using union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.operators.components import connected_components
from affinery.sources.checkpoints import materialize_with_metrics, materialize_columns

LINK_SCHEMA = "node long, parent long"

# Number of links that justifies a separate task, and number a task buffers before contracting.
MIN_SHARE_LINKS = 100_000
CONTRACTION_ROWS = 1_000_000


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each 0-based node by links `(left[i], right[i])`."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def contract_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one LINK_SCHEMA row per non-root node, linking it to its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[find_roots(len(nodes), indices[: len(left)], indices[len(left) :])]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def union_find(links: DataFrame) -> DataFrame:
    """Return `(node, component)` for every non-root node in `links` (LINK_SCHEMA).

    A component's root is its smallest node, which is also its id. In each iteration, every task runs
    union-find on its partition, and the roots that different tasks found for a node are then merged.
    This repeats until convergence.
    """
    links, metrics = materialize_with_metrics(
        links, materialize_columns, n_links=F.count("*")
    )
    # Any subset of the links can be contracted, so no shuffle is needed. Larger partitions merge
    # more nodes per iteration, so small files are coalesced.
    n_partitions = metrics["n_links"] // MIN_SHARE_LINKS + 1
    return connected_components(
        links,
        contract=lambda df: df.coalesce(n_partitions).mapInArrow(
            _contract_partition, LINK_SCHEMA
        ),
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.concat_batches(buffer)
        return contract_links(links["node"].to_numpy(), links["parent"].to_numpy())

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CONTRACTION_ROWS:
            yield contract_batches(buffer)
            buffer = []
    if buffer:
        yield contract_batches(buffer)
