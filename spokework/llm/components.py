"""Connected components of large graphs with integer node IDs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from spokework.llm.arrays import mix64, record_batch
from spokework.llm.frames import map_batches, settle

# Number of edges a task buffers in memory before merging them into local components.
LINKS_PER_TASK = 500_000

LINKS = pa.schema({"node": pa.int64(), "other": pa.int64()})
_STARS = pa.schema([*LINKS, ("draw", pa.int64())])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in `edges` (`node`, `other`) with the representative of its `component`.

    Each task finds the components of its own edges and roots them at the node with the lowest
    random priority. Every node then merges into the lowest root that any task found for it, and
    edges that are not self-loops carry over to the next iteration. Each iteration removes at least
    a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    edges, merges = settle(edges, "links"), []
    for iteration in count():
        num_edges = edges.count()
        if merges and not num_edges:
            break
        coalesced = edges.coalesce(num_edges // LINKS_PER_TASK + 1)
        star_edges = settle(
            map_batches(coalesced, _STARS, _merge_local_components, iteration), "stars"
        )
        min_roots = star_edges.groupBy("node").agg(
            min_by("other", "draw").alias("component")
        )
        merges.append(settle(min_roots, "merges"))
        # Each pass relabels one endpoint of every edge, then swaps the endpoints.
        for _ in range(2):
            swapped = star_edges.join(merges[-1], "node").select("other", "component")
            star_edges = swapped.toDF("node", "other").distinct()
        edges = settle(star_edges.filter("node != other"), "links")

    labels = merges.pop()
    for earlier_merge in reversed(merges):
        joined = earlier_merge.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def stars(node: np.ndarray, other: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Reduce a task's edges to one star graph per component, using union-find.

    Returns each `node`, its root (`other`) and the root's random priority (`draw`), which is the
    lowest in the component.
    """
    nodes, endpoints = np.unique(np.concatenate([node, other]), return_inverse=True)
    priorities = mix64(nodes.view(np.uint64) ^ mix64(seed)).view(np.int64)
    order = np.argsort(priorities)
    nodes = nodes[order]
    priorities = priorities[order]
    endpoints = np.argsort(order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"node": nodes, "other": nodes[root], "draw": priorities[root]}


def _merge_local_components(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    def build_star_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        node, other = pa.Table.from_batches(buffer).columns
        return record_batch(_STARS, **stars(node.to_numpy(), other.to_numpy(), seed))

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_PER_TASK:
            yield build_star_batch(buffer)
            buffer = []
    if buffer:
        yield build_star_batch(buffer)
