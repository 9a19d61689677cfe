"""Connected components for graphs that consist mostly of small, dense clusters."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from grandstand.operators.graphs import connected_components
from grandstand.scratch import materialize

EDGES_PER_TASK = 250_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `source`/`target` edges with the minimum node ID of its `component`.

    Each task first contracts a bounded partition of edges into star graphs using union-find. This
    preserves connectivity and eliminates most iterations of the distributed algorithm.
    """
    edges = materialize(edges.select("source", "target"))
    partitioned_edges = edges.repartition(
        edges.count() // EDGES_PER_TASK + 1, "source", "target"
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_to_stars, "source long, target long")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[parent_node]
        return node

    for batch in batches:
        for edge in zip(batch["source"].to_pylist(), batch["target"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
    nodes = list(parent)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())]
    yield pa.record_batch(columns, names=["source", "target"])
