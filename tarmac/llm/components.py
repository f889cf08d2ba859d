"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from tarmac.llm.frames import get_shuffle_partitions
from tarmac.workspace import materialise

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A component's root is its smallest node.

    Each task first reduces its edges to a spanning forest, leaving about one edge per node; put the lower-degree
    endpoint in the first column. The number of iterations is then logarithmic in the longest path. Neighbours
    are reduced by partial aggregation and never collected. Each step is materialised, so losing an executor
    costs only one step and adaptive query execution can split a join that is skewed by a hot node.
    """
    # The second pass merges the trees that different tasks built around the same node.
    edges = materialise(_orient_edges(_sparsify_edges(_sparsify_edges(edge_list))))
    steps = cycle([_large_star, _small_star])
    while not _is_star_forest(edges):
        edges = materialise(next(steps)(edges))
    return edges


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    partitioned = edges.toDF("a", "b").repartition(
        get_shuffle_partitions(edges.sparkSession), "a"
    )
    return partitioned.mapInArrow(_iter_spanning_forests, "a long, b long")


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + batch.num_rows) >= _EDGE_BATCH_SIZE:
            yield _build_spanning_forest(pa.concat_batches(buffer))
            buffer, n_rows = [], 0
    if buffer:
        yield _build_spanning_forest(pa.concat_batches(buffer))


def _build_spanning_forest(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node of its component within this batch."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    return pa.record_batch({"a": nodes, "b": nodes[root]})


def _orient_edges(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return _orient_edges(joined.select("node", coalesce("least", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    return _orient_edges(
        edges.join(min_neighbours, "node").select("root", "least").union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node is a leaf (a single edge, to a smaller node) or a root (only edges from larger nodes)."""
    endpoints = edges.select("node", lit(1).alias("down")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("all")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).count() == 0
