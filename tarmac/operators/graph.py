"""Breadth-first search over a table of edges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac.operators.lookup import Lookup
from tarmac.workspace import materialise


def shortest_paths(
    edges_df: DataFrame, sources_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each reachable `node` with its minimum number of `hops` and its predecessor, `via`.

    `edges_df` is a materialised table of directed (node, target) edges and `sources_df` has a `node` column. Both
    also have `group_cols`, and each group is a separate graph. Source nodes have 0 hops and a null `via`. Ties are
    broken by the smallest `via`. Edges containing a null are ignored.

    Each iteration expands only the previous frontier and keeps the unvisited nodes. Cycles therefore add no work,
    paths are never enumerated, and the search terminates once the most distant node is reached.
    """
    join_keys = [*group_cols, "node"]
    null_via = lit(None).cast(edges_df.schema["node"].dataType).alias("via")
    frontiers = [
        materialise(
            sources_df.select(*join_keys, lit(0).alias("hops"), null_via).distinct()
        )
    ]
    edges_df = edges_df.filter(col("target").isNotNull())
    while not frontiers[-1].isEmpty():
        out_edges_df = Lookup.measured(frontiers[-1].select(*join_keys)).attach(
            edges_df, join_keys
        )
        next_df = out_edges_df.groupBy(*group_cols, "target").agg(
            F.min("node").alias("via")
        )
        next_df = next_df.select(
            *group_cols,
            col("target").alias("node"),
            lit(len(frontiers)).alias("hops"),
            "via"
        )
        frontiers.append(
            materialise(
                next_df.join(reduce(DataFrame.union, frontiers), join_keys, "left_anti")
            )
        )
    return reduce(DataFrame.union, frontiers)
