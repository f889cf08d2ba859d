"""Personalised PageRank over an edge table, implemented with joins and aggregations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tarmac.operators.lookup import Lookup
from tarmac.workspace import materialise

# Outgoing edges are salted into buckets of about this size, so that no task joins all edges of a high-degree node.
EDGES_PER_SALT_BUCKET = 100_000

_NODE_KEY = ["signal", "node"]


def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return (signal, node, score) for the nodes reachable from the seeds.

    `edges` is a materialised table of distinct (signal, node, target) rows, and `seeds` is (signal, node, score)
    with one row per signal and node. Signals propagate independently within the same iterations.

    Each node accumulates the score it receives and distributes `damping` times that amount evenly over its
    outgoing edges. The result solves x = seeds + damping P x: PageRank with restarts at the seeds, in the
    seeds' own units rather than normalised to sum to one. Iteration stops once, for every signal, a step
    propagates at most `tolerance` times the total seed score. Each step is materialised, so losing an
    executor costs only one step.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    degrees = edges.groupBy(*_NODE_KEY).agg(count("*").alias("degree"))
    degrees = materialise(degrees.withColumn("lanes", ceil(col("degree") / lane_edges)))
    salt = pmod(xxhash64("target"), col("lanes")).alias("lane")
    salted_edges = materialise(
        Lookup.measured(degrees)
        .attach(edges, _NODE_KEY)
        .select(*_NODE_KEY, salt, "target")
    )

    deltas = [
        materialise(
            seeds.filter(col("score") > 0).select(
                *_NODE_KEY, col("score").cast("double")
            )
        )
    ]
    delta_totals = seed_totals = _sum_scores_by_signal(deltas[0])
    while any(
        total > tolerance * seed_totals[signal]
        for signal, total in delta_totals.items()
    ):
        contributions = (
            deltas[-1]
            .join(degrees, _NODE_KEY)
            .select(
                *_NODE_KEY,
                explode(sequence(lit(0).cast("long"), col("lanes") - 1)).alias("lane"),
                (damping * col("score") / col("degree")).alias("part"),
            )
        )
        by_target = salted_edges.join(contributions, [*_NODE_KEY, "lane"]).groupBy(
            "signal", col("target").alias("node")
        )
        deltas.append(materialise(by_target.agg(F.sum("part").alias("score"))))
        delta_totals = _sum_scores_by_signal(deltas[-1])
    return (
        reduce(DataFrame.union, deltas)
        .groupBy(*_NODE_KEY)
        .agg(F.sum("score").alias("score"))
    )


def _sum_scores_by_signal(scores: DataFrame) -> dict:
    return dict(scores.groupBy("signal").sum("score").collect())
