"""Graph analysis of carrier route networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from tarmac.operators.cleaning import drop_incomplete
from tarmac.operators.graph import shortest_paths
from tarmac.plans.figures import is_cancelled
from tarmac.workspace import materialise


def compute_hub_reachability(flights: DataFrame) -> DataFrame:
    """Find each `airport` reachable from a carrier's `hub` on its own routes, with shortest-path `legs` and `via`.

    A route needs at least one non-cancelled flight. The hub is the origin with the most such flights, with ties
    broken by ascending code point order. Flights are aggregated to routes before the graph search.
    """
    route_keys = ["unique_carrier", "origin", "dest"]
    routes = materialise(
        drop_incomplete(flights, route_keys)
        .filter(~is_cancelled())
        .groupBy(*route_keys)
        .count()
    )
    departures = routes.groupBy("unique_carrier", "origin").agg(
        F.sum("count").alias("flights")
    )
    busiest_origin = min_by("origin", struct(-col("flights"), "origin"))
    hubs = departures.groupBy("unique_carrier").agg(busiest_origin.alias("hub"))
    edges = routes.select(
        "unique_carrier", col("origin").alias("node"), col("dest").alias("target")
    )
    paths = shortest_paths(
        edges, hubs.withColumnRenamed("hub", "node"), ["unique_carrier"]
    )
    return paths.join(hubs, "unique_carrier").select(
        "unique_carrier",
        "hub",
        col("node").alias("airport"),
        col("hops").alias("legs"),
        "via",
    )
