"""Shards chosen by descending a weighted tree of regions, racks and shards. Built-in functions only."""

import json
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

# Region -> rack -> shard number -> weight.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

# Bounds the table of lane offsets, which is broadcast.
MAX_LANES = 1 << 20
_DRAW_BITS = 52
_LEVEL_TYPE = "array<array<struct<path: string, weight: double, number: int>>>"


def regular_topology(
    shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> Topology:
    """Shards of equal weight, numbered from 0, that fill one rack and one region after another.

    One more shard takes rows only into itself if it opens a new region, as the 17th does by default. Any other
    makes its region and rack heavier, and some of the rows that those gain go to their older shards.
    """
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        regions.setdefault(f"region-{rack // racks_per_region}", {}).setdefault(
            f"rack-{rack}", {}
        )[shard] = 1.0
    return regions


def shard_of(key: Column, topology: Topology) -> Column:
    """The key's shard. It depends on the key and the tree alone; null is a key like any other.

    At each level every child draws an exponential waiting time from a hash of the key and the child's
    path, at a rate equal to the weight below it, and the earliest wins. So shares follow the weights,
    and a row moves only into a subtree that gained weight or out of one that lost some. In particular,
    a shard that opens a new region takes rows only into itself.
    """
    if not _node_weight(topology) > 0:
        raise ValueError("the topology needs a shard of positive weight")
    node = lit(0)
    for level in _flatten_topology(topology):
        children = from_json(lit(json.dumps(level)), _LEVEL_TYPE)[node]
        draws = transform(
            children,
            lambda child: struct(
                _rendezvous_score(key, child), child["number"].alias("node")
            ),
        )
        node = array_min(draws)["node"]
    return node


def assign_shards(
    rows: DataFrame, key_col: str, topology: Topology, lanes_per_shard: int = 4096
) -> DataFrame:
    """The rows with their `shard` and their `slot`, which numbers each shard's rows from 0 without gaps.

    A shard's rows are dealt over lanes by a hash of the whole row, so that no task numbers a whole
    shard or all rows of one key. Slots follow that hash: they shuffle the shard, the same way on every
    run. Repeated rows get consecutive slots, and columns named `shard` or `slot` are replaced. The
    input is read twice and must give the same rows both times. Null keys share a shard, and no rows give
    no rows.
    """
    n_shards = sum(
        len(rack) for region in topology.values() for rack in region.values()
    )
    if n_shards * lanes_per_shard > MAX_LANES:
        raise ValueError(
            f"{n_shards} shards of {lanes_per_shard} lanes exceed {MAX_LANES} lanes"
        )
    kept = [name for name in rows.columns if name.lower() not in ("shard", "slot")]
    placed = rows.select(
        struct(*(rows[f"`{name}`"] for name in kept)).alias("row"),
        shard_of(rows[key_col], topology).alias("shard"),
    )
    placed = placed.withColumn("draw", xxhash64(to_json("row")))
    placed = placed.withColumn("lane", pmod("draw", lit(lanes_per_shard)))
    sizes = placed.groupBy("shard", "lane").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    offsets = sizes.select("shard", "lane", before.alias("offset"))
    place = row_number().over(Window.partitionBy("shard", "lane").orderBy("draw")) - 1
    numbered = placed.withColumn("place", place).join(
        broadcast(offsets), ["shard", "lane"]
    )
    return numbered.select(
        "row.*", "shard", (col("offset") + col("place")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new folder: a subfolder per shard, files in slot order."""
    runs = sharded.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    runs.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(
        path
    )


def _node_weight(node: Mapping | float) -> float:
    if isinstance(node, Mapping):
        return sum(map(_node_weight, node.values()))
    if not 0 <= node < math.inf:
        raise ValueError(f"a weight must be finite and not negative, not {node}")
    return node


def _flatten_topology(topology: Topology) -> Iterator[list[list[dict]]]:
    """For each level, the weighted children of each node above it, numbered as the next level's nodes or as shards.

    The tree is thus data to the plan, whose code is the same for any number of shards.
    """
    nodes = [((), topology)]
    while nodes:
        level, below = [], []
        for path, node in nodes:
            level.append([])
            for name, child in sorted(node.items()):
                if (weight := _node_weight(child)) > 0:
                    own = (*path, str(name))
                    is_shard = not isinstance(child, Mapping)
                    number = name if is_shard else len(below)
                    level[-1].append(
                        {
                            "path": "/".join(own),
                            "weight": float(weight),
                            "number": number,
                        }
                    )
                    below += [] if is_shard else [(own, child)]
        yield level
        nodes = below


def _rendezvous_score(key: Column, child: Column) -> Column:
    bits = shiftrightunsigned(xxhash64(key, child["path"]), 64 - _DRAW_BITS)
    return -log((bits + 0.5) / float(1 << _DRAW_BITS)) / child["weight"]
