"""Connecting the matching members of each group, without listing its pairs or gathering it.

Only connectivity is wanted, so members that are already joined are never compared, and a group of n
copies costs n comparisons and n links. A large group is cut into cells that share a few hub members.
Whatever the hubs join is settled in that one pass. If the remaining members fit one cell, they are compared
with the whole group, tile by tile. If there are more, the group is first split into finer ones, between
which no pair can match. No pair that could change a component is left out.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tarmac.llm import arrays
from tarmac.llm.components import connected_components
from tarmac.llm.frames import join_on_skewed_key, get_shuffle_partitions
from tarmac.workspace import cached, materialise

# Given a table of members, a test of which of the rows `others` match the row `member`, all within the rows `cell`.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray, range], np.ndarray]]
# Given members, those that may match another, under a `group` that all their matches share.
Splitter = Callable[[DataFrame], DataFrame]

MAX_CELL_MEMBERS = 2_048
MAX_CELL_BYTES = 32 << 20

_NUM_HUBS = 8


def find_matching_components(
    members: DataFrame,
    matcher: Matcher,
    splitter: Splitter,
    cell_members: int = MAX_CELL_MEMBERS,
) -> DataFrame:
    """The `connected_components` of all matching pairs within the groups.

    `members` has `group`, `doc_id` and the binary columns that the matcher reads. The tables on the way are
    only cached; each follows from the members alone, so what a lost executor held is computed again.
    """
    with _cache_scope() as keep:
        return connected_components(
            _find_match_edges(members, matcher, splitter, cell_members, keep)
        )


def find_candidate_components(
    members: DataFrame, matcher: Matcher, cell_members: int = MAX_CELL_MEMBERS
) -> DataFrame:
    """(doc_id, group), such that any two members that match within a group of theirs now share one.

    This is for a first sieve. A group too large for one cell is taken as connected without comparing its
    members, so the work is linear in the members. Those that are connected with no other are left out.
    """
    with _cache_scope() as keep:
        placed = _assign_cells(members, cell_members, keep)[0]
        links = _link_cells(
            _replicate_hubs(
                placed.filter(col("cells") == 1), _get_payload_columns(members)
            ),
            matcher,
        )
        assumed = placed.filter(col("cells") > 1).select("doc_id", "least_id")
        joined = connected_components(links.select("doc_id", "label").union(assumed))
    return joined.union(joined.select("root", "root").distinct()).toDF(
        "doc_id", "group"
    )


@contextmanager
def _cache_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))


def _get_payload_columns(members: DataFrame) -> list[str]:
    return [name for name in members.columns if name not in ("group", "doc_id")]


def _assign_cells(
    members: DataFrame, cell_members: int, keep: Callable
) -> tuple[DataFrame, DataFrame]:
    """The members with their `cell` and their group's number of `cells`, and the groups that have several."""
    weight = F.sum(sum(map(length, _get_payload_columns(members)))).alias("bytes")
    sizes = (
        keep(members)
        .groupBy("group")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("least_id"), weight)
    )
    cells = ceil(greatest(col("size") / cell_members, col("bytes") / MAX_CELL_BYTES))
    large = keep(
        sizes.select("group", "size", "least_id", cells.alias("cells")).filter(
            col("cells") > 1
        )
    )
    placed = join_on_skewed_key(members, large, "group", "left").fillna(
        {"size": 0, "cells": 1}
    )
    return placed.withColumn("cell", _lane("cells", "cell")), large


def _find_match_edges(
    members: DataFrame,
    matcher: Matcher,
    splitter: Splitter | None,
    cell_members: int,
    keep: Callable,
) -> DataFrame:
    payload, (placed, large) = _get_payload_columns(members), _assign_cells(
        members, cell_members, keep
    )
    links = _link_cells(_replicate_hubs(placed, payload), matcher)
    if not large.count():
        return links.drop("group")
    labelled, unsettled = _find_unresolved_groups(
        placed.filter(col("cells") > 1), keep(links), keep
    )
    links = links.drop("group")
    is_crowded = (col("strips") > 1) & lit(splitter is not None)
    crowded, others = unsettled.agg(count_if(is_crowded), count_if(~is_crowded)).first()
    if others:
        tiles = _build_comparison_tiles(
            join_on_skewed_key(labelled, unsettled.filter(~is_crowded), "group"),
            payload,
        )
        links = links.union(_link_cells(tiles, matcher).drop("group"))
    if crowded:
        # Stored, so that the plans of the finer groups do not each repeat all that led here.
        coarse = join_on_skewed_key(
            members, materialise(unsettled.filter(is_crowded).select("group")), "group"
        )
        links = links.union(
            _find_match_edges(splitter(coarse), matcher, None, cell_members, keep)
        )
    return links


def _replicate_hubs(placed: DataFrame, payload: list[str]) -> DataFrame:
    """Each member in its own cell, and a hub in every cell of its group, where it takes the first turn."""
    is_hub = (col("cells") > 1) & (_lane(ceil(col("size") / _NUM_HUBS), "hub") == 0)
    return placed.select(
        "group",
        "doc_id",
        *payload,
        col("doc_id").alias("label"),
        when(is_hub, 0).otherwise(1).alias("turn"),
        explode(when(is_hub, _index_sequence("cells")).otherwise(array("cell"))).alias(
            "cell"
        ),
    )


def _lane(count: str | Column, purpose: str) -> Column:
    return pmod(xxhash64("doc_id", lit(purpose)), count)


def _index_sequence(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _find_unresolved_groups(
    placed: DataFrame, links: DataFrame, keep: Callable
) -> tuple[DataFrame, DataFrame]:
    """The members with the `label` of their class, and the groups that have several classes.

    Each such group has the label of its `main` class, and the number of cell-sized `strips` of the other members.
    """
    labels = links.groupBy("group", "doc_id").agg(F.min("label").alias("label"))
    labelled = keep(
        placed.join(labels, ["group", "doc_id"], "left").withColumn(
            "label", coalesce("label", "doc_id")
        )
    )
    classes = labelled.groupBy("group", "size", "cells", "label").count()
    largest = classes.groupBy("group", "size", "cells").agg(
        F.max(struct("count", "label")).alias("main")
    )
    strips = ceil(col("cells") * (col("size") - col("main.count")) / col("size"))
    split = largest.select(
        "group", col("main.label").alias("main"), strips.alias("strips")
    )
    return labelled, keep(split.filter(col("strips") > 0))


def _build_comparison_tiles(labelled: DataFrame, payload: list[str]) -> DataFrame:
    """Each strip of the members outside a group's largest class, together with each cell of the group."""

    def tiled(rows: DataFrame, turn: int, tiles: Column) -> DataFrame:
        placing = lit(turn).alias("turn"), explode(tiles).alias("cell")
        return rows.select("group", "doc_id", *payload, "label", *placing)

    outside = labelled.filter(col("label") != col("main")).withColumn(
        "strip", _lane("strips", "strip")
    )
    of_strip = transform(
        _index_sequence("cells"), lambda cell: col("strip") * col("cells") + cell
    )
    of_cell = transform(
        _index_sequence("strips"), lambda strip: strip * col("cells") + col("cell")
    )
    return tiled(outside, 1, of_strip).union(tiled(labelled, 2, of_cell))


def _link_cells(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Label each member with the first of its class in its cell. Members of turn 2 only answer the others."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bounds in _rebatch_by_cell(batches):
            test = matcher(members)
            labels = members["label"].to_numpy()
            turns = members["turn"].to_numpy()
            leaders = np.arange(len(labels))
            for start, stop in zip(
                bounds[:-1].tolist(), bounds[1:].tolist(), strict=True
            ):
                if stop - start > 1:
                    leaders[start:stop] = start + _cluster_cell_members(
                        labels[start:stop], turns[start:stop], start, test
                    )
            doc_ids = members["doc_id"].to_numpy()
            joined = labels[leaders]
            moved = joined != labels
            columns = {
                "group": members["group"].to_numpy(),
                "doc_id": doc_ids,
                "label": joined,
            }
            yield pa.record_batch(
                {name: column[moved] for name, column in columns.items()}
            )

    ordered = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "group", "cell"
    )
    ordered = ordered.sortWithinPartitions("group", "cell", "turn", "doc_id")
    return ordered.mapInArrow(link, "group long, doc_id long, label long")


def _cluster_cell_members(
    labels: np.ndarray, turns: np.ndarray, start: int, test: Callable
) -> np.ndarray:
    """For each member of a cell, the first member that it ends up joined with."""
    cell = range(start, start + len(labels))
    first_with = {}
    leader = np.array(
        [first_with.setdefault(label, at) for at, label in enumerate(labels.tolist())]
    )
    for member in range(min(np.count_nonzero(turns < 2), len(labels) - 1)):
        others = member + 1 + (leader[member + 1 :] != leader[member]).nonzero()[0]
        if not len(others):
            if not leader.any():
                break
        elif len(matched := leader[others[test(start + member, start + others, cell)]]):
            merging = np.zeros(len(leader), bool)
            merging[matched] = merging[leader[member]] = True
            leader[merging[leader]] = merging.argmax()
    return leader


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup sorted batches so that none ends within a cell, and give the bounds of the cells in each."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        groups = held["group"].to_numpy()
        cells = held["cell"].to_numpy()
        bounds = np.flatnonzero(
            np.concatenate(
                [[True], (groups[1:] != groups[:-1]) | (cells[1:] != cells[:-1])]
            )
        )
        if bounds[-1]:
            yield held.slice(0, bounds[-1]), bounds
            held = held.slice(bounds[-1])
    if held is not None:
        yield held, arrays.sizes_to_offsets([held.num_rows])
