"""Exact filters that rule out pairs of sets without comparing them. None ever loses a similar pair.

With all sets ordered from their rarest element on, two that reach a Jaccard threshold t have their first
common element early: at least a share t of either is still to come, and 2t / (1 + t) of the smaller (Xiao and
others, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Those are a set's prefix and its
short prefix. Sets that differ in enough elements of their own have nothing shared in their short prefixes, so
however many have a template in common, no pair of them is formed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, xxhash64

from tarmac.llm import arrays, linking
from tarmac.llm.frames import broadcast_if_small, join_on_skewed_key
from tarmac.workspace import materialise

_BITMAP_BITS = 2_048


class Sets(NamedTuple):
    """Sorted sets of 64-bit hashes end to end, and the Jaccard threshold as `above` / `below`."""

    elements: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    above: int
    below: int

    @classmethod
    def of(cls, packed: pa.Array, threshold: Fraction) -> "Sets":
        data, offsets = arrays.to_utf8_buffer(packed)
        return cls(
            data.view(np.uint64),
            offsets // 8,
            np.diff(offsets) // 8,
            *threshold.as_integer_ratio(),
        )

    def suffice(
        self, shared: np.ndarray, member: int, others: np.ndarray
    ) -> np.ndarray:
        """Whether that many common elements would make each of the others similar to the member."""
        return self.below * shared >= self.above * (
            self.sizes[member] + self.sizes[others] - shared
        )

    def similar(self, member: int, others: np.ndarray) -> np.ndarray:
        """Compare the member in full with those of the others whose size allows a match."""
        own = self.elements[self.bounds[member] : self.bounds[member + 1]]
        matched = self.suffice(np.minimum(self.sizes[others], len(own)), member, others)
        others = others[matched]
        theirs = self.elements[
            arrays.concat_ranges(self.bounds[others], self.sizes[others])
        ]
        in_both = own.take(own.searchsorted(theirs), mode="clip") == theirs
        matched[matched] = self.suffice(
            arrays.sums(in_both, arrays.sizes_to_offsets(self.sizes[others])),
            member,
            others,
        )
        return matched


class PrefixIndex:
    """Posting lists over the prefixes of a range of sets, with rarity measured among those sets."""

    def __init__(self, sets: Sets, rows: range) -> None:
        self.sets, self.rows = sets, rows
        bounds = sets.bounds[rows.start : rows.stop + 1]
        _, element, counts = np.unique(
            sets.elements[bounds[0] : bounds[-1]],
            return_inverse=True,
            return_counts=True,
        )
        rarity = np.empty(len(counts), np.int64)
        rarity[np.argsort(counts)] = np.arange(len(counts))
        ranked = np.sort(
            (arrays.offsets_to_segment_ids(bounds) << 32 | rarity[element])[
                counts[element] > 1
            ]
        )
        owners = rows.start + (ranked >> 32)
        to_come = np.searchsorted(owners, owners, "right") - np.arange(len(owners))
        in_prefix, in_short = _prefix_membership(
            to_come, sets.sizes[owners], sets.above, sets.below
        )
        self.owners = owners[in_prefix]
        self.to_come = to_come[in_prefix]
        in_short = in_short[in_prefix]
        # A list has its short-prefix entries first. Those meet the whole list, and the others meet only those.
        first = 2 * (ranked[in_prefix] & 0xFFFFFFFF)
        self.listed = np.argsort(first + ~in_short)
        keys = (first + ~in_short)[self.listed]
        self.starts = np.searchsorted(keys, first)
        self.lengths = np.searchsorted(keys, first + in_short, "right") - self.starts

    def may_match(self, member: int, others: np.ndarray) -> np.ndarray:
        """Marks the others that share an element with the member after which enough of both is still to come."""
        own = slice(*np.searchsorted(self.owners, [member, member + 1]))
        met = self.listed[arrays.concat_ranges(self.starts[own], self.lengths[own])]
        most = np.minimum(
            np.repeat(self.to_come[own], self.lengths[own]), self.to_come[met]
        )
        marked = np.zeros(len(self.rows), bool)
        marked[
            self.owners[met][self.sets.suffice(most, member, self.owners[met])]
            - self.rows.start
        ] = True
        return marked[others - self.rows.start]


def split_groups(
    members: DataFrame, threshold: Fraction, cell_members: int
) -> DataFrame:
    """Split the groups of rows with a `group`, a `doc_id` and a packed `set`, so that no similar sets are parted.

    This is the prefix filter for groups too large for one task, with rarity measured over the whole group.
    Sets that meet in a list are also told apart by a bitmap. Rows that can match no other are left out.
    """
    above, below = threshold.as_integer_ratio()
    keyed = members.select(
        "group", "doc_id", xxhash64("doc_id", "set").alias("row"), "set"
    )
    elements = keyed.mapInArrow(
        lambda batches: _explode_elements(batches, threshold),
        "row long, size long, element long",
    )
    shared = materialise(elements.groupBy("element").count().filter(col("count") > 1))
    to_come = dense_rank().over(
        Window.partitionBy("row").orderBy(desc("count"), "element")
    )
    ranked = join_on_skewed_key(elements, shared, "element").withColumn(
        "to_come", to_come.cast("long")
    )
    in_prefix, in_short = _prefix_membership(col("to_come"), col("size"), above, below)
    postings = materialise(
        ranked.filter(in_prefix).select("row", "element", in_short.alias("in_short"))
    )
    live = join_on_skewed_key(
        postings, postings.filter("in_short").select("element").distinct(), "element"
    )
    bitmaps = keyed.mapInArrow(
        lambda batches: _build_bitmaps(batches, threshold),
        "row long, doc_id long, bitmap binary",
    )
    lists = live.join(bitmaps.distinct(), "row").select(
        col("element").alias("group"), "doc_id", "bitmap"
    )
    finer = linking.find_candidate_components(
        materialise(lists), _bitmap_matcher(above, below), cell_members
    )
    return members.drop("group").join(broadcast_if_small(finer), "doc_id")


def _prefix_membership(to_come, size, above: int, below: int) -> tuple:
    """Whether an element lies in its set's prefix and in its short prefix, for arrays and columns alike."""
    return (
        below * to_come >= above * size,
        (above + below) * to_come >= 2 * above * size,
    )


def _explode_elements(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """A row for each element of each set, the element made particular to the group."""
    for batch in batches:
        sets = Sets.of(batch["set"], threshold)
        rows = batch["row"].to_numpy()
        groups = batch["group"].to_numpy()
        for step in arrays.steps(len(sets.elements)):
            owners = arrays.offsets_to_segment_ids(
                sets.bounds.clip(step.start, step.stop)
            )
            elements = (sets.elements[step] ^ arrays.mix64(groups)[owners]).view(
                np.int64
            )
            yield pa.record_batch(
                {"row": rows[owners], "size": sets.sizes[owners], "element": elements}
            )


def _build_bitmaps(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Each set's size, followed by a bitmap in which every element flips one bit."""
    for batch in batches:
        sets = Sets.of(batch["set"], threshold)
        bitmaps = []
        for elements in np.split(sets.elements, sets.bounds[1:])[:-1]:
            flips = np.bincount(
                (elements % _BITMAP_BITS).view(np.int64), minlength=_BITMAP_BITS
            )
            bitmaps.append(
                np.int64(len(elements)).tobytes() + np.packbits(flips & 1).tobytes()
            )
        yield batch.select(["row", "doc_id"]).append_column(
            "bitmap", pa.array(bitmaps, pa.binary())
        )


def _bitmap_matcher(above: int, below: int) -> linking.Matcher:
    """Two sets differ in at least as many elements as their bitmaps do in bits."""

    def matcher(members: pa.RecordBatch) -> Callable:
        words = (
            arrays.to_utf8_buffer(members["bitmap"])[0]
            .view(np.uint64)
            .reshape(members.num_rows, -1)
        )
        sizes, bits = words[:, 0], words[:, 1:]

        def test(member: int, others: np.ndarray, _: range) -> np.ndarray:
            differing = np.bitwise_count(bits[others] ^ bits[member]).sum(axis=1)
            return (below + above) * differing <= (below - above) * (
                sizes[member] + sizes[others]
            )

        return test

    return matcher
