"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

Each document is indexed under every (coordinate, value) pair of its signature, and two documents collide once
for every posting list they share. Pairs with enough collisions are found by prefix filtering and skip merging
(Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008):

1. Posting lists are ranked by their corpus-wide length. Two documents that collide on `min_collisions` of k
   coordinates must share one of their k - min_collisions + 1 shortest lists, called their prefix.
2. Only prefix lists are merged. Long lists, caused by shared boilerplate, are skipped, and their
   collisions are counted by comparing the two signatures directly.
3. Documents connected by collisions form a candidate cluster, in which matches are verified on the full shingle
   sets. Texts from one template all collide without being near-duplicates; `set_filters` avoids comparing
   them pairwise.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    min_by,
    struct,
    to_json,
)

from tarmac.llm import arrays, blocks, linking, set_filters
from tarmac.llm.frames import broadcast_if_small, select_id_and_text, exclude_ids
from tarmac.workspace import materialise

# Use a cell's prefix index once this many members have been scanned and at least as many candidates remain.
_SCANS_BEFORE_INDEX = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingles reaches `threshold`.

    `miss_chance` bounds the probability that a pair exactly at the threshold has too few collisions to be
    verified; it falls steeply above the threshold. Pairs below the threshold are never matched.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    @property
    def min_collisions(self) -> int:
        k, p, cdf = self.coordinates, self.threshold, 0.0
        for collisions in range(k):
            cdf += (
                math.comb(k, collisions) * p**collisions * (1 - p) ** (k - collisions)
            )
            if cdf > self.miss_chance:
                return max(1, collisions)
        return k


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_members: int = linking.MAX_CELL_MEMBERS,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row; `component_id` is the smallest id in its component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes a
    single shingle. Null texts and texts without words match nothing. Rows that share an id are treated as
    one document, which matches whatever any of its texts matches. A row with a null id matches nothing,
    has no component and is kept. The input is read twice and must be deterministic.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    similarity = similarity or SimilaritySettings()
    texts = select_id_and_text(docs, id_col, text_col)
    table = blocks.store_blocks(
        texts,
        ["sizes", "postings"],
        lambda batch: _compute_sketches(batch, similarity),
        block_bytes,
    )
    clusters = _candidate_clusters(table, similarity, cell_members)
    candidates = texts.join(broadcast_if_small(clusters), "doc_id")
    members = candidates.mapInArrow(
        _make_shingle_set_adder(similarity),
        "group long, doc_id long, marks binary, set binary",
    )
    splitter = partial(
        set_filters.split_groups,
        threshold=similarity.exact_threshold,
        cell_members=cell_members,
    )
    components = linking.find_matching_components(
        members, _set_matcher(similarity), splitter, cell_members
    )
    shingle_counts = table.each(
        ["doc_ids", "sizes"],
        lambda block: pa.table({"doc_id": block.doc_ids, "n_shingles": block["sizes"]}),
        "doc_id long, n_shingles long",
    )
    return shingle_counts.join(
        broadcast_if_small(components.toDF("doc_id", "root")), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group. Other rows are unchanged.

    Rows that share an id are deduplicated to one, chosen by row content. Rows with a null id are all kept.
    """
    components = find_near_duplicates(docs, similarity, id_col, text_col).filter(
        col("doc_id").isNotNull()
    )
    id_stats = components.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialise(id_stats.filter(~col("kept") | (col("rows") > 1)))
    unaffected = exclude_ids(docs, affected_ids.select("doc_id"), id_col)
    duplicate_ids = affected_ids.filter("kept").select(col("doc_id").alias(id_col))
    if duplicate_ids.isEmpty():
        return unaffected
    row_struct = struct(*(docs[f"`{name}`"] for name in docs.columns))
    duplicates = docs.join(broadcast_if_small(duplicate_ids), id_col, "left_semi")
    duplicates = duplicates.select(col(id_col).alias("id"), row_struct.alias("row"))
    return unaffected.union(
        duplicates.groupBy("id")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _candidate_clusters(
    table: blocks.BlockTable, similarity: SimilaritySettings, cell_members: int
) -> DataFrame:
    """Return (doc_id, group) for documents that may have enough collisions, grouped by connected component."""
    n_buckets = table.n_buckets
    k = similarity.coordinates
    min_collisions = similarity.min_collisions

    def request_list_lengths(block: blocks.Block) -> pa.Table:
        return blocks.build_count_requests(
            block.number, *np.unique(block["postings"], return_counts=True), n_buckets
        )

    def select_prefix_postings(block: blocks.Block, responses: pa.Table) -> pa.Table:
        postings = block["postings"].reshape(-1, k + 1)
        doc_ids = block.doc_ids.filter(block["sizes"] > 0).drop_null()
        lengths = blocks.concat_responses(responses, "totals")[
            np.unique(postings, return_inverse=True)[1]
        ].reshape(-1, k + 1)
        # Break ties by coordinate so that all documents rank the lists in the same order.
        prefix = np.argsort(lengths[:, :k], axis=1, kind="stable")[
            :, : k - min_collisions + 1
        ]
        selected = np.zeros(postings.shape, bool)
        np.put_along_axis(selected, prefix, True, axis=1)
        # Identical signatures share a dedicated list, so any other list containing only them adds no new pairs.
        selected &= lengths > lengths[:, k:]
        selected[:, k] = lengths[:, k] > 1
        doc_indices = np.nonzero(selected)[0]
        groups = postings[selected].view(np.int64)
        return pa.table(
            {
                "group": groups,
                "doc_id": doc_ids.take(doc_indices),
                "marks": _signature_bytes(postings[:, :k]).take(doc_indices),
            }
        )

    def matcher(members: pa.RecordBatch) -> Callable:
        signatures = arrays.to_utf8_buffer(members["marks"])[0].reshape(-1, k)
        return (
            lambda member, candidates, _: (
                signatures[candidates] == signatures[member]
            ).sum(axis=1)
            >= min_collisions
        )

    list_lengths = table.total_counts(
        table.each(["postings"], request_list_lengths, blocks.COUNT_REQUESTS)
    )
    posting_lists = table.answered(
        ["doc_ids", "sizes", "postings"],
        list_lengths,
        select_prefix_postings,
        "group long, doc_id long, marks binary",
    )
    return linking.find_candidate_components(posting_lists, matcher, cell_members)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles."""
    offsets, hashes = arrays.hash_words(texts)
    # Overwrite each word hash with the hash of the shingle starting at that word, truncated at the end of its text.
    for chunk in arrays.steps(len(hashes)):
        words_left = offsets[1:][
            arrays.offsets_to_segment_ids(offsets.clip(chunk.start, chunk.stop))
        ] - np.arange(chunk.start, chunk.stop)
        words = np.pad(
            hashes[chunk.start : chunk.stop + shingle_words], (0, shingle_words)
        )
        rolling_hash = np.zeros(len(words_left), np.uint64)
        for shift in range(shingle_words):
            rolling_hash *= arrays.BASE
            rolling_hash += words[shift : shift + len(words_left)] * (
                shift < words_left
            )
        hashes[chunk] = arrays.mix64(rolling_hash)
    ends = np.minimum(
        np.maximum(offsets[1:] - shingle_words + 1, offsets[:-1] + 1), offsets[1:]
    )
    return [
        arrays.distinct(hashes[start:end])
        for start, end in zip(offsets[:-1].tolist(), ends.tolist(), strict=True)
    ]


def _minhash_postings(sets: list[np.ndarray], n_coordinates: int) -> np.ndarray:
    """Hash each (coordinate, minimum) pair of each MinHash signature, one row per set. Sets must be non-empty."""
    shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
    starts = arrays.sizes_to_offsets(list(map(len, sets)))[:-1]
    multipliers = arrays.mix64(np.arange(1, n_coordinates + 1)) | 1
    signatures = np.empty((n_coordinates, len(sets)), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(multipliers):
        signatures[coordinate] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return arrays.mix64(np.ascontiguousarray(signatures.T) + multipliers)


def _signature_bytes(postings: np.ndarray) -> pa.Array:
    """Truncate signatures to one byte per coordinate. Equal values have equal bytes, so no collision is missed."""
    return pa.array([row.tobytes() for row in postings.astype(np.uint8)], pa.binary())


def _compute_sketches(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> dict[str, np.ndarray]:
    """Compute each row's shingle count and, if it has an id and shingles, its coordinate and full-signature postings."""
    has_id, sizes, postings = batch["doc_id"].is_valid().to_pylist(), [], []
    for texts in arrays.slices(batch["text"], arrays.SLICE_BYTES // 4):
        sets = _shingle_sets(texts, similarity.shingle_words)
        valid_sets = [
            shingles
            for i, shingles in enumerate(sets, len(sizes))
            if has_id[i] and len(shingles)
        ]
        coordinate_postings = _minhash_postings(valid_sets, similarity.coordinates)
        postings.append(
            np.column_stack(
                [coordinate_postings, coordinate_postings.sum(axis=1)]
            ).ravel()
        )
        sizes += map(len, sets)
    return {"sizes": np.array(sizes, np.int64), "postings": np.concatenate(postings)}


def _make_shingle_set_adder(similarity: SimilaritySettings) -> Callable:
    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in arrays.slices(batch["text"]):
                sets = _shingle_sets(texts, similarity.shingle_words)
                rows = (
                    batch.slice(offset, len(texts))
                    .select(["group", "doc_id"])
                    .filter([len(s) > 0 for s in sets])
                )
                sets, offset = [
                    shingles for shingles in sets if len(shingles)
                ], offset + len(texts)
                rows = rows.append_column(
                    "marks",
                    _signature_bytes(_minhash_postings(sets, similarity.coordinates)),
                )
                yield rows.append_column(
                    "set",
                    pa.array([shingles.tobytes() for shingles in sets], pa.binary()),
                )

    return add_shingle_sets


def _set_matcher(similarity: SimilaritySettings) -> linking.Matcher:
    k = similarity.coordinates
    min_collisions = similarity.min_collisions
    threshold = similarity.exact_threshold

    def matcher(members: pa.RecordBatch) -> Callable:
        signatures = arrays.to_utf8_buffer(members["marks"])[0].reshape(-1, k)
        sets = set_filters.Sets.of(members["set"], threshold)
        get_prefix_index = lru_cache(1)(
            lambda cell: set_filters.PrefixIndex(sets, cell)
        )

        def match_candidates(
            member: int, candidates: np.ndarray, cell: range
        ) -> np.ndarray:
            matched = np.ones(len(candidates), bool)
            if min(member - cell.start, len(candidates)) >= _SCANS_BEFORE_INDEX:
                matched = get_prefix_index(cell).may_match(member, candidates)
            matched[matched] = (
                signatures[candidates[matched]] == signatures[member]
            ).sum(axis=1) >= min_collisions
            if matched.any():
                matched[matched] = sets.similar(member, candidates[matched])
            return matched

        return match_candidates

    return matcher
