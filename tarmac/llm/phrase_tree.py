"""Count frequent phrases in a corpus using a partitioned word-level suffix tree.

The tree is partitioned vertically, following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011):

1. Count the suffixes under each one-word prefix. Prefixes that exceed the per-task budget are extended by
   one word and recounted until all fit. The rest are packed into groups up to that budget.
2. Truncate each suffix to the maximum phrase length and shuffle it to its prefix's group. Identical
   suffixes within a block are pre-aggregated and sent once with a count.
3. Build each group's subtrees independently. A phrase's count is the sum of the leaf counts under its node.

Hashes are used only for partitioning. Phrases are compared by their words, so all counts are exact.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tarmac.llm import arrays
from tarmac.llm.frames import get_shuffle_partitions, sanitize_text

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

# Building a subtree uses about 300 bytes per suffix.
SUFFIX_BUDGET = 1 << 19
BLOCK_BYTES = 2 << 20

# Prefixes are counted and assigned by hash bucket ("cell"), which caps a plan at 32 MB per prefix length.
_MIN_CELLS, _MAX_CELLS = 1 << 14, 1 << 22
_GROUPS_PER_TASK = 8
_ESCAPED_DELIMITERS = re.escape(SEGMENT_DELIMITERS + WORD_DELIMITERS)
_SPACE, _STOP = 1, 2
_BYTE_KINDS = np.uint8(
    [
        _SPACE * (byte in WORD_DELIMITERS) + _STOP * (byte in SEGMENT_DELIMITERS)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan that maps each prefix to the group that builds its subtree.

    `levels[k]` covers prefixes of k + 1 words and stores each cell's first group ID and group count.
    The count is 0 if the cell's prefixes are extended to the next level. It exceeds 1 only for oversized
    cells at the last level, whose suffixes cannot be extended and are split using additional hash bits.
    """

    cells: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()
    group_bounds: tuple[int, ...] = (0,)

    @property
    def n_groups(self) -> int:
        return self.group_bounds[-1]

    def with_level(
        self, suffix_counts: np.ndarray, budget: int, is_last: bool
    ) -> "PrefixPlan":
        """Return a plan with an added level that packs cells into consecutive groups within the suffix budget."""
        fits = suffix_counts <= budget
        first_group = np.zeros(self.cells, np.int32)
        group_counts = fits.astype(np.int32)
        offsets = arrays.sizes_to_offsets(suffix_counts * fits)
        group_id = self.n_groups
        start = 0
        while start < self.cells:
            stop = int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1
            first_group[start:stop], group_id, start = group_id, group_id + 1, stop
        if is_last:
            group_counts[~fits] = -(-suffix_counts[~fits] // budget)
            first_group[~fits] = (
                group_id + arrays.sizes_to_offsets(group_counts[~fits])[:-1]
            )
            group_id += int(group_counts[~fits].sum())
        return replace(
            self,
            levels=(*self.levels, (first_group, group_counts)),
            group_bounds=(*self.group_bounds, group_id),
        )

    def place(self, suffixes: "_Suffixes") -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group ID and the next-level cell of each unassigned suffix."""
        word_hashes = np.append(np.uint64(0), arrays.text_hashes(suffixes.words))
        group_ids = np.full(len(suffixes.lang_ids), -1)
        unassigned = np.arange(len(suffixes.lang_ids))
        prefix_hashes = arrays.text_hashes(suffixes.langs)[suffixes.lang_ids]
        for depth, ids in enumerate(suffixes.word_ids):
            prefix_hashes = arrays.mix64(
                prefix_hashes * arrays.BASE + word_hashes[ids[unassigned]]
            )
            cell_ids = (prefix_hashes & self.cells - 1).view(np.int64)
            if depth == len(self.levels):
                return group_ids, cell_ids
            first_group, group_counts = (
                column[cell_ids] for column in self.levels[depth]
            )
            group_ids[unassigned] = first_group + (
                (prefix_hashes >> 33).view(np.int64) * group_counts >> 31
            )
            unassigned = unassigned[group_counts == 0]
            prefix_hashes = prefix_hashes[group_counts == 0]
        return group_ids, unassigned


class _Suffixes(NamedTuple):
    """Truncated suffixes. `word_ids[k]` holds the 1-based ID of each suffix's k-th word, or 0 for padding."""

    langs: pa.Array
    words: pa.Array
    lang_ids: np.ndarray
    word_ids: list[np.ndarray]


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    text_col: str = "text",
    lang_col: str = "lang",
    budget: int = SUFFIX_BUDGET,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns (lang, phrase, n_words, count) rows. Texts are split into segments on `SEGMENT_DELIMITERS`, then
    into words on `WORD_DELIMITERS`, and ASCII letters are lowercased. A phrase is a sequence of consecutive
    words within one segment, joined by spaces. Overlapping occurrences are all counted. Each language with
    at least one word also gets a row for the empty phrase, which holds its total word count.

    Null text is treated as empty and a null language as `UNKNOWN_LANGUAGE`. Duplicate rows are counted
    separately, other columns are ignored, and empty input produces empty output. Long texts are processed
    in blocks without truncation. `budget` is the maximum number of suffixes per group. Neither `budget`
    nor `block_bytes` affects the result.
    """
    lang = sanitize_text(coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts_df = docs.select(lang.alias("lang"), sanitize_text(text_col).alias("text"))
    plan = plan_prefixes(texts_df, max_words, budget, block_bytes)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(plan)
    group_bounds = plan.group_bounds

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _read_blocks(batches, max_words, block_bytes):
            yield _leaves_by_group(suffixes, broadcast_plan.value.place(suffixes)[0])

    def count_group_phrases(leaves: pa.Table) -> pa.Table:
        prefix_words = int(
            np.searchsorted(group_bounds, leaves["group"][0].as_py(), "right")
        )
        return _subtree_counts(leaves, max_words, prefix_words, min_count)

    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), plan.n_groups // _GROUPS_PER_TASK
    )
    leaves_df = texts_df.mapInArrow(
        partition_suffixes, "group int, lang string, leaves binary, totals binary"
    )
    nodes = leaves_df.repartitionById(n_partitions, "group").groupBy("group")
    nodes = nodes.applyInArrow(
        count_group_phrases, "lang string, phrase string, n_words int, count long"
    )
    counts_df = nodes.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    return counts_df.filter((col("count") >= min_count) | (col("n_words") == 0))


def plan_prefixes(
    texts_df: DataFrame, max_words: int, budget: int, block_bytes: int = BLOCK_BYTES
) -> PrefixPlan:
    """Build a prefix partitioning plan for (lang, text) rows, scanning once per required prefix length.

    The group size is reduced if the corpus is too small to fill one group per shuffle partition.
    """
    spark = texts_df.sparkSession
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    plan = PrefixPlan(
        min(max(1 << (16 * total_bytes // budget).bit_length(), _MIN_CELLS), _MAX_CELLS)
    )
    for prefix_words in range(1, max_words + 1):
        counts = _count_unassigned_suffixes(texts_df, plan, block_bytes)
        if prefix_words == 1:
            budget = min(
                budget,
                max(int(counts.sum()) // get_shuffle_partitions(spark), _MIN_CELLS),
            )
        plan = plan.with_level(counts, budget, is_last=prefix_words == max_words)
        if counts.max() <= budget:
            break
    return plan


def _count_unassigned_suffixes(
    texts_df: DataFrame, plan: PrefixPlan, block_bytes: int
) -> np.ndarray:
    """Count the unassigned suffixes in each cell of the plan's next level."""
    broadcast_plan = texts_df.sparkSession.sparkContext.broadcast(plan)
    n_cells = plan.cells
    depth = len(plan.levels) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_cells, np.int64)
        for suffixes in _read_blocks(batches, depth, block_bytes):
            np.add.at(totals, broadcast_plan.value.place(suffixes)[1], 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "suffixes": totals[totals > 0]}
        )

    cell_totals = (
        texts_df.mapInArrow(count_partition, "cell long, suffixes long")
        .groupBy("cell")
        .sum("suffixes")
        .toArrow()
    )
    counts = np.zeros(n_cells, np.int64)
    counts[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return counts


def _read_blocks(
    batches: Iterator[pa.RecordBatch], depth: int, block_bytes: int
) -> Iterator[_Suffixes]:
    for batch in batches:
        row_offset = 0
        for texts in arrays.slices(batch["text"], block_bytes):
            langs = batch["lang"].slice(row_offset, len(texts))
            row_offset = row_offset + len(texts)
            for data, offsets, start_limit in _iter_byte_windows(
                texts, depth, block_bytes
            ):
                suffixes = _extract_suffixes(langs, data, offsets, start_limit, depth)
                if len(suffixes.lang_ids):
                    yield suffixes


def _iter_byte_windows(
    texts: pa.Array, depth: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (bytes, text offsets, exclusive upper bound on suffix start positions) for each window.

    Only a single oversized text is split into multiple windows. Each window includes enough lookahead
    words to complete its last suffixes.
    """
    data, offsets = arrays.to_utf8_buffer(texts)
    if len(data) <= block_bytes:
        yield data, offsets, len(data)
        return
    lookahead_pattern = re.compile(
        rb"([^%b]*+)(?:[ \t]++[^%b]++){0,%d}"
        % (_ESCAPED_DELIMITERS, _ESCAPED_DELIMITERS, depth - 1)
    )
    start = 0
    while start < len(data):
        lookahead = lookahead_pattern.match(
            memoryview(data), min(start + block_bytes, len(data))
        )
        yield data[start : lookahead.end()], np.array(
            [0, lookahead.end() - start]
        ), lookahead.end(1) - start
        start = lookahead.end(1)


def _extract_suffixes(
    langs: pa.Array, data: np.ndarray, offsets: np.ndarray, start_limit: int, depth: int
) -> _Suffixes:
    byte_kinds = _BYTE_KINDS.take(data)
    in_word = byte_kinds == 0
    spans = arrays.find_runs(in_word, offsets)
    words, ids = _dictionary_encode_words(
        arrays.lower_ascii(data[in_word]), spans.ends - spans.starts
    )
    is_segment_start = np.zeros(len(ids) + depth, bool)
    is_segment_start[spans.bounds] = is_segment_start[
        np.searchsorted(spans.starts, np.flatnonzero(byte_kinds == _STOP))
    ] = True
    n_suffixes = int(np.searchsorted(spans.starts, start_limit))
    ids = np.pad(ids, (0, depth))
    word_ids = [ids[:n_suffixes]]
    for k in range(1, depth):
        word_ids.append(
            ids[k : n_suffixes + k]
            * ((word_ids[-1] > 0) & ~is_segment_start[k : n_suffixes + k])
        )
    encoded_langs = langs.dictionary_encode()
    lang_ids = np.repeat(encoded_langs.indices.to_numpy(), np.diff(spans.bounds))
    return _Suffixes(encoded_langs.dictionary, words, lang_ids[:n_suffixes], word_ids)


def _dictionary_encode_words(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode concatenated words, returning the vocabulary and each word's 1-based ID."""
    encoded = arrays.to_string_array(data, sizes).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy() + 1


def _build_trie(paths: Sequence[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a trie from paths given as one label array per depth.

    Returns the leaves in depth-first order and, for each depth, the position of each node's first leaf.
    """
    sort_key = np.zeros(len(paths[0]), np.int64)
    key_range = 1
    for labels in paths:
        radix = int(labels.max()) + 1
        if key_range * radix >= 1 << 63:
            sort_key, key_range = np.unique(sort_key, return_inverse=True)[1], len(
                sort_key
            )
        sort_key = sort_key * radix + labels
        key_range = key_range * radix
    order = np.argsort(sort_key)
    is_node_start = np.arange(len(sort_key)) == 0
    node_starts = []
    for labels in paths:
        sorted_labels = labels[order]
        is_node_start[1:] |= sorted_labels[1:] != sorted_labels[:-1]
        node_starts.append(np.flatnonzero(is_node_start))
    return order, node_starts


def _leaves_by_group(suffixes: _Suffixes, group_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per (group, language) with its distinct suffixes, newline-delimited, and their counts."""
    order, (_, lang_starts, *_, leaf_starts) = _build_trie(
        [group_ids, suffixes.lang_ids, *suffixes.word_ids]
    )
    totals = np.diff(leaf_starts, append=len(order)).astype(np.int32)
    paths = np.stack([ids[order[leaf_starts]] for ids in suffixes.word_ids], axis=1)
    token_ids = paths[paths > 0] - 1
    leaf_offsets = arrays.sizes_to_offsets(sum(ids > 0 for ids in paths.T))
    token_ids[leaf_offsets[1:] - 1] += len(suffixes.words)
    delimited_words = pa.concat_arrays(
        [_join_strings([suffixes.words, _string_scalar("")], sep) for sep in " \n"]
    )
    data, word_offsets = arrays.to_utf8_buffer(delimited_words.take(token_ids))
    row_offsets = np.append(np.searchsorted(leaf_starts, lang_starts), len(leaf_starts))
    return pa.record_batch(
        {
            "group": group_ids[order[lang_starts]].astype(np.int32),
            "lang": suffixes.langs.take(suffixes.lang_ids[order[lang_starts]]),
            "leaves": arrays.to_binary_array(
                data, word_offsets[leaf_offsets[row_offsets]]
            ),
            "totals": arrays.to_binary_array(totals, row_offsets),
        }
    )


def _subtree_counts(
    leaves: pa.Table, depth: int, prefix_words: int, min_count: int
) -> pa.Table:
    """Return the counts of the frequent phrases in one group's subtrees.

    Nodes above the group's prefixes also have leaves in other groups, so their partial counts are
    emitted without applying `min_count`.
    """
    suffixes = _parse_leaves(leaves, depth)
    order, node_starts = _build_trie([suffixes.lang_ids, *suffixes.word_ids])
    totals = arrays.to_utf8_buffer(leaves["totals"].combine_chunks())[0].view(np.int32)[
        order
    ]
    level_tables = []
    for n_words, starts in enumerate(node_starts):
        counts, leaf_ids = (
            np.add.reduceat(totals, starts, dtype=np.int64),
            order[starts],
        )
        keep_mask = counts >= (min_count if n_words >= prefix_words else 1)
        if n_words:
            keep_mask &= suffixes.word_ids[n_words - 1][leaf_ids] > 0
        counts, leaf_ids = counts[keep_mask], leaf_ids[keep_mask]
        words = [
            suffixes.words.take(ids[leaf_ids] - 1)
            for ids in suffixes.word_ids[:n_words]
        ]
        columns = {
            "lang": suffixes.langs.take(suffixes.lang_ids[leaf_ids]),
            "phrase": (
                _join_strings(words, " ").cast(pa.string())
                if words
                else pa.repeat("", len(leaf_ids))
            ),
            "n_words": np.full(len(leaf_ids), n_words, np.int32),
            "count": counts,
        }
        level_tables.append(pa.table(columns))
    return pa.concat_tables(level_tables)


def _parse_leaves(leaves: pa.Table, depth: int) -> _Suffixes:
    data, offsets = arrays.to_utf8_buffer(leaves["leaves"].combine_chunks())
    in_word = (data != ord(" ")) & (data != ord("\n"))
    word_ends = np.flatnonzero(~in_word)
    words, ids = _dictionary_encode_words(
        data[in_word], np.diff(word_ends, prepend=-1) - 1
    )
    last_word = np.flatnonzero(data[word_ends] == ord("\n"))
    first_word = np.append(0, last_word[:-1] + 1)
    word_ids = [
        ids.take(first_word + k, mode="clip") * (first_word + k <= last_word)
        for k in range(depth)
    ]
    encoded_langs = leaves["lang"].combine_chunks().dictionary_encode()
    lang_ids = np.repeat(
        encoded_langs.indices.to_numpy(),
        np.diff(np.searchsorted(word_ends[last_word], offsets)),
    )
    return _Suffixes(encoded_langs.dictionary, words, lang_ids, word_ids)


def _string_scalar(value: str) -> pa.Scalar:
    return pa.scalar(value, pa.large_string())


def _join_strings(parts: list, separator: str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _string_scalar(separator))
