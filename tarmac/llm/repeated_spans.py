"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

A window is a substring of `min_bytes` bytes. Its anchor is the position of its minimizer, the 32-byte
substring with the smallest hash. Identical windows have their anchors at the same depth (offset within
the window), so sorting only the suffixes at anchors is enough to find duplicates:

1. Each text block selects its anchors and looks up the corpus-wide count of each anchor's substring.
   An anchor that occurs once cannot be in a repeated window. Short-period repeats, which would produce
   an anchor every few bytes, are resolved locally.
2. The block sorts the suffixes at the remaining anchors and sends one front-coded run to each bucket.
3. Each bucket merges its runs with a loser tree, which also yields the longest common prefix (LCP) of
   adjacent suffixes. Two windows are equal if their LCP is long enough and their preceding bytes match.
4. The depths at which each anchor's windows repeat are returned to the block, which removes those bytes.

Hashes are used only to select and partition suffixes. Every removal is verified by byte comparison.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, sha2, size

from tarmac.llm import arrays, blocks, loser_tree
from tarmac.llm.frames import select_id_and_text
from tarmac.workspace import materialise

RESULT_COLUMNS = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

_ANCHOR_BYTES = 32
_SEGMENT_BYTES = 1 << 16
_ANCHOR_COLUMNS = ["anchors", "nearest", "farthest", "anchor_keys"]
_RUN_COLUMNS = [
    "shared",
    "tail_sizes",
    "tails",
    "before",
    "before_sizes",
    "twice",
    "routes",
]


class _Suffixes(NamedTuple):
    """Distinct suffixes with their preceding bytes and routing hashes, sorted by bucket and then bytewise.

    `index[i]` is the index of the suffix for occurrence `i`.
    """

    buckets: np.ndarray
    after: list[bytes]
    before: list[bytes]
    routes: np.ndarray
    index: np.ndarray


class _Occurrences(NamedTuple):
    """A block's suffixes, the position of each occurrence, and the (start, end) ranges already known to repeat."""

    suffixes: _Suffixes
    positions: np.ndarray
    settled: np.ndarray


def remove_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 200,
    hot_anchor: int = 100_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove repeated substrings of at least `min_bytes` bytes from each document.

    Returns one `RESULT_COLUMNS` row per input row. `spans` holds the maximal byte ranges that were
    removed, and `kept` holds the remaining bytes, which may include partial UTF-8 characters.

    A byte is removed if any `min_bytes` window covering it also occurs elsewhere, in the same document
    or another. All copies are removed, including the first. Matches never cross document boundaries.
    Each row is a separate document, even if its ID is null or duplicated, and null text is treated as
    empty. Texts are never truncated, other columns are ignored, and empty input produces empty output.

    To mitigate skew, if an anchor occurs more than `hot_anchor` times, each of its windows is sorted as a
    separate suffix and partitioned by a hash of its full content. This spreads the hot key across all
    buckets without affecting the result.
    """
    if not 8 <= min_bytes < 1 << 15:
        raise ValueError("min_bytes must be from 8 to 32767")
    table = blocks.store_blocks(
        select_id_and_text(docs, id_col, text_col),
        ["text", "sizes", "echoes", *_ANCHOR_COLUMNS],
        lambda rows: _index(rows["text"], min_bytes),
        block_bytes,
    )
    n_buckets = table.n_buckets

    def request_counts(block: blocks.Block) -> pa.Table:
        return blocks.build_count_requests(
            block.number,
            *np.unique(block["anchor_keys"], return_counts=True),
            n_buckets,
        )

    def get_occurrences(block: blocks.Block, counts: pa.Table) -> _Occurrences:
        return _find_occurrences(
            block,
            blocks.concat_responses(counts, "totals"),
            min_bytes,
            hot_anchor,
            n_buckets,
        )

    def build_runs(block: blocks.Block, counts: pa.Table) -> pa.Table:
        return _runs(block.number, get_occurrences(block, counts).suffixes)

    def deduplicate_block(block: blocks.Block, responses: pa.Table) -> pa.Table:
        counts, depths = (
            responses.filter(pc.field(name).is_valid()) for name in ("totals", "depths")
        )
        return _remove_ranges(
            block,
            *_repeated_ranges(
                get_occurrences(block, counts), _read_depth_responses(depths), min_bytes
            ),
        )

    protocol = blocks.RequestProtocol(
        "depths binary",
        lambda runs: _repeated_depths(runs, min_bytes),
        _forward_runs,
        _relay_depth_responses,
    )
    counts_df = materialise(
        table.total_counts(
            table.each(["anchor_keys"], request_counts, blocks.COUNT_REQUESTS)
        )
    )
    run_schema = ", ".join(
        ["block long", "bucket int", *(f"{name} binary" for name in _RUN_COLUMNS)]
    )
    depths_df = table.exchange(
        table.answered(["text", *_ANCHOR_COLUMNS], counts_df, build_runs, run_schema),
        protocol,
    )
    responses_df = counts_df.unionByName(depths_df, allowMissingColumns=True)
    return table.answered(
        ["doc_ids", "text", "sizes", "echoes", *_ANCHOR_COLUMNS],
        responses_df,
        deduplicate_block,
        RESULT_COLUMNS,
    )


def summarise(deduplicated_df: DataFrame) -> DataFrame:
    """Summarise the output of `remove_repeated_spans` as counts and a SHA-256 digest of the remaining bytes."""
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _index(texts: pa.Array, window_size: int) -> dict[str, np.ndarray]:
    """Build a block's index: its text, its anchors and a bitmap of the bytes in periodic repeats.

    An anchor's windows start between `nearest` and `farthest` bytes before it.
    """
    data, offsets = arrays.to_utf8_buffer(texts)
    anchor_chunks = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
    periodic_mask = np.zeros(len(data), bool)
    for start in range(0, len(data) - window_size + 1, _SEGMENT_BYTES):
        segment = data[start : start + _SEGMENT_BYTES + window_size - 1]
        anchors, first, last, keys = _select_anchors(segment, window_size)
        doc_idx = np.searchsorted(offsets, start + anchors, "right") - 1
        min_start = np.maximum(offsets[doc_idx] - start, 0)
        first = np.maximum(first, min_start)
        last = np.minimum(last, offsets[doc_idx + 1] - start - window_size)
        # Equal hashes at adjacent anchors give a candidate period, which must be verified against the bytes.
        periods = np.diff(anchors, prepend=anchors[0]) * (keys == np.roll(keys, 1))
        is_periodic = _flag_periodic_repeats(
            segment,
            first,
            last + window_size,
            periods * ((first <= last) & (first - periods >= min_start)),
        )
        if is_periodic.any():
            segment_mask = arrays.coverage_mask(
                (first - periods)[is_periodic],
                last[is_periodic] + window_size,
                len(segment),
            )
            periodic_mask[start : start + len(segment)] |= segment_mask
        keep_mask = (first <= last) & ~is_periodic
        anchor_chunks.append(
            (
                start + anchors[keep_mask],
                (anchors - last)[keep_mask],
                (anchors - first)[keep_mask],
                keys[keep_mask],
            )
        )
    anchors, min_depths, max_depths, keys = map(
        np.concatenate, zip(*anchor_chunks, strict=True)
    )
    return {
        "text": data,
        "sizes": np.diff(offsets),
        "echoes": np.packbits(periodic_mask),
        "anchors": anchors,
        "nearest": min_depths.astype(np.int16),
        "farthest": max_depths.astype(np.int16),
        "anchor_keys": arrays.mix64(keys),
    }


def _flag_periodic_repeats(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a mask of the ranges that match the bytes one period earlier. Ranges with period 0 are skipped.

    Every window in a flagged range is a duplicate, so only the earlier copies need to be searched.
    """
    is_periodic = np.zeros(len(starts), bool)
    for period in np.unique(periods[periods > 0]).tolist():
        cum_mismatches = arrays.sizes_to_offsets(data[period:] != data[:-period])
        has_period = periods == period
        is_periodic[has_period] = (
            cum_mismatches[starts[has_period] - period]
            == cum_mismatches[ends[has_period] - period]
        )
    return is_periodic


def _select_anchors(data: np.ndarray, window_size: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, first and last window starts, and substring hash."""
    hashes = arrays.sliding_uint64_view(data) * arrays.BASE
    width = 8
    while 2 * width <= min(_ANCHOR_BYTES, window_size):
        hashes = (hashes[:-width] ^ (hashes[:-width] >> 29)) * arrays.BASE + hashes[
            width:
        ]
        width *= 2
    # Pack the position into the low 32 bits so the minimum identifies the leftmost substring with the smallest hash.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_candidates = window_size - width + 1
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    minima = minima[: len(data) - window_size + 1]
    first_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    anchors = (minima[first_starts] & 0xFFFFFFFF).astype(np.int64)
    return (
        anchors,
        first_starts,
        np.append(first_starts[1:], len(minima)) - 1,
        hashes[anchors],
    )


def _find_occurrences(
    block: blocks.Block,
    totals: np.ndarray,
    window_size: int,
    hot_anchor: int,
    n_buckets: int,
) -> _Occurrences:
    text = block["text"].tobytes()
    keys = block["anchor_keys"]
    anchors = block["anchors"]
    starts = anchors - block["farthest"]
    ends = anchors - block["nearest"] + window_size
    counts = totals[np.unique(keys, return_inverse=True)[1]].astype(np.int64)
    is_hot = counts > max(hot_anchor, 1)
    is_regular = (counts > 1) & ~is_hot

    # Identical spans around hot anchors are known duplicates, so only the first copy's windows are shuffled.
    hot_spans = np.stack([starts[is_hot], ends[is_hot]], axis=1)
    first_seen = {}
    first_idx = np.int64(
        [
            first_seen.setdefault(text[start:end], i)
            for i, (start, end) in enumerate(hot_spans)
        ]
    )
    distinct_spans = hot_spans[first_idx == np.arange(len(first_idx))]
    hot_windows = arrays.concat_ranges(
        distinct_spans[:, 0],
        distinct_spans[:, 1] - distinct_spans[:, 0] - window_size + 1,
    )

    columns = (
        column[is_regular].tolist() for column in (keys >> 32, starts, anchors, ends)
    )
    regular_occurrences = (
        (text[pos:end], text[start:pos], route)
        for route, start, pos, end in zip(*columns, strict=True)
    )
    windows = (text[start : start + window_size] for start in hot_windows)
    hot_occurrences = (
        (window, b"", xxhash.xxh3_64_intdigest(window) >> 32) for window in windows
    )
    suffixes = _sorted_suffixes(chain(regular_occurrences, hot_occurrences), n_buckets)
    positions = np.concatenate([anchors[is_regular], hot_windows])
    return _Occurrences(
        suffixes, positions, hot_spans[arrays.duplicate_mask(first_idx)]
    )


def _sorted_suffixes(
    occurrences: Iterable[tuple[bytes, bytes, int]], n_buckets: int
) -> _Suffixes:
    """Deduplicate, bucket and sort (suffix, preceding bytes, 32-bit routing hash) occurrences."""
    suffix_ids: dict[tuple[int, bytes, bytes, int], int] = {}
    index = np.fromiter(
        (
            suffix_ids.setdefault((occ[2] * n_buckets >> 32, *occ), len(suffix_ids))
            for occ in occurrences
        ),
        np.int64,
    )
    sorted_keys = sorted(suffix_ids)
    rank = np.argsort([suffix_ids[key] for key in sorted_keys])
    buckets, after, before, routes = (
        [key[field] for key in sorted_keys] for field in range(4)
    )
    return _Suffixes(np.int32(buckets), after, before, np.uint32(routes), rank[index])


def _runs(
    sender: int, suffixes: _Suffixes, weights: np.ndarray | None = None
) -> pa.Table:
    """Build one front-coded run per bucket. `weights` is a lower bound on the copies each occurrence represents."""
    run_offsets = [
        0,
        *(np.flatnonzero(np.diff(suffixes.buckets)) + 1).tolist(),
        len(suffixes.after),
    ]
    runs = (
        loser_tree.front_code(suffixes.after[start:stop])
        for start, stop in zip(run_offsets[:-1], run_offsets[1:], strict=True)
    )
    encoded = [entry for run in runs for entry in run]
    tails = [tail for _, tail in encoded]
    return blocks.messages(
        sender,
        suffixes.buckets,
        shared=np.array([lcp for lcp, _ in encoded], np.int16).__getitem__,
        tail_sizes=np.array(list(map(len, tails)), np.int16).__getitem__,
        tails=lambda part: np.frombuffer(b"".join(tails[part]), np.uint8),
        before=lambda part: np.frombuffer(b"".join(suffixes.before[part]), np.uint8),
        before_sizes=np.array(list(map(len, suffixes.before)), np.int16).__getitem__,
        twice=(np.bincount(suffixes.index, weights) > 1).__getitem__,
        routes=suffixes.routes.__getitem__,
    )


def _decode_run(
    shared: np.ndarray, tail_sizes: np.ndarray, tails: np.ndarray
) -> loser_tree.SortedRun:
    data = tails.tobytes()
    offsets = arrays.sizes_to_offsets(tail_sizes).tolist()
    return zip(
        shared.tolist(),
        (data[start:end] for start, end in zip(offsets[:-1], offsets[1:], strict=True)),
        strict=True,
    )


def _decode_occurrences(received: pa.Table) -> Iterator[tuple[bytes, bytes, int]]:
    """Decode front-coded runs into (suffix, preceding bytes, routing hash) occurrences."""
    encoded = _decode_run(
        *(blocks.concat_responses(received, name) for name in _RUN_COLUMNS[:3])
    )
    context_sizes = blocks.concat_responses(received, "before_sizes")
    suffix = b""
    left_contexts = arrays.to_binary_array(
        blocks.concat_responses(received, "before"),
        arrays.sizes_to_offsets(context_sizes),
    ).to_pylist()
    for (lcp, tail), *rest in zip(
        encoded,
        left_contexts,
        blocks.concat_responses(received, "routes").tolist(),
        strict=True,
    ):
        suffix = suffix[:lcp] + tail
        yield suffix, *rest


def _forward_runs(received: pa.Table, n_buckets: int, sender: int) -> pa.Table:
    return _runs(
        sender,
        _sorted_suffixes(_decode_occurrences(received), n_buckets),
        1 + blocks.concat_responses(received, "twice"),
    )


def _relay_depth_responses(
    received: pa.Table, n_buckets: int, told: pa.Table
) -> pa.Table:
    return _build_depth_responses(
        received,
        _read_depth_responses(told)[
            _sorted_suffixes(_decode_occurrences(received), n_buckets).index
        ],
    )


def _read_depth_responses(responses: pa.Table) -> np.ndarray:
    return blocks.concat_responses(responses, "depths").reshape(-1, 2)


def _build_depth_responses(received: pa.Table, depths: np.ndarray) -> pa.Table:
    parts = np.split(
        depths, np.cumsum(list(map(len, blocks.unpack_all(received["twice"]))))[:-1]
    )
    return blocks.build_responses(received, depths=[part.ravel() for part in parts])


def _repeated_depths(received: pa.Table, window_size: int) -> pa.Table:
    """Return the min and max depth of each suffix's repeated windows, or (window_size, -1) if it has none."""
    lcps, tail_sizes, tails = (
        blocks.unpack_all(received[name]) for name in _RUN_COLUMNS[:3]
    )
    merged = loser_tree.merge(list(map(_decode_run, lcps, tail_sizes, tails)))
    run_ids, suffix_lcps = np.fromiter(merged, np.dtype((np.int32, 2))).T
    # The merge preserves order within each run, so a stable sort by run ID gives each suffix's merged rank.
    suffix_rank = np.argsort(run_ids, kind="stable")
    min_depths = window_size - np.concatenate(lcps) - np.concatenate(tail_sizes)
    max_depths = blocks.concat_responses(received, "before_sizes")
    is_duplicate = blocks.concat_responses(received, "twice") > 0
    context_rank, context_lcps = _sort_reversed_strings(
        blocks.concat_responses(received, "before"), max_depths
    )

    depths = np.tile(np.array([window_size, -1], np.int16), (len(min_depths), 1))
    for depth in range(int(max_depths.max()) + 1):
        candidates = np.flatnonzero((min_depths <= depth) & (depth <= max_depths))
        suffix_class = np.cumsum(suffix_lcps < window_size - depth)[
            suffix_rank[candidates]
        ]
        context_class = np.cumsum(context_lcps < depth)[context_rank[candidates]]
        repeated = candidates[
            arrays.duplicate_mask(suffix_class << 32 | context_class)
            | is_duplicate[candidates]
        ]
        depths[repeated, 0] = np.minimum(depths[repeated, 0], depth)
        depths[repeated, 1] = depth
    return _build_depth_responses(received, depths)


def _sort_reversed_strings(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the reversed strings, returning each string's rank and the LCP array in sorted order."""
    width = int(sizes.max()) + 1
    rows = np.zeros((len(sizes), width), np.uint8)
    rows[np.arange(width) < sizes[::-1, None]] = data[::-1]
    rows = np.ascontiguousarray(rows[::-1])
    order = np.argsort(rows.view(f"S{width}").ravel())
    mismatches = rows[order[1:]] != rows[order[:-1]]
    mismatches[:, -1] = True
    return np.argsort(order), np.concatenate([[0], mismatches.argmax(axis=1)])


def _repeated_ranges(
    occurrences: _Occurrences, depths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start and end offsets of the ranges covered by repeated windows."""
    min_depths, max_depths = depths[occurrences.suffixes.index].T.astype(np.int64)
    ranges = np.stack(
        [
            occurrences.positions - max_depths,
            occurrences.positions - min_depths + window_size,
        ],
        axis=1,
    )
    return np.concatenate([ranges[max_depths >= 0], occurrences.settled]).T


def _remove_ranges(
    block: blocks.Block, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    data = block["text"]
    offsets = arrays.sizes_to_offsets(block["sizes"])
    remove_mask = arrays.coverage_mask(starts, ends, len(data))
    remove_mask |= np.unpackbits(block["echoes"], count=len(data)).view(bool)
    spans = arrays.find_runs(remove_mask, offsets)
    doc_starts = offsets[spans.owners]
    span_structs = pa.StructArray.from_arrays(
        [spans.starts - doc_starts, spans.ends - doc_starts], ["start", "end"]
    )
    output_offsets = (
        offsets - arrays.sizes_to_offsets(spans.ends - spans.starts)[spans.bounds]
    )
    buffers = [
        None,
        pa.py_buffer(output_offsets.astype(np.int32)),
        pa.py_buffer(data[~remove_mask]),
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(spans.bounds, span_structs),
            "kept": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        }
    )
