"""Vectorized byte, word and hash operations on batches of texts, using flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this many bytes, so that temporary arrays stay in cache.
SLICE_BYTES = 1 << 20
# For the same reason, the words of a long text are processed this many at a time.
SLICE_ITEMS = 1 << 19
# Odd 64-bit constant used as the base of all polynomial hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_SPAN = 32


class Spans(NamedTuple):
    """Ordered byte ranges. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.bounds)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def steps(size: int) -> list[slice]:
    """Split `range(size)` into consecutive slices of at most `SLICE_ITEMS` elements."""
    return [
        slice(start, min(start + SLICE_ITEMS, size))
        for start in range(0, size, SLICE_ITEMS)
    ]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. Only a slice with a single text can exceed `max_bytes`."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func`, which returns one value per text, to each slice and concatenate the results."""
    return pa.concat_arrays([func(chunk) for chunk in slices(texts)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow string array from concatenated bytes and the byte length of each string."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of bytes where `mask` is true. Runs never cross a text boundary."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    non_empty = offsets[:-1] < offsets[1:]
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    is_start[first], is_end[last] = mask[first], mask[last]
    starts = np.flatnonzero(is_start)
    return Spans(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))


def in_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes: all except space and the control characters from tab to carriage return."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def parts(
    data: np.ndarray, offsets: np.ndarray, predicate: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for a slice of texts, chunking a single long text at bytes that fail `predicate`."""
    start = 0
    for probe in range(SLICE_BYTES, len(data) if len(offsets) == 2 else 0, SLICE_BYTES):
        mask = predicate(data[probe : probe + SLICE_BYTES])
        if not mask.all():
            stop = probe + int(mask.argmin())
            yield data[start:stop], np.array([0, stop - start])
            start = stop
    yield data[start:], (offsets - start).clip(min=0)


def measure_runs(
    data: np.ndarray, offsets: np.ndarray, predicate: Callable, *metrics: Callable
) -> list[np.ndarray]:
    """Find the runs of bytes matching `predicate` and return their per-text offsets, then one array per metric.

    Each metric takes bytes and their `Spans` and returns one value per run. Long texts are processed in chunks,
    so only the results are held in memory for the whole text.
    """
    counts, columns = 0, [[] for _ in metrics]
    for chunk, chunk_offsets in parts(data, offsets, predicate):
        spans = find_runs(predicate(chunk), chunk_offsets)
        counts = counts + np.diff(spans.bounds)
        for column, metric in zip(columns, metrics, strict=True):
            column.append(metric(chunk, spans))
    return [sizes_to_offsets(counts), *map(np.concatenate, columns)]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the per-text word offsets and the hash of each word after ASCII lowercasing."""
    return measure_runs(
        *to_utf8_buffer(texts),
        in_word,
        lambda data, words: span_hashes(lower_ascii(data), words)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is bytes `i` to `i + 7` as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    windows = sliding_uint64_view(data)
    starts = spans.starts
    sizes = spans.ends - spans.starts
    hashes = mix64(
        (windows[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * BASE
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        chunk = (
            windows[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[sizes[pending] > offset + 8]
    view = memoryview(data)
    ranges = zip(starts[pending].tolist(), spans.ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in ranges),
        np.uint64,
        len(pending),
    )
    return hashes


def text_hashes(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    return span_hashes(
        np.append(data, np.uint8(0)), Spans(offsets[:-1], offsets[1:], offsets)
    )


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys in ascending order. Sorts `keys` in place."""
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first]


def factorize(key_chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across all chunks, and each input key's index into them."""
    encoded = [pa.array(keys).dictionary_encode() for keys in key_chunks]
    unique_keys, inverse = np.unique(
        np.concatenate([chunk.dictionary for chunk in encoded]), return_inverse=True
    )
    inverse = np.split(
        inverse.astype(np.int32),
        np.cumsum([len(chunk.dictionary) for chunk in encoded[:-1]], dtype=int),
    )
    return unique_keys, np.concatenate(
        [
            codes[chunk.indices.to_numpy()]
            for codes, chunk in zip(inverse, encoded, strict=True)
        ]
    )


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicated keys, including their first occurrences."""
    sorted_keys = np.sort(keys)
    mask = np.zeros(len(keys), bool)
    is_first_duplicate = sorted_keys[1:] == sorted_keys[:-1]
    is_first_duplicate[1:] &= ~is_first_duplicate[:-1]
    duplicates = sorted_keys[1:][is_first_duplicate]
    for chunk in steps(len(keys) if len(duplicates) else 0):
        mask[chunk] = (
            duplicates.take(duplicates.searchsorted(keys[chunk]), mode="clip")
            == keys[chunk]
        )
    return mask


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below `size` covered by at least one range. Ranges must be non-empty."""
    starts = np.sort(starts)
    ends = np.sort(ends)
    toggles = np.zeros(size + 1, bool)
    gaps = starts[1:] > ends[:-1]
    toggles[
        np.concatenate([starts[:1], starts[1:][gaps], ends[:-1][gaps], ends[-1:]])
    ] = True
    return np.logical_xor.accumulate(toggles[:-1])


def prefix_sums_at(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of the integer `values` at `positions`, which must be ascending."""
    totals = np.zeros(len(positions), np.int64)
    carry = 0
    for chunk in steps(len(values)):
        chunk_cumsum = np.cumsum(values[chunk], dtype=np.int64)
        in_chunk = slice(
            *np.searchsorted(positions, [chunk.start, chunk.stop], "right")
        )
        totals[in_chunk] = carry + chunk_cumsum[positions[in_chunk] - chunk.start - 1]
        carry += chunk_cumsum[-1]
    return totals


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` in each segment. Segments may be empty."""
    return np.diff(prefix_sums_at(values, offsets))
