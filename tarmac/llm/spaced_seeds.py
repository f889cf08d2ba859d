"""Split normalised text into words and compute spaced seeds: hashes of the word positions selected by a mask."""

import re
import unicodedata
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarmac.llm import arrays

SEED_COLUMNS = (
    "id long, position long, window int, mask int, seed long, context array<int>"
)
# Seeds that need refinement are stored in the filter XORed with this value.
HOT_SEED_MARKER = 0x5851F42D4C957F2D

# Approximate membership test: returns the indices of the seeds that may be in a set.
SeedFilter = Callable[[np.ndarray], np.ndarray]

# Word hashes in a context are always odd. This value is a wildcard, and 0 means no word.
_WILDCARD_WORD = 2
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])
_NON_ASCII_NON_WORD = re.compile(r"[^\x00-\x7f\w]")
# Kana and Han characters, which are written without spaces.
_CJK_CHAR = re.compile("[぀-ヿ㐀-鿿]")


class Mask(NamedTuple):
    """The positions to hash within `span` words. `number` identifies the mask among those for its window size."""

    hashed: tuple[int, ...]
    span: int
    window: int
    number: int


@dataclass(frozen=True)
class SeedScheme:
    """Seed settings for finding overlaps: `window` aligned words with at most `substitutions` mismatches.

    In a mask, `#` marks a hashed word and `-` an ignored word. The masks must be lossless: for any set of
    substitutions in a window, at least one mask placement must avoid hashing the substituted words.

    Items shorter than the window must match over their full length, with a proportional substitution limit, rounded down.
    """

    masks: tuple[str, ...] = ("####--##", "##-#-###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(len(mask) != self.span for mask in self.masks):
            raise ValueError("the masks must be of one length")
        if len(self.context) > 62:
            raise ValueError("twice the window, less a mask, must be at most 62 words")
        shifts = range(self.window - self.span + 1)
        placements = [
            {shift + pos for pos in mask.hashed}
            for mask in self.masks_for(self.window)
            for shift in shifts
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {substituted} are changed"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def context(self) -> range:
        """Word positions covered by all windows containing a seed, relative to the seed's first word."""
        return range(self.span - self.window, self.window)

    def masks_for(self, window: int) -> list[Mask]:
        """Return the configured masks, or k + 1 interleaved masks for a short item that allows k substitutions."""
        if window < self.window:
            num_masks = self.substitutions_in(window) + 1
            return [
                Mask(tuple(range(start, window, num_masks)), window, window, start)
                for start in range(num_masks)
            ]
        hashed_positions = (
            tuple(pos for pos, char in enumerate(mask) if char == "#")
            for mask in self.masks
        )
        return [
            Mask(positions, self.span, window, mask_id)
            for mask_id, positions in enumerate(hashed_positions)
        ]

    def substitutions_in(self, window: int) -> int:
        return window * self.substitutions // self.window


def fold(text: str) -> str:
    """Case-fold and NFKC-normalise text, removing invisible characters and replacing non-ASCII separators with spaces."""
    if not text.isascii():
        text = _CJK_CHAR.sub(
            r" \g<0> ",
            unicodedata.normalize(
                "NFKC", _NON_ASCII_NON_WORD.sub(_normalise_char, text)
            ),
        )
    return text.casefold()


def item_seeds(
    batches: Iterator[pa.RecordBatch], scheme: SeedScheme
) -> Iterator[pa.RecordBatch]:
    """Yield all seeds of (id, text) benchmark items as `SEED_COLUMNS`, using the masks for each item's length."""
    for words in _read_word_hashes(batches):
        windows = np.diff(words.bounds).clip(max=scheme.window)
        window_per_word = np.repeat(windows, np.diff(words.bounds))
        for window in np.unique(window_per_word).tolist():
            for mask in scheme.masks_for(window):
                for start, seeds in words.seeds(mask):
                    indices = np.flatnonzero(
                        window_per_word[start : start + len(seeds)] == window
                    )
                    yield from words.hits(
                        start + indices, seeds[indices], mask, scheme
                    ).rows()


def document_seeds(
    batches: Iterator[pa.RecordBatch],
    scheme: SeedScheme,
    windows: Collection[int],
    seed_filter: SeedFilter,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of (id, text) documents that pass the filter as `SEED_COLUMNS`, using the masks for `windows`."""
    for words in _read_word_hashes(batches):
        for mask in (mask for window in windows for mask in scheme.masks_for(window)):
            for start, seeds in words.seeds(mask):
                indices = seed_filter(seeds)
                hits = words.hits(start + indices, seeds[indices], mask, scheme)
                yield from hits.rows()
                for refined_hits, _ in hits.take(
                    seed_filter(hits.seeds ^ HOT_SEED_MARKER)
                ).refined(scheme):
                    yield from refined_hits.take(seed_filter(refined_hits.seeds)).rows()


def refine_item_seeds(
    batches: Iterator[pa.RecordBatch], scheme: SeedScheme
) -> Iterator[pa.RecordBatch]:
    """Yield refined seeds for `item_seeds` output, keeping only the hashed words in each context."""
    for batch in batches:
        mask_keys = np.stack(
            [batch["window"].to_numpy(), batch["mask"].to_numpy()], axis=1
        )
        contexts = batch["context"].flatten().to_numpy().reshape(len(mask_keys), -1)
        columns = (
            batch["id"],
            batch["position"].to_numpy(),
            batch["seed"].to_numpy().view(np.uint64),
            contexts,
        )
        for window, mask_id in np.unique(mask_keys, axis=0).tolist():
            indices = np.flatnonzero((mask_keys == (window, mask_id)).all(axis=1))
            hits = _Hits(*columns, scheme.masks_for(window)[mask_id]).take(indices)
            for refined_hits, masked_contexts in hits.refined(scheme):
                yield from refined_hits._replace(contexts=masked_contexts).rows()


class _Hits(NamedTuple):
    """Seeds for a single mask, each with its text id, start position and context words."""

    ids: pa.Array
    positions: np.ndarray
    seeds: np.ndarray
    contexts: np.ndarray
    mask: Mask

    def take(self, indices: np.ndarray) -> "_Hits":
        return _Hits(
            self.ids.take(indices),
            self.positions[indices],
            self.seeds[indices],
            self.contexts[indices],
            self.mask,
        )

    def refined(self, scheme: SeedScheme) -> Iterator[tuple["_Hits", np.ndarray]]:
        """Yield seeds that hash each full window around a hit, wildcarding each allowed set of substitutions in turn.

        Seeds are paired with their masked contexts. Two hits share a refined seed if and only if they lie in an overlap.
        """
        seed_start = -scheme.context.start
        window = self.mask.window
        for shift in range(seed_start + self.mask.span - window, seed_start + 1):
            window_positions = range(shift, shift + window)
            full_hits = self.take(
                np.flatnonzero(self.contexts[:, window_positions].all(axis=1))
            )
            unhashed = [
                pos
                for pos in window_positions
                if pos - seed_start not in self.mask.hashed
            ]
            for wildcards in (
                combinations(unhashed, scheme.substitutions_in(window))
                if len(full_hits.seeds)
                else ()
            ):
                masked = np.zeros_like(full_hits.contexts)
                masked[:, window_positions] = full_hits.contexts[:, window_positions]
                masked[:, list(wildcards)] = _WILDCARD_WORD
                seeds = arrays.mix64(
                    full_hits.seeds
                    + masked.astype(np.uint64)
                    @ arrays.mix64(1 + np.arange(masked.shape[1]))
                )
                yield full_hits._replace(seeds=seeds), masked

    def rows(self) -> Iterator[pa.RecordBatch]:
        if count := len(self.seeds):
            contexts = pa.ListArray.from_arrays(
                np.arange(count + 1) * self.contexts.shape[1], self.contexts.ravel()
            )
            mask_columns = (
                np.full(count, value, np.int32)
                for value in (self.mask.window, self.mask.number)
            )
            columns = [
                self.ids,
                self.positions,
                *mask_columns,
                self.seeds.view(np.int64),
                contexts,
            ]
            yield pa.record_batch(
                columns, names=["id", "position", "window", "mask", "seed", "context"]
            )


class _WordHashes(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text `i` are at `bounds[i]:bounds[i + 1]`."""

    ids: pa.Array
    bounds: np.ndarray
    hashes: np.ndarray

    def seeds(self, mask: Mask) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the seed at every word position in (start index, seeds) chunks. Seeds may cross text boundaries."""
        mask_salt = sum(1 << pos for pos in mask.hashed) ^ mask.window << 58
        for chunk in arrays.steps(len(self.hashes) - mask.span + 1):
            seeds = np.full(chunk.stop - chunk.start, mask_salt, np.uint64)
            for pos in mask.hashed:
                seeds *= arrays.BASE
                seeds += self.hashes[pos:][chunk]
            yield chunk.start, seeds

    def hits(
        self, starts: np.ndarray, seeds: np.ndarray, mask: Mask, scheme: SeedScheme
    ) -> _Hits:
        """Return the seeds contained in a single text, with a 32-bit hash of each context word."""
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        in_bounds = starts + mask.span <= self.bounds[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        context_idx = starts[:, None] + np.array(scheme.context)
        in_text = (context_idx >= self.bounds[text_idx, None]) & (
            context_idx < self.bounds[text_idx + 1, None]
        )
        contexts = (
            (self.hashes.take(context_idx, mode="clip") >> 32).astype(np.int32) | 1
        ) * in_text
        return _Hits(
            self.ids.take(text_idx),
            starts - self.bounds[text_idx],
            seeds[in_bounds],
            contexts,
            mask,
        )


def _read_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[_WordHashes]:
    for batch in batches:
        row_offset = 0
        for texts in arrays.slices(batch["text"]):
            folded = [b"".join(map(_fold_bytes, _text_parts(text))) for text in texts]
            data = np.frombuffer(b"".join(folded), np.uint8)
            offsets = arrays.sizes_to_offsets(list(map(len, folded)))
            words = arrays.measure_runs(
                data, offsets, _IS_WORD_BYTE.__getitem__, arrays.span_hashes
            )
            yield _WordHashes(batch["id"].slice(row_offset, len(texts)), *words)
            row_offset += len(texts)


def _text_parts(text: pa.StringScalar) -> list:
    """Return a text's bytes, splitting long texts into chunks because normalisation makes several copies."""
    data = text.as_buffer()
    if len(data) <= arrays.SLICE_BYTES:
        return [data]
    return [
        part
        for part, _ in arrays.parts(
            np.frombuffer(data, np.uint8), np.array([0, len(data)]), arrays.in_word
        )
    ]


def _fold_bytes(data) -> bytes:
    return fold(str(memoryview(data), "utf-8")).encode()


def _normalise_char(match: re.Match) -> str:
    """Keep combining marks with their word, drop invisible format characters, and replace anything else with a space."""
    category = unicodedata.category(match[0])
    return match[0] if category.startswith("M") else "" if category == "Cf" else " "
