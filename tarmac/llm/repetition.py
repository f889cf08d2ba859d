"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tarmac.llm import arrays
from tarmac.llm.frames import sanitize_text

# Markup and decorative characters counted in the symbol-to-word ratio.
SYMBOLS = b"#*$%&|<>"
# `n_repeat_words` counts the words covered by repeated n-grams of this size.
BASE_WINDOW = 3

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Shares are fractions of the characters in words, unless the name says otherwise.

    N-gram coverage includes first occurrences, so repeating one of six paragraphs gives a coverage of 2/7.
    The defaults accept that case and reject texts that are mostly repetition.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.55, 4: 0.5, 5: 0.48, 7: 0.45, 10: 0.42}
    )
    max_dup_line_share: float = 0.25
    max_symbols_per_word: float = 0.1


def measure_quality(text: str | Column, rules: QualityRules | None = None) -> Column:
    """Return a struct column of text counts, repetition metrics and pass/fail flags.

    Words are split on ASCII whitespace and compared exactly. Characters are Unicode code points. A line is
    counted if it contains a word, and is a duplicate if it equals an earlier line. `dup_<n>gram_chars` is
    the number of word characters covered by n-grams that occur more than once. `base_failed` is true if
    the text is too short or has too many repeated words, and `kept` is true if it passes every rule.
    A value exactly at a threshold passes.

    Null or empty text has all counts 0 and is rejected. Texts are never truncated. Rows are evaluated
    independently, so duplicate rows get identical metrics and other columns have no effect.
    """
    rules = rules or QualityRules()
    ngram_sizes = sorted({BASE_WINDOW, *rules.max_ngram_share})
    metric_names = [*_COUNTS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        metrics = _compute_text_metrics(texts, ngram_sizes)
        columns = [
            *(metrics[name] for name in metric_names),
            *_apply_quality_rules(metrics, rules),
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), [*metric_names, "base_failed", "kept"]
        )

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} long" for name in metric_names),
                "base_failed boolean",
                "kept boolean",
            ]
        )
    )
    def quality(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(evaluate_batch, texts)

    return quality(sanitize_text(text))


def filter_by_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules | None = None
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Rows are evaluated independently, regardless of ID."""
    return docs.filter(measure_quality(text_col, rules)["kept"])


def _apply_quality_rules(
    metrics: Mapping[str, np.ndarray], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | is_repetitive
    passed = ~base_failed & (
        metrics["n_symbols"] <= rules.max_symbols_per_word * n_words
    )
    passed &= metrics["dup_line_chars"] <= rules.max_dup_line_share * word_chars
    for n, max_share in rules.max_ngram_share.items():
        passed &= metrics[f"dup_{n}gram_chars"] <= max_share * word_chars
    return base_failed, passed


def _compute_text_metrics(
    texts: pa.Array, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    data, offsets = arrays.to_utf8_buffer(texts)
    metrics = {
        "n_symbols": _count_symbols(data, offsets),
        **_compute_line_metrics(data, offsets),
    }
    bounds, hashes, char_counts = arrays.measure_runs(
        data, offsets, arrays.in_word, arrays.span_hashes, _word_chars
    )
    metrics |= {
        "n_words": np.diff(bounds),
        "word_chars": arrays.sums(char_counts, bounds),
    }
    for n, is_covered in _repeated_windows(hashes, bounds, ngram_sizes):
        metrics[f"dup_{n}gram_chars"] = arrays.sums(char_counts * is_covered, bounds)
        if n == BASE_WINDOW:
            metrics["n_repeat_words"] = arrays.sums(is_covered, bounds)
    return metrics


def _count_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_symbol = np.zeros(len(data), bool)
    for symbol in SYMBOLS:
        is_symbol |= data == symbol
    return arrays.sums(is_symbol, offsets)


def _word_chars(data: np.ndarray, spans: arrays.Spans) -> np.ndarray:
    """Count the word characters in each span. Spans must be separated only by whitespace."""
    is_word_char = arrays.is_utf8_char_start(data) & arrays.in_word(data)
    return arrays.sums(is_word_char, np.append(spans.starts, len(data))).astype(
        np.int32
    )


def _repeated_windows(
    hashes: np.ndarray, bounds: np.ndarray, ngram_sizes: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (n, mask) for each size, marking the words covered by n-grams that repeat within their text.

    An n-gram can only repeat if its prefix does, so unique n-grams are pruned at each step.
    """
    start_mask = np.ones(len(hashes), bool)
    for n in ngram_sizes:
        n_trailing = np.minimum(np.diff(bounds), n - 1)
        start_mask[arrays.concat_ranges(bounds[1:] - n_trailing, n_trailing)] = False
        start_mask[start_mask.copy()] = arrays.duplicate_mask(
            _window_hashes(hashes, bounds, start_mask, n)
        )
        is_covered = start_mask.copy()
        for shift in range(1, n):
            is_covered[shift:] |= start_mask[:-shift]
        yield n, is_covered


def _window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, start_mask: np.ndarray, n: int
) -> np.ndarray:
    """Compute the rolling hash of the n-gram at each position in `start_mask`, seeded with the text's index."""
    keys = np.empty(np.count_nonzero(start_mask), np.uint64)
    offset = 0
    for chunk in arrays.steps(len(hashes)):
        starts = np.flatnonzero(start_mask[chunk])
        chunk_keys = keys[offset : offset + len(starts)]
        offset = offset + len(starts)
        chunk_keys[:] = arrays.mix64(
            arrays.offsets_to_segment_ids(bounds.clip(chunk.start, chunk.stop))[starts]
        )
        for shift in range(n):
            chunk_keys *= arrays.BASE
            chunk_keys += hashes[chunk.start + shift :][starts]
    return keys


def _compute_line_metrics(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    bounds, hashes, char_counts = arrays.measure_runs(
        data, offsets, _is_not_newline, arrays.span_hashes, _word_chars
    )
    keys = _window_hashes(hashes, bounds, np.ones(len(hashes), bool), 1)
    first_idx = [
        chunk.start + np.unique(keys[chunk], return_index=True)[1]
        for chunk in arrays.steps(len(keys))
    ]
    first_idx = np.concatenate([np.zeros(0, int), *first_idx])
    is_duplicate = char_counts > 0
    is_duplicate[first_idx[np.unique(keys[first_idx], return_index=True)[1]]] = False
    return {
        "n_lines": arrays.sums(char_counts > 0, bounds),
        "n_dup_lines": arrays.sums(is_duplicate, bounds),
        "dup_line_chars": arrays.sums(char_counts * is_duplicate, bounds),
    }


def _is_not_newline(data: np.ndarray) -> np.ndarray:
    return data != ord("\n")
