"""Detect and mask personal data (PII) using regex patterns supplemented by a trained character-level tagger."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, substring, when

from tarmac.llm import arrays, tagger
from tarmac.llm.frames import collect_training_sample, sanitize_text
from tarmac.llm.personal_data_examples import Span, generate_synthetic_examples

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"

# The first two patterns consume a whole run even if the rest fails, and count as a match only if group 1 matches.
# No later start position within that run could succeed, and skipping them keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
# Minimal pattern that a predicted span must contain to be accepted as each kind.
_LOOSE_PATTERNS = {
    "email": re.compile(
        r"\w(?:@| ?[\[(]at[\])] ?)[\w-]++(?:\.| ?[\[(]dot[\])] ?)\w", re.IGNORECASE
    ),
    "ip": re.compile(
        r"\b(?:\d{1,3}\.){3}\d|\b(?:[0-9a-f]{1,4}::?){3}[0-9a-f]", re.IGNORECASE
    ),
    "card": re.compile(r"(?:\d[ -]?){14}"),
    "phone": re.compile(r"(?:\d[ ().-]{0,2}){9}"),
    "secret": re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*+\d)[A-Za-z0-9]{16}"),
}
# Every valid `_PATTERNS` match and every `_LOOSE_PATTERNS` match contains one of these, ignoring case, so a text
# matching none has no spans. Broaden these whenever those patterns are broadened. They use Arrow's RE2 syntax.
_PREFILTER_PATTERNS = (
    r"@|[\[(]at[\])]",
    r"\p{Nd}(?:\.\p{Nd}+){3}",
    r"[0-9a-f](?:::?[0-9a-f]+){3}",
    r"(?:\p{Nd}[ ().-]*){9}",
    # Sixteen alphanumeric characters, with one pattern per position of the first digit.
    *(rf"[a-z]{{{letters}}}[0-9][a-z0-9]{{{15 - letters}}}" for letters in range(16)),
    r"[a-z]{16}\p{Nd}",
)
_DIGIT = re.compile(r"[0-9]")
_TRAINING_WINDOW = 80
_TRAINING_WINDOWS = 40
_TRAINING_GAP = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger training settings. `max_rows` limits the number of rows collected for training.

    For synthetic examples, the first `background_chars` characters of each sampled row provide the surrounding text.
    """

    max_rows: int = 2_000
    background_chars: int = 1_000
    examples: int = 20_000
    steps: int = 1_600
    hidden: int = 16
    embedding: int = 10
    seed: int = 7


def fit_tagger(
    labelled_df: DataFrame, training: TrainingConfig | None = None
) -> tagger.Tagger:
    """Train on rows of `text` and `spans`, an array of (kind, start, end) in code points with kinds from `KINDS`.

    Uses at most `max_rows` rows, sampled by hash. Null texts and null arrays are treated as empty.
    """
    training = training or TrainingConfig()
    rows = collect_training_sample(
        labelled_df.select(sanitize_text("text").alias("text"), "spans"),
        training.max_rows,
    )
    return _fit(
        ((text, [tuple(span)[:3] for span in spans or []]) for text, spans in rows),
        training,
    )


def fit_tagger_to_corpus(
    docs: DataFrame, text_col: str = "text", training: TrainingConfig | None = None
) -> tagger.Tagger:
    """Train on an unlabelled corpus by injecting synthetic values into snippets from at most `max_rows` texts."""
    training = training or TrainingConfig()
    snippets_df = docs.select(
        sanitize_text(substring(text_col, 1, training.background_chars)).alias("text")
    )
    backgrounds = [
        row.text for row in collect_training_sample(snippets_df, training.max_rows)
    ]
    return _fit(
        generate_synthetic_examples(backgrounds, training.examples, training.seed),
        training,
    )


def find_personal_data(text: str | Column, model: tagger.Tagger) -> Column:
    """Return PII spans as `SPANS_TYPE`, with end-exclusive code point offsets, sorted by start and then kind.

    `base` spans are the leftmost non-overlapping regex matches of each kind: an email address, an IPv4 address
    with octets up to 255, 14 to 19 digits that pass the Luhn check, or a plus sign followed by 10 to 15 digits.
    The tagger adds spans for predictions beyond those matches that satisfy a kind's loose pattern, and scans in
    full every text that could contain one. A null or empty text has no spans. Rows are processed independently
    and without truncation, so duplicate rows get the same spans and other columns have no effect.
    """

    def detect_slice(texts: pa.Array) -> pa.Array:
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
        return pa.array(list(_detect_spans(texts, model)), pa.list_(pa.struct(fields)))

    @arrow_udf(SPANS_TYPE)
    def personal_data(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(detect_slice, texts)

    return personal_data(sanitize_text(text))


def mask_personal_data(text: str | Column, model: tagger.Tagger) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`. Overlapping spans are merged; nulls are preserved."""

    def mask_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _detect_spans(texts, model)),
            pa.string(),
            size=len(texts),
        )

    @arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(mask_slice, texts)

    text = col(text) if isinstance(text, str) else text
    return when(text.isNotNull(), masked(sanitize_text(text)))


def find_base_spans(text: str) -> list[Span]:
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * bool(
        _DIGIT.search(text)
    )
    matches = (
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if match[1] and _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
            for padded in value.split(".")
        )
    digits = list(map(int, _DIGIT.findall(value)))
    if kind == "card":
        doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled_sum + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _fit(
    examples: Iterable[tuple[str, list[Span]]], training: TrainingConfig
) -> tagger.Tagger:
    """Train on windows sampled from the concatenated examples, separated by the padding used at text boundaries."""
    examples, rng = list(examples), np.random.default_rng(training.seed)
    offsets = arrays.sizes_to_offsets([len(text) for text, _ in examples])
    symbols = tagger.encode_symbols(
        *arrays.to_utf8_buffer(pa.array([text for text, _ in examples], pa.string()))
    )
    tags = np.zeros(len(symbols), np.uint8)
    for offset, (_, spans) in zip(offsets.tolist(), examples, strict=False):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 1 + KINDS.index(kind)
    pad_indices = np.append(
        np.zeros(_TRAINING_WINDOW, int), np.repeat(offsets[1:], _TRAINING_GAP)
    )
    symbols, tags = np.insert(symbols, pad_indices, tagger.PADDING), np.insert(
        tags, pad_indices, 0
    )

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        starts = rng.integers(
            len(symbols) - _TRAINING_WINDOW + 1, size=_TRAINING_WINDOWS
        )
        indices = starts + np.arange(_TRAINING_WINDOW)[:, None]
        return symbols[indices], tags[indices]

    start = tagger.init_tagger(
        1 + len(KINDS), training.hidden, training.embedding, training.seed
    )
    return tagger.train(start, sample_batch, training.steps)


def _detect_spans(
    texts: pa.Array, model: tagger.Tagger
) -> Iterator[list[tuple[str, int, int, bool]]]:
    """Yield each text's spans. Texts matching no `_PREFILTER_PATTERNS` cannot have any, so they skip the tagger."""
    candidate_mask = pc.match_substring_regex(
        texts, "|".join(_PREFILTER_PATTERNS), ignore_case=True
    )
    detected_spans = _tagged_spans(texts.filter(candidate_mask), model)
    return (
        next(detected_spans) if is_candidate else []
        for is_candidate in candidate_mask.to_pylist()
    )


def _tagged_spans(
    texts: pa.Array, model: tagger.Tagger
) -> Iterator[list[tuple[str, int, int, bool]]]:
    strings = texts.to_pylist()
    offsets = arrays.sizes_to_offsets(list(map(len, strings)))
    tags = model.tag(tagger.encode_symbols(*arrays.to_utf8_buffer(texts)), offsets)
    tagged_runs = arrays.find_runs(tags > 0, offsets)
    for i, text in enumerate(strings):
        base_spans = find_base_spans(text)
        spans = [(*span, True) for span in base_spans]
        run_slice = slice(*tagged_runs.bounds[i : i + 2])
        if run_slice.start < run_slice.stop:
            runs = (
                np.stack(
                    [tagged_runs.starts[run_slice], tagged_runs.ends[run_slice]], axis=1
                )
                - offsets[i]
            )
            spans += [
                (*span, False)
                for span in _extra_model_spans(
                    text, tags[offsets[i] :], runs.tolist(), base_spans
                )
            ]
        yield sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _extra_model_spans(
    text: str, tags: np.ndarray, runs: list[list[int]], base_spans: list[Span]
) -> Iterator[Span]:
    """Yield tagged runs as spans, expanded to word boundaries and labelled with the most likely kind.

    Overlap with base spans is trimmed from both ends, unless the remainder matches no candidate kind's loose pattern.
    """
    uncovered, cursor = np.ones(len(text), bool), 0
    for _, start, end in base_spans:
        uncovered[start:end] = False
    for start, end in runs:
        if end <= cursor:
            continue
        votes = np.bincount(tags[start:end], minlength=1 + len(KINDS))[1:]
        likely_kinds = [
            KINDS[tag]
            for tag in np.argsort(-votes, kind="stable")
            if 2 * votes[tag] >= votes.max()
        ]
        trimmed_range = _snap_to_word_boundaries(
            text, max(start, cursor), end, cursor, uncovered.__getitem__
        )
        ranges = [
            trimmed_range,
            _snap_to_word_boundaries(
                text, max(start, cursor), end, cursor, lambda _: True
            ),
        ]
        matches = (
            (kind, a, b)
            for a, b in ranges
            for kind in likely_kinds
            if _LOOSE_PATTERNS[kind].search(text[a:b])
        )
        if (span := next(matches, None)) and (
            span[1:] == trimmed_range or _DIGIT.search(text, *trimmed_range)
        ):
            yield span
        cursor = max(cursor, trimmed_range[1])


def _snap_to_word_boundaries(
    text: str, start: int, end: int, min_start: int, is_uncovered: Callable[[int], bool]
) -> tuple[int, int]:
    """Trim separators and already covered characters from both ends, then expand the range to whole words."""
    while start < end and not (
        is_uncovered(start) and (text[start].isalnum() or text[start] == "+")
    ):
        start += 1
    while start < end and not (is_uncovered(end - 1) and text[end - 1].isalnum()):
        end -= 1
    while (
        min_start < start < end
        and text[start - 1].isalnum()
        and is_uncovered(start - 1)
    ):
        start -= 1
    while start < end < len(text) and text[end].isalnum() and is_uncovered(end):
        end += 1
    has_open_paren = (
        start > min_start and text[start - 1] == "(" and ")" in text[start:end]
    )
    return start - has_open_paren, end


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
