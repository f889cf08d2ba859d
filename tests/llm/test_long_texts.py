"""Tests for multi-megabyte texts, which the operators process in slices."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tarmac.llm import (
    arrays,
    bpe,
    lm_scoring,
    near_duplicates,
    repeated_spans,
    repetition,
    spaced_seeds,
)
from tests.llm import test_lm_scoring, test_near_duplicates, test_repetition
from tests.llm.corpus import collect_by_id, documents, edited, prose
from tests.support import rows_of

TEXT_SIZE = 16 << 20

# The text-processing step that each operator's tasks run on a record batch.
TEXT_PROCESSORS = {
    "quality": lambda batch: repetition._compute_text_metrics(
        batch["text"], [3, 4, 5, 7, 10]
    ),
    "shingles": lambda batch: near_duplicates._compute_sketches(
        batch, near_duplicates.SimilaritySettings(coordinates=4)
    ),
    "seeds": lambda batch: list(spaced_seeds._read_word_hashes([batch])),
    "bpe_words": lambda batch: bpe._pretokenize_block(batch["text"], []),
    "lm_tokens": lm_scoring._tokenise,
    "anchors": lambda batch: repeated_spans._index(batch["text"], 200),
}


@pytest.fixture
def tiny_parts(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 700)
    monkeypatch.setattr(arrays, "SLICE_ITEMS", 90)
    monkeypatch.setattr(arrays.slices, "__defaults__", (700,))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(31)
    lines = [prose(rng, rng.randint(1, 30), vocabulary=60) for _ in range(150)]
    long_text = "\n".join(rng.choices(lines, k=200))
    return [
        long_text,
        edited(rng, long_text, 9),
        "short one",
        f"{'x' * 3_000} {long_text[:4_000]}",
        prose(rng, 2_000),
    ]


@pytest.mark.parametrize("reader", TEXT_PROCESSORS)
@pytest.mark.parametrize(
    "unit",
    ["a", "to be ", prose(random.Random(30), 100_000)],
    ids=["letter", "words", "prose"],
)
def test_peak_memory_is_a_bounded_multiple_of_text_size(reader, unit):
    text = (unit * (TEXT_SIZE // len(unit) + 1))[:TEXT_SIZE]
    batch = pa.record_batch(
        {"doc_id": [1], "id": [1], "text": [text], "in_target": [True]}
    )
    tracemalloc.start()
    try:
        TEXT_PROCESSORS[reader](batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 * TEXT_SIZE


def test_quality_metrics_are_independent_of_slice_size(spark, tiny_parts, texts):
    metrics = collect_by_id(
        documents(spark, texts).select(
            "doc_id", repetition.measure_quality("text").alias("quality")
        )
    )
    for doc_id, text in enumerate(texts):
        assert (
            test_repetition.reference_repetition_metrics(text).items()
            <= metrics[doc_id]["quality"].items()
        )


def test_shingles_span_slice_boundaries(spark, tiny_parts, texts):
    shingle_counts = [len(test_near_duplicates.shingles(text, 5)) for text in texts]
    roots = [0, 0, 2, 3, 4]
    result_df = near_duplicates.find_near_duplicates(documents(spark, texts))
    assert rows_of(result_df.drop("kept")) == list(
        zip(range(len(texts)), shingle_counts, roots, strict=True)
    )


def test_losses_are_independent_of_slice_size(spark, tiny_parts, texts):
    scores = collect_by_id(
        lm_scoring.score_documents(
            documents(spark, [*texts, texts[0]]), col("doc_id") < 2
        )
    )
    for doc_id, expected in enumerate(
        test_lm_scoring.reference_losses([*texts, texts[0]], range(2))
    ):
        assert (
            scores[doc_id]["target_loss"],
            scores[doc_id]["background_loss"],
        ) == pytest.approx(expected)
