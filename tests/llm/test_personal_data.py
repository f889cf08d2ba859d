"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import random
import re
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import personal_data, tagger
from tarmac.llm.personal_data_examples import generate_synthetic_examples
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    return personal_data.fit_tagger_to_corpus(
        documents(spark, [*EDGE_CASE_TEXTS, *(prose(rng, 99) for _ in range(200))])
    )


def found(spark, model, texts):
    rows = collect_by_id(
        documents(spark, texts).withColumn(
            "spans", personal_data.find_personal_data("text", model)
        )
    )
    return [
        [tuple(span.values()) for span in rows[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(
                digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
                for i, digit in enumerate(digits)
            )
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if is_valid[kind]:
                yield kind, *match.span()


def test_base_spans_match_reference_patterns():
    rng = random.Random(10)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "1",
        "25",
        "007",
        "256",
        "4111",
        " ",
        "-",
        "+",
        "(",
        "é",
        "b.c",
        "1.2.3",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(5_000)] + [
        "4111 1111 1111 1111",
        "a@b.c_d@e.f",
    ]
    assert {kind for text in texts for kind, *_ in reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )
    assert all(
        personal_data.find_base_spans(text) == list(reference_spans(text))
        for text in texts
    )
    assert (
        personal_data.find_base_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1")
        == []
    )


def test_held_out_accuracy(spark, model):
    rng = random.Random(11)
    texts, labels = zip(
        *generate_synthetic_examples([prose(rng, 99) for _ in range(50)], 600, seed=12),
        strict=True,
    )
    true_positives = n_expected = false_positives = 0
    for true_spans, spans in zip(labels, found(spark, model, texts), strict=True):
        predicted_positions = {
            i for _, start, end, _ in spans for i in range(start, end)
        }
        true_positions = {i for _, start, end in true_spans for i in range(start, end)}
        n_expected = n_expected + len(true_spans)
        true_positives = true_positives + sum(
            predicted_positions >= set(range(a, b)) for _, a, b in true_spans
        )
        false_positives += sum(
            true_positions.isdisjoint(range(start, end))
            for _, start, end, is_base in spans
            if not is_base
        )
    assert true_positives >= 0.95 * n_expected
    assert false_positives <= 0.01 * n_expected


def test_spans_cross_windows_and_use_code_point_offsets(spark, model):
    key = "3f9a0c1b7e6d5a4f2c8b9e0d1a7f6c5b4e3d2a19"
    prefixes = [
        ("é😀 word " * 9_000)[:size] + " "
        for size in (*range(tagger.CORE - 45, tagger.CORE + 2, 5), 70_000)
    ]
    expected = [
        [("secret", len(prefix), len(prefix) + 40, False)] for prefix in prefixes
    ]
    assert (
        found(spark, model, [f"{prefix}{key} and so on" for prefix in prefixes])
        == expected
    )


def test_masking_preserves_non_pii_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "Write to jo.12@mail.example.com or call (555) 010-4477 before 2031.",
    ]
    masked = collect_by_id(
        documents(spark, texts).select(
            "doc_id", personal_data.mask_personal_data("text", model).alias("t")
        )
    )
    expected = [*EDGE_CASE_TEXTS, "Write to [EMAIL] or call [PHONE] before 2031."]
    assert [masked[doc_id]["t"] for doc_id in range(len(texts))] == expected


class MatchAllTagger:
    """Stub tagger that labels every character as one kind and counts the characters it receives."""

    def __init__(self, kind):
        self.number = 1 + personal_data.KINDS.index(kind)
        self.read = 0

    def tag(self, symbols, bounds):
        self.read += len(symbols)
        return np.full(len(symbols), self.number, np.uint8)


def test_prefilter_sends_only_candidate_texts_to_tagger():
    model = MatchAllTagger("phone")
    phone = "555-010-4477"
    texts = pa.array(
        [
            "cut off",
            "In 2031 it cost 1,250.75, incomprehensibly.",
            phone,
            "",
            "é😀",
            phone,
        ]
    )[1:]
    assert list(personal_data._detect_spans(texts, model)) == [
        [],
        (phone_spans := [("phone", 0, 12, False)]),
        [],
        [],
        phone_spans,
    ]
    assert model.read == 2 * len(phone)


@pytest.mark.parametrize("kind", personal_data.KINDS)
def test_prefilter_has_no_false_negatives(kind):
    rng = random.Random(16)
    digits = list(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    minimal_texts = [
        "a@b.c",
        "é (AT) b [dot] c",
        "a[at]b.c",
        "1.2.3.4",
        "1.0002.3.4",
        "A::b:C:d",
        "1) 2.3-4 56789",
        "0" * 14,
    ]
    minimal_texts += [
        "+1 -- 2345 (( 67890",
        *(("x" * i + "7").ljust(16, "Q") for i in range(19)),
    ]
    texts = minimal_texts + [
        text
        for digit in digits
        for text in (digit * 9, ".".join(digit * 4), "x" * 16 + digit)
    ]
    for text in minimal_texts * 200:
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos]
            + rng.choice(["", *"aZ0٣ .:-(@\né"])
            + text[pos + rng.randrange(2) :]
        )
    expected = list(personal_data._tagged_spans(pa.array(texts), MatchAllTagger(kind)))
    assert any(not is_base for spans in expected for *_, is_base in spans)
    assert (
        list(personal_data._detect_spans(pa.array(texts), MatchAllTagger(kind)))
        == expected
    )


def test_training_accepts_labelled_rows_and_empty_tables(spark):
    config = personal_data.TrainingConfig(steps=2, examples=10)
    rows = [
        ("call 555-010-4477", [{"kind": "phone", "start": 5, "end": 17}]),
        (None, None),
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    models = [
        personal_data.fit_tagger(
            create_local_dataframe(spark, train_rows, schema), config
        )
        for train_rows in (rows, [])
    ]
    models.append(
        personal_data.fit_tagger_to_corpus(documents(spark, []), training=config)
    )
    assert all(np.isfinite(weight).all() for model in models for weight in model)
    assert found(spark, models[0], []) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    model = tagger.Tagger(
        *(weight.astype(float) for weight in tagger.init_tagger(3, 4, 3, seed=1))
    )
    symbols = rng.integers(48, 52, (7, 2))
    tags = rng.integers(3, size=(7, 2))
    for i, gradient in enumerate(tagger.loss_and_gradients(model, symbols, tags)[1]):
        direction, name = rng.normal(size=gradient.shape), model._fields[i]
        perturbed_models = (
            model._replace(**{name: model[i] + step * direction})
            for step in (1e-6, -1e-6)
        )
        loss_plus, loss_minus = (
            tagger.loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(14)
    for seed in range(30):
        model = tagger.init_tagger(3, 4, 3, seed)
        model = model._replace(
            readout=15 * model.readout,
            transitions=rng.uniform(-1, 1, (3, 3)).astype(np.float32),
        )
        symbols = rng.integers(32, 64, 6)
        window = np.full(tagger.CORE + 2 * tagger.MARGIN, tagger.PADDING)
        window[tagger.MARGIN :][:6] = symbols
        emissions = model.emissions(window[:, None])[0][tagger.MARGIN :, :, 0]
        paths = np.array(list(product(range(3), repeat=6)))
        padded = np.pad(paths, ((0, 0), (1, 1)))
        path_scores = emissions[np.arange(6), paths].sum(axis=1) + model.transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(axis=1)
        assert (
            model.tag(symbols, np.array([0, 6])).tolist()
            == paths[path_scores.argmax()].tolist()
        )


def test_decoding_is_independent_of_window_batch_size(monkeypatch):
    model = tagger.init_tagger(3, 4, 3, seed=2)
    model = model._replace(readout=40 * model.readout, bias=np.float32([[2], [0], [0]]))
    symbols = np.random.default_rng(15).integers(32, 127, 5_000)
    bounds = np.array([0, 900, 900, 5_000])
    batched_tags = model.tag(symbols, bounds)
    monkeypatch.setattr(tagger, "_WINDOWS_AT_ONCE", 1)
    assert 0 < np.count_nonzero(batched_tags) < len(symbols)
    assert model.tag(symbols, bounds).tolist() == batched_tags.tolist()
