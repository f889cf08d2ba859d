import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tarmac.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lower_ascii,
    prose,
    split_words,
)

END, UNKNOWN = ("end",), ("unknown",)


def reference_losses(texts, target_indices):
    """Return the (target, background) loss for each text."""
    doc_words = [split_words(lower_ascii(text or "")) for text in texts]
    vocabulary = {
        word
        for word, n in Counter(
            word for i in target_indices for word in doc_words[i]
        ).items()
        if n >= 2
    }
    tokens = [
        [END, *(word if word in vocabulary else UNKNOWN for word in words), END]
        for words in doc_words
    ]
    bigrams = [
        list(zip(doc_tokens, doc_tokens[1:], strict=False)) for doc_tokens in tokens
    ]

    def compute_losses(train_indices):
        bigram_counts = Counter(pair for i in train_indices for pair in bigrams[i])
        word_counts = Counter(word for i in train_indices for _, word in bigrams[i])
        total = word_counts.total()
        for i, doc_bigrams in enumerate(bigrams):
            n_copies = sum(doc_words[j] == doc_words[i] for j in train_indices)
            bits = 0.0
            for prev, word in doc_bigrams:
                p_unigram = (word_counts[word] - n_copies + 1) / (
                    total - n_copies + len(vocabulary) + 2
                )
                p_bigram = (
                    (bigram_counts[prev, word] - n_copies)
                    / (word_counts[prev] - n_copies)
                    if word_counts[prev] > n_copies
                    else p_unigram
                )
                bits -= math.log2(0.4 * p_bigram + 0.6 * p_unigram)
            yield bits / len(doc_bigrams)

    return list(
        zip(
            compute_losses(target_indices),
            compute_losses(range(len(texts))),
            strict=True,
        )
    )


@pytest.mark.parametrize("targets", [0, 40])
def test_losses_match_reference(spark, targets):
    rng = random.Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(60), vocabulary=300) for _ in range(100)),
    ]
    texts += [
        texts[20],
        texts[20].upper(),
        texts[60],
        " ".join(reversed(texts[60].split())),
    ]
    scores = collect_by_id(
        score_documents(
            documents(spark, texts), col("doc_id") < targets, block_bytes=4_000
        )
    )
    for doc_id, expected in enumerate(reference_losses(texts, range(targets))):
        assert (
            scores[doc_id]["target_loss"],
            scores[doc_id]["background_loss"],
        ) == pytest.approx(expected)


def test_held_out_target_text_ranks_first(spark):
    rng = random.Random(18)
    texts = [prose(rng, 200, vocabulary=60) for _ in range(60)] + [
        prose(rng, 200, vocabulary=900) for _ in range(60)
    ]
    scores = collect_by_id(score_documents(documents(spark, texts), col("doc_id") < 30))
    differences = [scores[doc_id]["loss_difference"] for doc_id in range(len(texts))]
    assert max(differences[30:60]) < min(differences[60:])


def test_heavily_duplicated_target_text_still_ranks_above_background(spark):
    rng = random.Random(20)
    texts = [prose(rng, 200, vocabulary=60) for _ in range(60)] + [
        prose(rng, 200, vocabulary=900) for _ in range(60)
    ]
    texts += [texts[45]] * 60
    scores = collect_by_id(
        score_documents(documents(spark, texts), col("doc_id") < 30, block_bytes=20_000)
    )
    differences = [scores[doc_id]["loss_difference"] for doc_id in range(len(texts))]
    assert differences[120:] == pytest.approx([differences[45]] * 60)
    assert differences[45] < min(differences[60:120])


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    scores = score_documents(
        documents(spark, ["a b"] * 3, [1, 1, None]), col("doc_id") == 1
    ).collect()
    assert sorted((row.doc_id or 0, row.in_target) for row in scores) == [
        (0, False),
        (1, True),
        (1, True),
    ]
    assert score_documents(documents(spark, []), lit(True)).count() == 0
