import random
import re
from collections import Counter

from tarmac.llm.repetition import filter_by_quality, measure_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
)


def find_repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_ngram_positions(words, 3))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
        **{
            f"dup_{n}gram_chars": sum(
                len(words[i]) for i in find_repeated_ngram_positions(words, n)
            )
            for n in (3, 4, 5, 7, 10)
        },
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "#", "w" * 40, " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)),
    ]
    texts.append(prose(rng, 300_000, vocabulary=200))
    metrics = collect_by_id(
        documents(spark, texts).select(
            "doc_id", measure_quality("text").alias("quality")
        )
    )
    for doc_id, text in enumerate(texts):
        expected = reference_repetition_metrics(text)
        assert {name: metrics[doc_id]["quality"][name] for name in expected} == expected


def test_keeps_prose_and_rejects_repetitive_symbol_heavy_and_short_texts(spark):
    rng = random.Random(2)
    lines = [prose(rng, 20) for _ in range(9)]
    high_quality = ["\n".join(lines), "\n".join([*lines, lines[0]])]
    low_quality = [
        " ".join([lines[0]] * 5),
        " | ".join(prose(rng, 80).split()),
        prose(rng, 49),
        None,
    ]
    low_quality.append("\n".join([*lines[:3], *["ww" * 30] * 9]))
    docs_df = documents(spark, high_quality + low_quality)
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_by_id(filtered_df)) == [0, 1]


def test_filters_rows_independently_and_handles_empty_input(spark):
    text = prose(random.Random(3), 60)
    assert filter_by_quality(documents(spark, [text] * 3, [1, 1, None])).count() == 3
    assert filter_by_quality(documents(spark, [])).count() == 0
