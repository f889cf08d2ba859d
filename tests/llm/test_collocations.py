import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import phrase_tree
from tarmac.llm.collocations import CollocationRules, find_collocations, score_phrases
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, prose
from tests.support import rows_of


def count_phrases(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", segment)
            for i in range(len(words)):
                counts.update(
                    (lang, *words[i : i + size])
                    for size in range(min(max_words, len(words) - i) + 1)
                )
    return counts


def reference_collocations(rows, rules):
    counts = count_phrases(rows, rules.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= rules.min_count
    }
    fragments = {
        subphrase
        for (lang, *words), count in candidates.items()
        for size in range(2, len(words))
        for subphrase in (
            (lang, *words[i : i + size]) for i in range(len(words) - size + 1)
        )
        if 100 * count >= rules.fragment_percent * counts[subphrase]
    }
    rows_by_lang = {}
    for lang, *words in candidates.keys() - fragments:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda pair, count=count: 2_000_000 * count // sum(pair)
        )
        row = (
            " ".join(words),
            count,
            left,
            right,
            counts[lang,],
            2_000_000 * count // (left + right),
        )
        rows_by_lang.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, *row)
        for lang, lang_rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[5], -row[1], row[0].encode()))[
                : rules.top
            ],
            1,
        )
    )


def table(spark, rows):
    schema = "lang string, text string, phrase string, count long, group long"
    return create_local_dataframe(
        spark, [(*row, "clash", -1, -1) for row in rows], schema
    ).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    separators = [
        " ",
        " ",
        "  ",
        "\t",
        ". ",
        ",",
        "\n",
        "\r\n",
        " ; ",
        "\x0b",
        "\xa0",
        " NEW York ",
        " É é ",
    ]
    texts = [
        "".join(
            prose(rng, rng.randint(1, 6), 9) + rng.choice(separators) for _ in range(30)
        )
        for _ in range(120)
    ]
    rows = [
        (rng.choice(["en", "en", "fr", "", "a b\n", "und", None]), text)
        for text in texts
    ]
    rows += [("en", text) for text in EDGE_CASE_TEXTS] * 3
    return [
        *rows,
        ("en", "la " * 3_000),
        ("long", prose(rng, 20_000, 6)),
        ("silent", "..."),
        ("rare", "one two"),
    ]


@pytest.mark.parametrize(
    "budget, block_bytes",
    [(phrase_tree.SUFFIX_BUDGET, phrase_tree.BLOCK_BYTES), (150, 1_000)],
)
def test_counts_are_exact_regardless_of_budget_and_block_size(
    spark, corpus, budget, block_bytes
):
    counts_df = phrase_tree.count_phrases(
        table(spark, corpus), min_count=3, budget=budget, block_bytes=block_bytes
    )
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, *words), n in count_phrases(corpus).items()
    ]
    assert rows_of(counts_df) == sorted(
        row for row in expected if row[3] >= 3 or not row[2]
    )


def test_extends_prefix_of_high_frequency_word(spark):
    rows = [
        ("en", " ".join(f"the w{i}x{doc_id}" for i in range(100)))
        for doc_id in range(50)
    ]
    plan = phrase_tree.plan_prefixes(table(spark, rows), max_words=4, budget=500)
    assert len(plan.levels) == 2
    assert np.count_nonzero(plan.levels[0][1] == 0) == 1
    assert 20 <= plan.n_groups <= 24


def test_no_group_exceeds_the_budget():
    counts = np.random.default_rng(3).zipf(1.6, 4_096).clip(max=5_000)
    first_group_ids, n_splits = (
        phrase_tree.PrefixPlan(len(counts))
        .with_level(counts, 300, is_last=True)
        .levels[0]
    )
    assert np.bincount(first_group_ids, counts / n_splits).max() <= 300
    assert n_splits.max() == 17


@pytest.mark.parametrize(
    "rules", [CollocationRules(min_count=3, top=60), CollocationRules(2, 1, 80, 10**6)]
)
def test_collocations_match_reference(spark, corpus, rules):
    assert rows_of(
        find_collocations(table(spark, corpus), rules)
    ) == reference_collocations(corpus, rules)


def test_drops_fragments_at_exact_threshold_and_breaks_ties_by_byte_order(spark):
    rows = (
        [("en", "a b c")] * 4
        + [("en", "a b"), ("en", "b c"), ("en", "b c")]
        + [("en", "é x. z y")] * 3
    )
    assert rows_of(
        find_collocations(table(spark, rows), CollocationRules(min_count=3))
    ) == [
        ("en", 1, "z y", 3, 3, 3, 30, 1_000_000),
        ("en", 2, "é x", 3, 3, 3, 30, 1_000_000),
        ("en", 3, "b c", 6, 7, 6, 30, 923_076),
        ("en", 4, "a b c", 4, 5, 6, 30, 727_272),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 2**61 + 1
    left = 2**62 + 3
    right = 2**62 + 2**61
    counts = [
        ("en", "", 0, 2**63 - 1),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, count),
    ]
    counts = create_local_dataframe(
        spark, counts, "lang string, phrase string, n_words int, count long"
    )
    expected = (
        "en",
        "x y",
        count,
        left,
        right,
        2**63 - 1,
        2_000_000 * count // (left + right),
    )
    assert rows_of(score_phrases(counts, CollocationRules())) == [expected]


def test_empty_table(spark):
    assert find_collocations(table(spark, [])).count() == 0
