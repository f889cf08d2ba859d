import random
from collections import Counter

import pytest

from tarmac.llm import decontamination
from tarmac.llm.decontamination import SeedScheme, drop_contaminated, find_overlaps
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edited, prose
from tests.support import rows_of


def benchmark(spark, items):
    return create_local_dataframe(
        spark, list(enumerate(items)), "item_id long, text string"
    )


def reference_overlap_span(text, item):
    doc_words = (text or "").split()
    item_words = (item or "").split()
    window_size, max_mismatches = (
        (13, 2)
        if len(item_words) >= 13
        else (len(item_words), int(len(item_words) >= 7))
    )
    starts = [
        i
        for i in range(len(doc_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
        if window_size
        and sum(
            x != y
            for x, y in zip(
                doc_words[i : i + window_size],
                item_words[j : j + window_size],
                strict=True,
            )
        )
        <= max_mismatches
    ]
    return (min(starts), max(starts) + window_size) if starts else None


@pytest.mark.parametrize(
    "max_contexts",
    [decontamination.MAX_CONTEXTS, 1],
    ids=["plain_seeds", "refined_seeds"],
)
def test_overlaps_match_reference(spark, monkeypatch, max_contexts):
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", max_contexts)
    rng = random.Random(7)
    items = [prose(rng, size) for size in (4, 6, 7, 8, 12, 13, 13, 20, 30)]
    items += [edited(rng, item, 1) for item in items] + [
        f"{items[5]} {prose(rng, 4)}",
        f"{items[7]} {items[5]}",
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        passage = edited(rng, rng.choice(items), rng.randrange(5))
        texts.append(
            f"{prose(rng, rng.randrange(8))} {passage} {prose(rng, rng.randrange(8))}".strip()
        )
    items += [None, "", items[6], "x"]
    texts.append(" ".join(items[3:9]))
    pairs = (
        (d, i, reference_overlap_span(text, item))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    )
    expected = [(doc_id, item_id, *span) for doc_id, item_id, span in pairs if span]
    assert len(expected) > 40
    overlaps = find_overlaps(documents(spark, texts), benchmark(spark, items))
    assert rows_of(overlaps.by_item()) == expected
    assert dict(rows_of(overlaps.item_counts())) == Counter(
        doc_id for doc_id, *_ in expected
    )


def test_detects_overlaps_across_unicode_variants(spark):
    items = [
        "It's the miller's first cafe - and no one's sure that it will last",
        "Été à Noël",
        "東京は日本の首都です",
    ]
    texts = [
        items[0].replace("'", "\u2019"),
        items[0].replace(" ", "\xa0"),
        "\u201c"
        + items[0].replace(" - ", "\u2014").replace(" ", "\u2009")
        + "\u201d\u2026",
        items[0].replace("fi", "\ufb01").replace("ll", "l\xadl").replace("t", "\uff54"),
        "«E\u0301TÉ À NOËL»",
        "彼は「東京は日本の首都です」と言った",
        "Ete a Noel, 東京の天気",
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark(spark, items)
    ).by_item()
    assert rows_of(overlaps_df.select("doc_id", "item_id")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 2),
    ]


def test_shared_preamble_does_not_cause_join_explosion(spark, monkeypatch):
    rng = random.Random(9)
    candidate_dfs = []
    original_with_overlap = decontamination._with_overlap
    monkeypatch.setattr(
        decontamination,
        "_with_overlap",
        lambda *args: candidate_dfs.append(args[0]) or original_with_overlap(*args),
    )
    preamble = prose(rng, 20)
    items = [f"{preamble} {prose(rng, 15)}" for _ in range(400)]
    texts = [*items[:50], *(f"{preamble} {prose(rng, 15)}" for _ in range(50))]
    overlaps = find_overlaps(documents(spark, texts), benchmark(spark, items))
    assert rows_of(overlaps.item_counts()) == [
        (doc_id, len(items)) for doc_id in range(len(texts))
    ]
    assert overlaps.by_set.count() < 3 * len(texts)
    # Each text has 56 seeds. The 10 at the end of the preamble would join with every item, so each is
    # expanded into 126 refined seeds instead.
    assert candidate_dfs[0].count() <= (56 + 10 * 126) * len(texts)


def test_drop_contaminated_ignores_case_and_punctuation_and_keeps_clean_rows(spark):
    rng = random.Random(8)
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    uppercase_text = item.upper().replace(" ", ",\n")
    long_text = f"{prose(rng, 300_000)} {item}"
    texts = [uppercase_text, prose(rng, 99), item, prose(rng, 99), None, long_text]
    docs_df = documents(spark, texts, [1, 2, None, None, 3, 4])
    clean_df = drop_contaminated(docs_df, benchmark(spark, [item]))
    assert clean_df.columns == docs_df.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (2, texts[1]),
        (None, texts[3]),
        (3, None),
    }


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, ["a b c d e f g h i"])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("########",))
