import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import set_filters
from tarmac.llm.components import connected_components
from tarmac.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edited,
    lower_ascii,
    prose,
    split_words,
)


def shingles(text, n):
    words = split_words(lower_ascii(text or ""))
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if label == high else label for label in roots]
    return roots


def build_corpus():
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "X", "same SAME", "a b c d e f", "a b c d e", "É", "é"]
    frequent_text = prose(rng, 100)
    shared_prefix = prose(rng, 70)
    texts += [frequent_text] * 20 + [
        edited(rng, frequent_text, rng.randrange(9)) for _ in range(90)
    ]
    texts += [f"{shared_prefix} {prose(rng, rng.randrange(3, 25))}" for _ in range(60)]
    revision = prose(rng, 200)
    texts += [revision := edited(rng, revision, 4) for _ in range(25)]
    texts += [prose(rng, rng.randrange(1, 80)) for _ in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("words", "cell_members"), [(2, 2_048), (2, 16), (5, 16)])
def test_components_match_all_pairs_reference(spark, words, cell_members):
    texts = build_corpus()
    sets = [shingles(text, words) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    docs_df = documents(spark, texts)
    result_df = find_near_duplicates(
        docs_df,
        SimilaritySettings(words),
        cell_members=cell_members,
        block_bytes=30_000,
    )
    expected = [
        (len(sets[i]), root, root == i)
        for i, root in enumerate(reference_connected_components(len(sets), edges))
    ]
    assert [
        tuple(row.values())[1:] for _, row in sorted(collect_by_id(result_df).items())
    ] == expected


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    comparisons = spark.sparkContext.accumulator(0)
    original_similar = set_filters.Sets.similar

    def count_comparisons(sets, member, others):
        comparisons.add(len(others))
        return original_similar(sets, member, others)

    monkeypatch.setattr(set_filters.Sets, "similar", count_comparisons)
    template = prose(rng, 170)
    texts = [f"{template} {prose(rng, 30)}" for _ in range(20_000)]
    texts += [edited(rng, text, 2) for text in texts[:1_000]]
    results = collect_by_id(
        find_near_duplicates(
            documents(spark, texts, partitions=8), SimilaritySettings(2)
        )
    )
    assert [results[doc_id]["component_id"] for doc_id in range(len(texts))] == [
        *range(20_000),
        *range(1_000),
    ]
    assert 1_000 <= comparisons.value < 20 * len(texts)


def test_prefix_index_has_no_false_negatives():
    rng = random.Random(2)
    raw_sets = [
        set(rng.sample(range(14), rng.randint(4, 12))) | {100 + rng.randrange(150)}
        for _ in range(300)
    ]
    sets = set_filters.Sets.of(
        pa.array([np.uint64(sorted(values)).tobytes() for values in raw_sets]),
        Fraction(4, 5),
    )
    row_ids = np.arange(20, 300)
    index = set_filters.PrefixIndex(sets, range(20, 300))
    n_similar = 0
    for member in row_ids:
        others = row_ids[row_ids != member]
        is_similar = [
            5 * len(raw_sets[member] & raw_sets[other])
            >= 4 * len(raw_sets[member] | raw_sets[other])
            for other in others
        ]
        assert sets.similar(member, others).tolist() == is_similar
        assert index.may_match(member, others)[is_similar].all()
        n_similar += sum(is_similar)
    assert n_similar > 20


def test_deduplication_keeps_one_row_per_component_and_id(spark):
    rng = random.Random(5)
    first, second = prose(rng, 200), prose(rng, 200)
    texts = [first, edited(rng, first, 1), second, second, first, None, None]
    docs_df = documents(spark, texts, [7, 3, 4, 4, None, 8, 9])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        8,
        9,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_long_shuffled_paths(spark):
    nodes = random.Random(6).sample(range(300), 300)
    edges = [
        pair for i, pair in enumerate(zip(nodes, nodes[1:], strict=False)) if i != 199
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert [
        roots.get(node, node) for node in range(300)
    ] == reference_connected_components(300, edges)
