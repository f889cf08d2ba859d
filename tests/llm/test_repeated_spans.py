import os
import random
import re
from collections import Counter

import pytest

from tarmac.llm import loser_tree
from tarmac.llm.repeated_spans import remove_repeated_spans, summarise
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, edited, prose


def reference_repeated_spans(texts, min_bytes):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[data[i : i + min_bytes]] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield len(data), spans, bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )


def build_corpus():
    rng = random.Random(20)
    passage = prose(rng, 300)
    long_text = prose(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[60_000:70_000],
        "ab" * 101,
        "cd" * 100,
        "\0" * 201,
    ]
    texts += [edited(rng, passage, 6) for _ in range(20)]
    for _ in range(150):
        start = rng.randrange(len(passage))
        prefix = prose(rng, rng.randrange(40))
        texts.append(
            prefix + passage[start : start + rng.randrange(150, 260)] + prose(rng, 9)
        )
    texts += ["".join(rng.choices("\0a", k=rng.randrange(300))) for _ in range(40)]
    for period in (1, 2, 7, 31, 90, 170, 260):
        pattern = "".join(rng.choices("mnopq", k=period))
        periodic = (pattern * 900)[: rng.randrange(190 + period, 900)]
        texts += [
            f"<{periodic}>",
            periodic[:200],
            periodic[:199],
            f"{periodic[:330]}!{periodic[331:]}".upper(),
        ]
    boundary_text = "".join(rng.choices("xyz", k=399))
    return [
        *texts,
        f"1{boundary_text[:200]}2",
        f"3{boundary_text[:200]}4",
        f"5{boundary_text[200:]}6",
        f"7{boundary_text[200:]}8",
    ]


@pytest.mark.parametrize(
    ("size", "hot_anchor"), [(200, 100_000), (200, 5), (15, 100_000), (40, 3)]
)
def test_removal_matches_reference(spark, size, hot_anchor):
    texts = build_corpus()
    rows = collect_by_id(
        remove_repeated_spans(
            documents(spark, texts),
            min_bytes=size,
            hot_anchor=hot_anchor,
            block_bytes=20_000,
        )
    )
    for doc_id, expected in enumerate(reference_repeated_spans(texts, size)):
        assert tuple(rows[doc_id].values())[1:] == expected, doc_id


def test_matches_respect_document_boundaries_and_include_duplicate_rows(spark):
    rng = random.Random(21)
    text, duplicate = ("".join(rng.choices("abcdef", k=300)) for _ in range(2))
    docs_df = documents(
        spark,
        [text[:150], text[150:], text, duplicate, duplicate],
        [1, 2, None, 4, 4],
        partitions=1,
    )
    rows = summarise(remove_repeated_spans(docs_df)).collect()
    assert sorted((row.doc_id or 0, row.n_removed, row.n_spans) for row in rows) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
        (4, 300, 1),
        (4, 300, 1),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert [
        row.kept for row in remove_repeated_spans(documents(spark, texts)).collect()
    ] == [b""] * len(texts)


def test_loser_tree_sorts_and_reports_common_prefixes():
    rng = random.Random(22)
    for n_runs in [*range(10)] * 20:
        sizes = [rng.randrange(9) for _ in range(n_runs)]
        runs = [
            sorted(bytes(rng.choices(b"\0ab", k=rng.randrange(7))) for _ in range(size))
            for size in sizes
        ]
        iterators = list(map(iter, runs))
        previous = b""
        merged = []
        for run_idx, prefix_length in loser_tree.merge(
            list(map(loser_tree.front_code, runs))
        ):
            merged.append(next(iterators[run_idx]))
            assert prefix_length == len(os.path.commonprefix([previous, merged[-1]]))
            previous = merged[-1]
        assert merged == sorted(string for run in runs for string in run)
