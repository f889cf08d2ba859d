import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import bpe, token_pairs
from tarmac.llm.alignment import TokenAligner
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import rows_of


@cache
def libraries():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / bpe.DEFAULT_TOKENIZER))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(tokenizer_dir / token_pairs.DEFAULT_PIECE_MODEL)
    )


def plain_alignment(text):
    """Align the whole text byte by byte and return both tokenizers' ids, the links and the group end offsets."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(" " + (text or ""), add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids), strict=True)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    token_sizes = list(map(len, a_encoding.tokens)), list(map(len, pieces))
    byte_to_token = (
        [i for i, size in enumerate(sizes) for _ in range(size)]
        for sizes in token_sizes
    )
    ends_a, ends_b = (
        {end: count for count, end in enumerate(accumulate(sizes), 1)}
        for sizes in token_sizes
    )
    group_ends = [
        (count, ends_b[end]) for end, count in ends_a.items() if end in ends_b
    ]
    return (
        a_encoding.ids,
        b_ids,
        sorted(set(zip(*byte_to_token, strict=True))),
        group_ends,
    )


def reference_alignment(texts):
    """Return the expected per-document statistics and token pair table."""
    alignments = list(map(plain_alignment, texts))
    pairs_by_doc = [
        [(a_ids[i], b_ids[j]) for i, j in links]
        for a_ids, b_ids, links, _ in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs))
    max_counts = Counter()
    rows = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (a_ids, b_ids, links, group_ends), doc_pairs in zip(
        alignments, pairs_by_doc, strict=True
    ):
        groups = (
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in zip([(0, 0), *group_ends], group_ends, strict=False)
        )
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best_links = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs)
        digest = serialised and hashlib.sha256(serialised.encode()).hexdigest()
        rows.append(
            (
                len(a_ids),
                len(b_ids),
                len(group_ends),
                len(links),
                n_best_links,
                sum(map(counts.get, doc_pairs)),
                digest,
            )
        )
    return rows, sorted(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(spark)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x85",
        "\x1c",
        "'s",
        "'",
        "word",
        "é",
        "à",
        "12",
        ".",
    ]
    fragments += [
        "日本",
        "😀",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\ufffd",
        "ﬁ",
        "e\u0301",
        "\r",
        "\x00",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)
    ]
    long_text = prose(rng, 60_000)
    return [
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        " a",
        "a \u2581 b",
        *random_texts,
        long_text,
        f"{long_text} \u2581",
        prose(rng, 300),
    ]


def test_links_and_groups_match_bytewise_reference(spark, aligner, texts):
    alignments = collect_by_id(aligner.align(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        row = alignments[doc_id]
        links = list(zip(row["link_a"], row["link_b"], strict=True))
        group_ends = list(zip(row["group_a_ends"], row["group_b_ends"], strict=True))
        assert (row["a_ids"], row["b_ids"], links, group_ends) == plain_alignment(
            text
        ), repr(text)[:200]


@pytest.mark.parametrize("block_bytes", [1 << 24, 4_000])
def test_corpus_statistics_match_reference(spark, aligner, texts, block_bytes):
    result, (expected_rows, expected_pairs) = aligner.align_corpus(
        documents(spark, texts), block_bytes=block_bytes
    ), reference_alignment(texts)
    assert rows_of(result.documents) == [
        (doc_id, *row) for doc_id, row in enumerate(expected_rows)
    ]
    assert rows_of(result.pairs) == expected_pairs


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark, aligner):
    result_df = aligner.align_corpus(
        documents(spark, ["the the"] * 3, [7, 7, None])
    ).documents
    assert [row[:-1] for row in rows_of(result_df)] == [
        (doc_id, 2, 2, 2, 2, 2, 6) for doc_id in (None, 7, 7)
    ]


@pytest.mark.parametrize("blank", [[], [None, "", "\u2581"]])
def test_tables_without_tokens(spark, aligner, blank):
    result = aligner.align_corpus(documents(spark, blank))
    assert rows_of(result.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(len(blank))
    ]
    assert result.pairs.count() == 0
    assert aligner.align(documents(spark, blank)).filter(
        "size(a_ids) = 0"
    ).count() == len(blank)
