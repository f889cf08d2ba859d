import os
import random
import unicodedata
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tarmac.llm.bpe import DEFAULT_TOKENIZER, ByteLevelBpe
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteLevelBpe(spark)


def test_encode_matches_reference_tokenizer_and_round_trips(spark, bpe, library):
    rng = random.Random(15)
    fragments = [
        *" \n\t\r'!1aé \u0085\x1c　²😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)),
    ]
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    for is_assigned in (True, False):
        selected_chars = (
            char
            for char in characters
            if (unicodedata.category(char) != "Cn") == is_assigned
        )
        texts.append("".join(f"a{char}'s {char}1{char}." for char in selected_chars))
    texts.append(prose(rng, 60_000))
    encoded_df = bpe.encode(documents(spark, texts), block_bytes=20_000)
    rows = collect_by_id(encoded_df.withColumn("text", bpe.decode("token_ids")))
    for doc_id, text in enumerate(texts):
        ids_match = (
            rows[doc_id]["token_ids"]
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert ids_match and rows[doc_id]["text"] == (text or ""), doc_id


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, bpe, library):
    rng = random.Random(16)
    id_lists = [
        [rng.randrange(limit) for _ in range(20)] for limit in (256, 60_000) * 100
    ] + [[50_256], []]
    ids_df = create_local_dataframe(
        spark,
        list(enumerate([*id_lists, None, [None, -1]])),
        "doc_id long, ids array<int>",
    )
    decoded = collect_by_id(ids_df.select("doc_id", bpe.decode("ids").alias("text")))
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
    ]
    assert [decoded[doc_id]["text"] for doc_id in range(len(expected))] == expected


def test_encode_handles_duplicates_nulls_and_empty_input(spark, bpe):
    encoded = bpe.encode(documents(spark, ["a", "a", "a"], [1, 1, None])).collect()
    assert sorted((row.doc_id or 0, row.token_ids) for row in encoded) == [
        (0, [64]),
        (1, [64]),
        (1, [64]),
    ]
    assert [
        row.token_ids for row in bpe.encode(documents(spark, [None])).collect()
    ] == [[]]
    assert bpe.encode(documents(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="only byte-level"):
        ByteLevelBpe(spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
