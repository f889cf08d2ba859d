"""Tests for the multi-level shuffle used when there are too many blocks for each to write to every bucket."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarmac.llm import blocks, bpe
from tarmac.llm.repeated_spans import remove_repeated_spans
from tests.llm import test_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import rows_of

FAN_OUT = 4


@pytest.fixture(autouse=True)
def narrow_fan_out(monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", FAN_OUT)


def test_multilevel_shuffle_sums_counts_with_messages_linear_in_block_count(
    spark, monkeypatch
):
    n_blocks, shuffled_dfs = 64, []
    docs_df = documents(spark, ["x"] * n_blocks).select("doc_id", "text")

    def build_keys(rows):
        """Give block n the keys that are multiples of n + 1, so key 0 appears in every block."""
        return {
            "keys": np.arange(0, 4_096, rows["doc_id"][0].as_py() + 1, dtype=np.uint64)
            << 52
        }

    table = blocks.store_blocks(docs_df, ["keys"], build_keys, block_bytes=1)
    assert (table.n_buckets, table.levels) == (FAN_OUT, 3)
    requests_df = table.each(
        ["keys"],
        lambda block: blocks.build_count_requests(
            block.number, block["keys"], np.ones_like(block["keys"]), 4
        ),
        blocks.COUNT_REQUESTS,
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(requests_df),
            "repartitionById",
            spy_on(type(requests_df).repartitionById, shuffled_dfs),
        )
        responses_df = table.total_counts(requests_df)

    def build_totals_table(block, responses):
        return pa.table(
            {
                "key": np.int64(block["keys"] >> 52),
                "total": np.int64(blocks.concat_responses(responses, "totals")),
            }
        )

    totals_df = table.answered(
        ["keys"], responses_df, build_totals_table, "key long, total long"
    )
    expected = [
        (key, sum(key % step == 0 for step in range(1, n_blocks + 1)))
        for key in range(4_096)
    ]
    assert rows_of(totals_df.distinct()) == expected
    assert (
        max(count for _, count in rows_of(shuffled_dfs[0].groupBy("bucket").count()))
        <= FAN_OUT
    )


def spy_on(method, captured_dfs: list):
    return lambda df, *args: captured_dfs.append(df) or method(df, *args)


def test_bpe_encoding_with_multilevel_shuffle(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, 150, vocabulary=900) for _ in range(30))]
    encoded_df = bpe.ByteLevelBpe(spark).encode(
        documents(spark, texts), block_bytes=500
    )
    assert rows_of(encoded_df) == [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in enumerate(texts)
    ]


def test_suffix_run_merging_with_multilevel_shuffle(spark):
    texts = test_repeated_spans.build_corpus()
    rows = collect_by_id(
        remove_repeated_spans(documents(spark, texts), hot_anchor=12, block_bytes=5_000)
    )
    for doc_id, expected in enumerate(
        test_repeated_spans.reference_repeated_spans(texts, 200)
    ):
        assert tuple(rows[doc_id].values())[1:] == expected, doc_id
