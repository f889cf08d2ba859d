"""Tests for the corpus pipeline. All documents, addresses and benchmark items are synthetic."""

import hashlib
import random

import corpus_pipeline
from tarmac.workspace import create_local_dataframe, materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, edited, prose

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


def write_tables(spark, data_dir, texts, benchmark_items):
    rows = [
        (doc_id, text, None, "web", len(text or ""), "clash") for doc_id, text in texts
    ]
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = create_local_dataframe(
        spark, list(enumerate(benchmark_items)), "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_takes_effect_and_clean_documents_pass(spark, tmp_path):
    rng = random.Random(23)
    clean_texts = [prose(rng, size) for size in (200, 200, 300_000)]
    item = prose(rng, 30)
    prefix = prose(rng, 80)
    texts = [
        *clean_texts,
        edited(rng, clean_texts[0], 1),
        f"{prose(rng, 90)} {edited(rng, item, 2)}",
        f"{prefix} jo@example.com",
    ]
    rows = [
        *enumerate([*texts, "buy now " * 80, *EDGE_CASE_TEXTS]),
        (1, clean_texts[1]),
    ]
    data_dir = write_tables(spark, tmp_path, rows, [item])
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_dtypes = (
            materialise(stage(spark, docs_df, data_dir)),
            docs_df.dtypes,
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 5],
        [0, 1, 2, 5],
    ]

    expected = {**dict(enumerate(clean_texts)), 5: f"{prefix} [EMAIL]"}
    assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())
    digests = {
        doc_id: row["decoded_sha256"]
        for doc_id, row in collect_by_id(
            corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        ).items()
    }
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }


def test_empty_input_returns_empty_result_and_cleans_up_intermediates(
    spark, tmp_path, own_shared_folder
):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
    assert len(list(own_shared_folder.glob("tarmac/*"))) == 1
