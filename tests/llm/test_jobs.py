"""Check each job on the sample tables against a reference computation over the same rows."""

import hashlib
import html
import os
import re
import zlib
from itertools import combinations
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tarmac.llm import bpe, collocations, jobs, personal_data
from tests.brute_force import auroc
from tests.llm import (
    test_alignment,
    test_collocations,
    test_lm_scoring,
    test_near_duplicates,
    test_personal_data,
    test_repeated_spans,
    test_repetition,
    test_url_filter,
    test_warc,
)
from tests.llm.corpus import collect_by_id
from tests.support import rows_of


def table(data_dir, name):
    pdf = pd.read_parquet(Path(data_dir) / f"{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(table(data_dir, "documents")[["doc_id", "text"]].values)


@pytest.fixture(scope="module")
def pages(data_dir):
    return dict(table(data_dir, "pages")[["page_id", "html"]].values)


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_archive_pages(spark, data_dir, pages):
    first_ids = {page: page_id for page_id, page in reversed(pages.items())}
    records = {
        page_id: (
            ("response", None)
            if first_ids[page] == page_id
            else ("revisit", first_ids[page])
        )
        for page_id, page in pages.items()
    }
    expected = [
        (page_id, len(page.encode()), test_warc.digest(page), *records[page_id])
        for page_id, page in pages.items()
    ]
    assert rows_of(jobs.archive_pages(spark, data_dir)) == expected


def test_extract_articles(spark, data_dir, pages):
    articles = collect_by_id(jobs.extract_articles(spark, data_dir), "page_id")
    for page_id, page in pages.items():
        html_blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>?", "", block)).split())
            for block in html_blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        assert (articles[page_id]["text"], articles[page_id]["n_chars"]) == (
            text,
            len(text),
        )


def test_quality_results_match_reference_and_labels(spark, data_dir, texts):
    results = collect_by_id(jobs.judge_quality(spark, data_dir))
    for doc_id, text in texts.items():
        assert (
            test_repetition.reference_repetition_metrics(text).items()
            <= results[doc_id].items()
        )
    labels = table(data_dir, "labels")
    base_passed = labels[
        [not results[doc_id]["base_failed"] for doc_id in labels["doc_id"]]
    ]
    keep_rates = (
        base_passed["doc_id"]
        .map(lambda doc_id: results[doc_id]["kept"])
        .groupby(base_passed["quality"])
        .mean()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_group_near_duplicates(spark, data_dir, texts):
    ids = list(texts)
    sets = [
        set(map(hash, test_near_duplicates.shingles(text, 2)))
        for text in texts.values()
    ]
    candidates = (
        pair
        for pair in combinations(range(len(sets)), 2)
        if 0.7 < len(sets[pair[0]]) / len(sets[pair[1]]) < 1.4
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    roots = test_near_duplicates.reference_connected_components(len(sets), edges)
    expected = [
        (ids[i], len(sets[i]), ids[root], i == root) for i, root in enumerate(roots)
    ]
    assert rows_of(jobs.group_near_duplicates(spark, data_dir)) == expected


def test_repeated_passage_removal(spark, data_dir, texts):
    reference = zip(
        texts,
        test_repeated_spans.reference_repeated_spans(texts.values(), 200),
        strict=True,
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, (size, spans, retained) in reference
    ]
    assert rows_of(jobs.cut_repeated_passages(spark, data_dir)) == expected


def test_flag_benchmark_leaks(spark, data_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(item) for item in table(data_dir, "benchmark")["text"]]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            jobs.flag_benchmark_leaks(spark, data_dir)
        ).items()
        if row["n_items"]
    }
    ngrams = {
        " ".join(words[i : i + 6])
        for words in map(str.split, items)
        for i in range(len(words) - 5)
    }
    assert exact_match_ids and exact_match_ids <= flagged_ids
    assert all(
        any(map(normalize(texts[doc_id]).__contains__, ngrams))
        for doc_id in flagged_ids
    )


def test_leaked_items_are_counted_exactly(spark, data_dir, texts):
    """A 13-word window with at most two mismatches contains a matching 4-gram, so only such alignments are checked."""
    items = [
        re.findall(r"[^\W_]+", item.casefold())
        for item in table(data_dir, "benchmark")["text"]
    ]
    ngram_index = {}
    assert min(map(len, items)) >= 13
    for item_idx, item in enumerate(items):
        for i in range(len(item) - 3):
            ngram_index.setdefault(tuple(item[i : i + 4]), []).append((item_idx, i))

    def find_leaked_items(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        alignments = {
            (item_idx, i - item_pos)
            for i in range(len(words))
            for item_idx, item_pos in ngram_index.get(tuple(words[i : i + 4]), [])
        }
        for item_idx, offset in alignments:
            matches = [
                words[i] == word
                for i, word in enumerate(items[item_idx], offset)
                if 0 <= i < len(words)
            ]
            if any(sum(matches[i : i + 13]) >= 11 for i in range(len(matches) - 12)):
                yield item_idx

    counts = {
        doc_id: len(set(find_leaked_items(text))) for doc_id, text in texts.items()
    }
    assert rows_of(jobs.flag_benchmark_leaks(spark, data_dir)) == [
        (doc_id, n > 0, n) for doc_id, n in counts.items()
    ]


def test_locate_personal_data(spark, data_dir, texts):
    results = collect_by_id(jobs.locate_personal_data(spark, data_dir))
    for doc_id, text in texts.items():
        base_spans, row = (
            sorted(test_personal_data.reference_spans(text), key=lambda span: span[1]),
            results[doc_id],
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in base_spans].count(kind)
            for kind in personal_data.BASE_KINDS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            base_spans or re.search(r"\d{16}|[0-9a-fA-F]{40}", text)
        )


def test_language_model_scores_rank_low_quality_text_last(spark, data_dir, texts):
    scores = collect_by_id(jobs.score_against_good_text(spark, data_dir))
    labels = table(data_dir, "labels")
    assert set(scores) == set(texts)
    differences = labels["doc_id"].map(lambda doc_id: scores[doc_id]["loss_difference"])
    assert auroc(differences.to_numpy(), 1 - labels["quality"]) > 0.9
    target_ids = set(
        labels["doc_id"][(labels["quality"] == 1) & (labels["toxic"] == 0)]
    )
    losses = test_lm_scoring.reference_losses(
        list(texts.values()),
        [i for i, doc_id in enumerate(texts) if doc_id in target_ids],
    )
    for doc_id, expected in zip(texts, losses, strict=True):
        assert (
            scores[doc_id]["target_loss"],
            scores[doc_id]["background_loss"],
        ) == pytest.approx(expected)


def test_tokenize_documents(spark, data_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER))
    )
    encoded = {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    assert rows_of(jobs.tokenize_documents(spark, data_dir)) == expected


def test_shard_documents(spark, data_dir, texts):
    assignments = jobs.shard_documents(spark, data_dir).toPandas().sort_values("doc_id")
    expected = [
        [doc_id, len(text.encode()) + 1, zlib.crc32(text.encode())]
        for doc_id, text in texts.items()
    ]
    assert assignments[["doc_id", "size", "text_crc32"]].values.tolist() == expected
    assert sorted(assignments["shard"].unique()) == list(range(jobs.NUM_SHARDS))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )
    assert set(
        assignments["grown_shard"][assignments["grown_shard"] != assignments["shard"]]
    ) == {jobs.NUM_SHARDS}


def test_mine_collocations(spark, data_dir):
    rows = table(data_dir, "documents")[["lang", "text"]].values
    expected = test_collocations.reference_collocations(
        rows, collocations.CollocationRules()
    )
    assert expected and rows_of(jobs.mine_collocations(spark, data_dir)) == expected


def test_align_tokenizers(spark, data_dir, texts):
    metrics = test_alignment.reference_alignment(texts.values())[0]
    assert rows_of(jobs.align_tokenizers(spark, data_dir)) == [
        (doc_id, *row) for doc_id, row in zip(texts, metrics, strict=True)
    ]


def test_filter_urls(spark, data_dir):
    urls = dict(table(data_dir, "pages")[["page_id", "url"]].values)
    results = rows_of(jobs.filter_urls(spark, data_dir))
    assert [row[0] for row in results] == list(urls)
    for page_id, *actual, trust, distrust in results:
        *expected, verdict = test_url_filter.reference_rule_match(
            urls[page_id], jobs.URL_RULES
        )
        assert actual == [
            *expected,
            verdict
            or ("block" if distrust >= 0.05 and distrust > 2 * trust else "allow"),
        ]

    rule_matches = pd.DataFrame(
        [
            test_url_filter.reference_rule_match(url, jobs.URL_RULES)
            for url in urls.values()
        ]
    )
    edges = {(host, ".".join(host.split(".")[-2:])) for host in rule_matches[0]}
    for column, action in enumerate(("allow", "block"), -2):
        seeds = (rule_matches[3] == action).groupby(rule_matches[0]).mean().to_dict()
        expected_scores = test_url_filter.solve_reference_scores(
            edges | {edge[::-1] for edge in edges}, seeds, 0.5
        )
        assert [row[column] for row in results] == pytest.approx(
            [expected_scores[row[1]] for row in results], abs=0.005
        )
