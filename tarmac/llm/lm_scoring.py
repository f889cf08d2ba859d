"""Score documents by the cross-entropy difference between a target and a background language model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tarmac.llm import arrays, blocks
from tarmac.llm.frames import sanitize_text
from tarmac.workspace import materialise

SCORE_SCHEMA = "doc_id long, n_tokens long, in_target boolean, target_loss double, background_loss double, loss_difference double"

# Sentinel hashes for the end-of-text token (which also precedes the next text) and for out-of-vocabulary words.
_END = np.uint64(0x243F6A8885A308D3)
_UNKNOWN = np.uint64(0x13198A2E03707344)
_BLOCK_COLUMNS = ["words", "positions", "token_counts", "in_target"]
# The kinds of corpus-wide counts returned to each block.
_COUNT_KINDS = ("words", "bigrams", "texts")


@dataclass(frozen=True)
class ModelSettings:
    """Settings shared by the target and background bigram models, which differ only in their training data.

    The shared vocabulary contains every word that occurs at least `min_count` times in the target texts.
    """

    min_count: int = 2
    bigram_weight: float = 0.4


class _CorpusStats(NamedTuple):
    """Vocabulary size, plus total and unknown token counts as (target, background) pairs."""

    vocabulary: int
    tokens: np.ndarray
    unknown: np.ndarray


def score_documents(
    docs: DataFrame,
    in_target: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ModelSettings | None = None,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return a `SCORE_SCHEMA` row for each input row. A lower `loss_difference` means closer to the target.

    The target model is trained on the rows where `in_target` is true and the background model on all rows,
    including duplicates. Tokens are the words, with A-Z lowercased, plus an end-of-text token, so an empty
    or null text has one token. Losses are in bits per token. Scoring is leave-one-out: each token's own
    occurrence is excluded from the counts, in both the text and its duplicates (rows with the same tokens).
    This stops a model from favouring its training texts and gives duplicates equal losses. Near-duplicates
    are still partly memorised by the background model, which inflates their difference, so drop them first.
    Without target rows, every word is out of vocabulary and the difference is not very informative.

    All counts stay distributed. Texts are not truncated, a null `in_target` is treated as false, other
    columns are ignored, and empty input produces empty output.
    """
    settings = settings or ModelSettings()
    target_flag = coalesce(in_target, lit(False)).alias("in_target")
    rows = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        target_flag,
    )
    table = blocks.store_blocks(
        rows, [*_BLOCK_COLUMNS, "text_hashes"], _tokenise, block_bytes
    )
    n_buckets = table.n_buckets

    def request_word_counts(block: blocks.Block) -> pa.Table:
        words = block["words"]
        return blocks.build_count_requests(
            block.number,
            words,
            _count_block_values(block, block["positions"], len(words)),
            n_buckets,
        )

    def request_bigram_counts(block: blocks.Block, responses: pa.Table) -> pa.Table:
        bigrams, index = _extract_bigrams(
            block, _known(block, _totals_from_responses(responses), settings)
        )
        return blocks.build_count_requests(
            block.number,
            bigrams,
            _count_block_values(block, index, len(bigrams)),
            n_buckets,
        )

    def request_text_counts(block: blocks.Block) -> pa.Table:
        hashes, index = np.unique(block["text_hashes"], return_inverse=True)
        return blocks.build_count_requests(
            block.number,
            hashes,
            _count_by_corpus(index, block["in_target"], len(hashes)),
            n_buckets,
        )

    word_totals = materialise(
        table.total_counts(
            table.each(_BLOCK_COLUMNS, request_word_counts, blocks.COUNT_REQUESTS)
        )
    )
    stats = _compute_corpus_stats(table, word_totals, settings)
    bigram_totals = table.total_counts(
        table.answered(
            _BLOCK_COLUMNS, word_totals, request_bigram_counts, blocks.COUNT_REQUESTS
        )
    )
    text_totals = table.total_counts(
        table.each(
            ["text_hashes", "in_target"], request_text_counts, blocks.COUNT_REQUESTS
        )
    )
    totals_by_kind = zip(
        _COUNT_KINDS, (word_totals, bigram_totals, text_totals), strict=True
    )
    all_totals = reduce(
        DataFrame.unionByName,
        (totals.withColumn("of", lit(kind)) for kind, totals in totals_by_kind),
    )
    columns = ["doc_ids", "text_hashes", *_BLOCK_COLUMNS]
    return table.answered(
        columns,
        all_totals,
        lambda block, responses: _score_block(block, responses, stats, settings),
        SCORE_SCHEMA,
    )


def _tokenise(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    token_counts, text_hashes = [], []

    def iter_token_chunks() -> Iterator[np.ndarray]:
        for texts in arrays.slices(rows["text"]):
            offsets, tokens = arrays.hash_words(texts)
            tokens = np.insert(tokens, offsets[1:], _END)
            token_counts.append(np.diff(offsets) + 1)
            text_hashes.append(
                _hash_sequences(tokens, arrays.sizes_to_offsets(token_counts[-1]))
            )
            yield from (tokens[chunk] for chunk in arrays.steps(len(tokens)))

    words, positions = arrays.factorize(iter_token_chunks())
    return {
        "words": words,
        "positions": positions,
        "token_counts": np.concatenate(token_counts),
        "in_target": rows["in_target"].to_numpy(zero_copy_only=False),
        "text_hashes": np.concatenate(text_hashes),
    }


def _hash_sequences(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each text's tokens."""
    hashes = np.zeros(len(offsets) - 1, np.uint64)
    for chunk in arrays.steps(len(tokens)):
        text_ids = arrays.offsets_to_segment_ids(offsets.clip(chunk.start, chunk.stop))
        positions = (np.arange(chunk.start, chunk.stop) - offsets[text_ids]).astype(
            np.uint64
        )
        np.add.at(
            hashes, text_ids, arrays.mix64(tokens[chunk] + positions * arrays.BASE)
        )
    return hashes


def _count_block_values(
    block: blocks.Block, index: np.ndarray, size: int
) -> np.ndarray:
    """Return (target, background) counts per value, where `index` maps each of the block's tokens to a value."""
    return _count_by_corpus(
        index, np.repeat(block["in_target"], block["token_counts"]), size
    )


def _count_by_corpus(index: np.ndarray, in_target: np.ndarray, size: int) -> np.ndarray:
    counts = np.zeros((2, size), np.int32)
    for chunk in arrays.steps(len(index)):
        np.add.at(counts[0], index[chunk][in_target[chunk]], np.int32(1))
        np.add.at(counts[1], index[chunk], np.int32(1))
    return counts.T


def _totals_from_responses(responses: pa.Table) -> np.ndarray:
    return blocks.concat_responses(responses, "totals").reshape(-1, 2)


def _known(
    block: blocks.Block, word_totals: np.ndarray, settings: ModelSettings
) -> np.ndarray:
    return (word_totals[:, 0] >= settings.min_count) | (block["words"] == _END)


def _extract_bigrams(
    block: blocks.Block, in_vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct bigram hashes, and the index of the bigram ending at each token."""
    tokens = np.where(in_vocab, block["words"], _UNKNOWN)
    word_ids = block["positions"]
    prev_ids = np.roll(word_ids, 1)
    chunks = arrays.steps(len(word_ids))
    return arrays.factorize(
        arrays.mix64(tokens[prev_ids[chunk]] * arrays.BASE + tokens[word_ids[chunk]])
        for chunk in chunks
    )


def _compute_corpus_stats(
    table: blocks.BlockTable, word_totals: DataFrame, settings: ModelSettings
) -> _CorpusStats:
    def compute_block_stats(block: blocks.Block, responses: pa.Table) -> pa.Table:
        totals = _totals_from_responses(responses)
        local_counts = _count_block_values(block, block["positions"], len(totals))
        in_vocab = _known(block, totals, settings)
        # A word's occurrence fractions sum to one across all blocks, so each word is counted once.
        vocab_share = (local_counts[in_vocab, 1] / totals[in_vocab, 1]).sum()
        return pa.table(
            {
                "figures": [
                    np.array(
                        [
                            vocab_share,
                            *local_counts.sum(axis=0),
                            *local_counts[~in_vocab].sum(axis=0),
                        ],
                        float,
                    )
                ]
            }
        )

    block_stats = table.answered(
        _BLOCK_COLUMNS, word_totals, compute_block_stats, "figures array<double>"
    )
    vocab_size, *counts = (
        value or 0
        for value in block_stats.agg(
            *(F.sum(col("figures")[i]) for i in range(5))
        ).first()
    )
    return _CorpusStats(
        round(vocab_size) + 1, np.array(counts[:2]), np.array(counts[2:])
    )


def _score_block(
    block: blocks.Block,
    responses: pa.Table,
    stats: _CorpusStats,
    settings: ModelSettings,
) -> pa.Table:
    word_totals, bigram_totals, text_totals = (
        _totals_from_responses(responses.filter(pc.field("of") == kind))
        for kind in _COUNT_KINDS
    )
    copy_counts = text_totals[np.unique(block["text_hashes"], return_inverse=True)[1]]
    in_vocab = _known(block, word_totals, settings)
    word_ids = block["positions"]
    token_counts = block["token_counts"]
    in_target = block["in_target"]
    bigram_index = _extract_bigrams(block, in_vocab)[1]
    offsets = arrays.sizes_to_offsets(token_counts)
    # Every text ends with the same end-of-text token, so rolling also makes it the context of each first token.
    prev_ids = np.roll(word_ids, 1)
    losses = np.zeros((2, len(token_counts)))
    for model, loss in enumerate(losses):
        counts = np.where(in_vocab, word_totals[:, model], stats.unknown[model])
        for chunk in arrays.steps(len(word_ids)):
            text_ids = arrays.offsets_to_segment_ids(
                offsets.clip(chunk.start, chunk.stop)
            )
            held_out = copy_counts[text_ids, model].astype(float)
            unigram_prob = (counts[word_ids[chunk]] - held_out + 1) / (
                stats.tokens[model] - held_out + stats.vocabulary
            )
            bigram_counts = bigram_totals[bigram_index[chunk], model] - held_out
            context_counts = counts[prev_ids[chunk]] - held_out
            bigram_prob = np.divide(
                bigram_counts,
                context_counts,
                out=unigram_prob.copy(),
                where=context_counts > 0,
            )
            bits = -np.log2(
                settings.bigram_weight * bigram_prob
                + (1 - settings.bigram_weight) * unigram_prob
            )
            loss += np.bincount(text_ids, bits, len(token_counts)) / token_counts
    names = [column.split()[0] for column in SCORE_SCHEMA.split(",")]
    return pa.table(
        [block.doc_ids, token_counts, in_target, *losses, losses[0] - losses[1]],
        names=names,
    )
