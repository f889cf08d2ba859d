"""Token alignment between two tokenizers, for transferring labels, losses or embeddings across vocabularies.

Two tokens overlap if and only if one of them starts within the other. An as-of join in each direction, keyed
by document, matches every token start to the token that covers it on the other side. The union of the two joins
gives all overlapping pairs, called links. A link whose two tokens end at the same byte closes a group, the
smallest run of tokens that covers the same bytes on both sides.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tarmac.llm import arrays, blocks
from tarmac.llm.frames import select_id_and_text, join_on_skewed_key
from tarmac.llm.token_pairs import TokenizerPair, Tokens
from tarmac.workspace import materialise

_LIST_COLUMNS = ("a_ids", "b_ids", "link_a", "link_b", "group_a_ends", "group_b_ends")
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_PROFILE_COLUMNS = [
    "sizes",
    "digests",
    "pairs",
    "pair_docs",
    "doc_pairs",
    "pair_index",
    "pair_links",
]
_REPORT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
    groups_sha256 string"""
# Bits per token id when a pair of ids is packed into a single integer key.
_ID_BITS = 21


class Alignment(NamedTuple):
    """A batch's tokens, its ordered links as indices into both sides, and the indices of links that close a group."""

    a: Tokens
    b: Tokens
    link_a: np.ndarray
    link_b: np.ndarray
    closes: np.ndarray

    @property
    def group_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The exclusive end token index of each group, for both sides."""
        return self.link_a[self.closes] + 1, self.link_b[self.closes] + 1


class CorpusAlignment(NamedTuple):
    """Alignment statistics per token id pair and per document.

    `pairs` has one (a_id, b_id, documents, is_best) row per linked id pair. Its `documents` column counts the
    input rows containing that link, and `is_best` is true if no pair with the same A id has a higher count.

    The `documents` DataFrame has one row per input row: doc_id; its token, group and link counts; `n_best`, the
    number of links whose pair is best; `count_sum`, the sum of its links' document counts; and `groups_sha256`,
    the digest of its groups serialized as `a1,a2|b1;a3|b2,b3`, or an empty string if it has no tokens.
    """

    pairs: DataFrame
    documents: DataFrame


class TokenAligner:
    """Aligns documents on a Spark cluster using a broadcast `TokenizerPair`.

    Each row is treated as a separate document, even if its id is null or duplicated. A text has no tokens if it
    is null, empty or does not round-trip through both tokenizers. Long texts are aligned in full, one batch of
    words at a time. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, tokenizers: TokenizerPair | None = None
    ) -> None:
        tokenizers = tokenizers or TokenizerPair.load()
        self.n_ids = max(map(len, tokenizers.pieces))
        if self.n_ids > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")
        # The broadcast is the size of the two tokenizer files, regardless of corpus size.
        self.tokenizers = spark.sparkContext.broadcast(tuple(tokenizers))

    def align(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's doc_id, both sides' token ids, and its links and groups as zero-based token indices.

        Link `i` connects token `link_a[i]` to token `link_b[i]`. The exclusive end indices of group `i` are
        `group_a_ends[i]` and `group_b_ends[i]`.
        """
        tokenizers_bc = self.tokenizers

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in blocks.rebatch_by_size(batches, arrays.SLICE_BYTES):
                list_columns = _build_list_columns(
                    _iter_alignments(tokenizers_bc.value, batch["text"]), batch.num_rows
                )
                yield pa.record_batch(
                    [batch["doc_id"], *list_columns], names=["doc_id", *_LIST_COLUMNS]
                )

        schema = ", ".join(
            ["doc_id long", *(f"{name} array<int>" for name in _LIST_COLUMNS)]
        )
        return select_id_and_text(docs, id_col, text_col).mapInArrow(
            align_partition, schema
        )

    def align_corpus(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_bytes: int = blocks.BLOCK_BYTES,
    ) -> CorpusAlignment:
        """Compute the document frequency of each linked id pair, and score each row against those frequencies.

        Texts are aligned once. Only each block's distinct pairs are shuffled, not the stored links.
        All pairs tied for an A id's highest count are marked as best.
        """
        tokenizers_bc, n_ids = self.tokenizers, self.n_ids
        block_table = blocks.store_blocks(
            select_id_and_text(docs, id_col, text_col),
            _PROFILE_COLUMNS,
            lambda batch: _build_block_profile(
                _iter_alignments(tokenizers_bc.value, batch["text"]),
                batch.num_rows,
                n_ids,
            ),
            block_bytes,
        )
        block_counts = materialise(
            block_table.each(
                ["pairs", "pair_docs"],
                _get_pair_doc_counts,
                "block long, pair long, documents long",
            )
        )
        totals = block_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
        a_id = shiftright("pair", _ID_BITS).cast("int")
        b_id = (col("pair") % (1 << _ID_BITS)).cast("int")
        # Each window partition is bounded by the size of vocabulary B.
        is_best = col("documents") == F.max("documents").over(Window.partitionBy(a_id))
        pair_counts = materialise(totals.withColumn("is_best", is_best))
        responses = join_on_skewed_key(
            block_counts.drop("documents"), pair_counts, "pair"
        )
        columns = [
            "doc_ids",
            "sizes",
            "digests",
            "doc_pairs",
            "pair_index",
            "pair_links",
        ]
        return CorpusAlignment(
            pair_counts.select(
                a_id.alias("a_id"), b_id.alias("b_id"), "documents", "is_best"
            ),
            block_table.answered(
                columns, responses, _build_block_report, _REPORT_SCHEMA, order="pair"
            ),
        )


def align_tokens(a: Tokens, b: Tokens) -> Alignment:
    """Align two tokenizations of the same bytes."""
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    # Deduplicate: when two tokens start at the same byte, both joins find the same link.
    only_b = np.flatnonzero(a.starts[b_to_a] != b.starts)
    insert_at = b_to_a[only_b] + 1
    link_a = np.insert(np.arange(len(a.ids)), insert_at, insert_at - 1)
    link_b = np.insert(a_to_b, insert_at, only_b)
    return Alignment(
        a, b, link_a, link_b, np.flatnonzero(a.ends[link_a] == b.ends[link_b])
    )


def _find_covering_tokens(source: Tokens, target: Tokens) -> np.ndarray:
    """Return the index of the target token that covers the first byte of each source token."""
    left = pd.DataFrame({"doc": source.doc, "start": source.starts}, copy=False)
    right = pd.DataFrame(
        {"doc": target.doc, "start": target.starts, "at": np.arange(len(target.ids))},
        copy=False,
    )
    return pd.merge_asof(left, right, on="start", by="doc")["at"].to_numpy()


def _iter_alignments(tokenizers: tuple, texts: pa.Array) -> Iterator[Alignment]:
    return (align_tokens(a, b) for a, b in TokenizerPair(*tokenizers).batches(texts))


def _compute_size_columns(batch: Alignment, n_docs: int) -> np.ndarray:
    """Compute `_SIZE_COLUMNS` for each document in the batch, as an array indexed by (column, document)."""
    a_offsets, b_offsets = (
        np.searchsorted(side.doc, np.arange(n_docs + 1)) for side in (batch.a, batch.b)
    )
    link_offsets = np.searchsorted(batch.link_a, a_offsets)
    return np.diff(
        [
            a_offsets,
            b_offsets,
            np.searchsorted(batch.closes, link_offsets),
            link_offsets,
        ]
    )


def _build_list_columns(batches: Iterator[Alignment], n_docs: int) -> list[pa.Array]:
    """Build the `_LIST_COLUMNS` arrays, with one list per document."""
    sizes = np.zeros((len(_SIZE_COLUMNS), n_docs), np.int64)
    chunks = [np.zeros((len(_LIST_COLUMNS), 0), np.int32)]
    for batch in batches:
        (offset_a, offset_b), (ends_a, ends_b) = sizes[:2].sum(axis=1), batch.group_ends
        index_columns = (
            batch.link_a + offset_a,
            batch.link_b + offset_b,
            ends_a + offset_a,
            ends_b + offset_b,
        )
        chunks.append(
            [
                batch.a.ids,
                batch.b.ids,
                *(column.astype(np.int32) for column in index_columns),
            ]
        )
        sizes += _compute_size_columns(batch, n_docs)
    n_a, n_b, n_groups, n_links = sizes
    base_a, base_b, zeros = np.int32(
        [
            arrays.sizes_to_offsets(n_a)[:-1],
            arrays.sizes_to_offsets(n_b)[:-1],
            np.zeros(n_docs),
        ]
    )
    layouts = (
        (n_a, zeros),
        (n_b, zeros),
        (n_links, base_a),
        (n_links, base_b),
        (n_groups, base_a),
        (n_groups, base_b),
    )
    return [
        pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(counts),
            np.concatenate(values) - base.repeat(counts),
        )
        for values, (counts, base) in zip(
            zip(*chunks, strict=True), layouts, strict=True
        )
    ]


def _build_block_profile(
    batches: Iterator[Alignment], n_docs: int, n_ids: int
) -> dict[str, np.ndarray]:
    """Build the arrays stored for a block: each document's sizes, digest and link count per id pair."""
    sizes = np.zeros((len(_SIZE_COLUMNS), n_docs), np.int64)
    digests = {}
    id_strings = pa.array(
        [f"{sep}{token_id}" for sep in ",;|" for token_id in range(n_ids)],
        pa.large_binary(),
    )
    partial_counts = [np.zeros((2, 0), np.int64)]
    for batch in batches:
        sizes += _compute_size_columns(batch, n_docs)
        for doc, serialized in _serialize_groups(batch, id_strings):
            if doc in digests:
                digests[doc].update(serialized)
            else:
                digests[doc] = hashlib.sha256(serialized[1:])
        keys = (batch.a.doc << _ID_BITS | batch.a.ids)[
            batch.link_a
        ] << _ID_BITS | batch.b.ids[batch.link_b]
        partial_counts[-1:] = _merge_pair_counts(
            partial_counts[-1], np.stack(np.unique(keys, return_counts=True))
        )
    keys, link_counts = np.concatenate(partial_counts, axis=1)
    partial_counts.clear()
    encoded = pa.array(keys & (1 << 2 * _ID_BITS) - 1).dictionary_encode()
    pairs, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    pair_index = rank.astype(np.int32)[encoded.indices.to_numpy()]
    return {
        "sizes": sizes.ravel(),
        "digests": np.frombuffer(
            b"".join(digest.digest() for digest in digests.values()), np.uint8
        ),
        "pairs": pairs,
        "pair_docs": np.bincount(pair_index),
        "doc_pairs": np.diff(
            np.searchsorted(keys, np.arange(n_docs + 1) << 2 * _ID_BITS)
        ),
        "pair_index": np.diff(pair_index, prepend=np.int32(0)),
        "pair_links": link_counts.astype(np.int32),
    }


def _merge_pair_counts(previous: np.ndarray, current: np.ndarray) -> list[np.ndarray]:
    """Return both count arrays, sorted by (document, pair) key, summing the counts of a document that spans both."""
    doc = current[0, 0] >> 2 * _ID_BITS
    start = np.searchsorted(previous[0], doc << 2 * _ID_BITS)
    stop = np.searchsorted(current[0], doc + 1 << 2 * _ID_BITS)
    keys, counts = np.concatenate([previous[:, start:], current[:, :stop]], axis=1)
    keys, inverse = np.unique(keys, return_inverse=True)
    merged = np.stack([keys, np.bincount(inverse, counts).astype(np.int64)])
    return [
        previous[:, :start].copy(),
        np.concatenate([merged, current[:, stop:]], axis=1),
    ]


def _serialize_groups(
    batch: Alignment, id_strings: pa.Array
) -> Iterator[tuple[int, memoryview]]:
    """Yield (document index, serialized groups) for the batch, with each group prefixed by a semicolon.

    `id_strings` is a lookup table of all ids prefixed by a comma, then by a semicolon, then by a pipe.
    """
    (ends_a, ends_b), n_ids = batch.group_ends, len(id_strings) // 3
    starts_a = np.append(0, ends_a[:-1])
    starts_b = np.append(0, ends_b[:-1])
    out_starts_a = starts_a + starts_b
    out_starts_b = ends_a + starts_b
    toggles = np.zeros(ends_a[-1] + ends_b[-1], bool)
    toggles[out_starts_a] = toggles[out_starts_b] = True
    is_a = np.logical_xor.accumulate(toggles)
    interleaved = np.empty(len(toggles), np.int32)
    interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = (
        batch.a.ids,
        batch.b.ids,
    )
    interleaved[out_starts_a] += n_ids
    interleaved[out_starts_b] += 2 * n_ids
    data, offsets = arrays.to_utf8_buffer(id_strings.take(interleaved))
    docs = batch.a.doc[starts_a]
    first_groups = np.flatnonzero(np.diff(docs, prepend=-1))
    doc_offsets = [*offsets[out_starts_a[first_groups]].tolist(), len(data)]
    view = memoryview(data)
    return (
        (doc, view[doc_offsets[i] : doc_offsets[i + 1]])
        for i, doc in enumerate(docs[first_groups].tolist())
    )


def _get_pair_doc_counts(block: blocks.Block) -> pa.Table:
    pairs = block["pairs"]
    return pa.table(
        {
            "block": np.full(len(pairs), block.number),
            "pair": pairs,
            "documents": block["pair_docs"],
        }
    )


def _build_block_report(block: blocks.Block, counts: pa.Table) -> pa.Table:
    sizes = block["sizes"].reshape(len(_SIZE_COLUMNS), -1)
    offsets = arrays.sizes_to_offsets(block["doc_pairs"])
    pair_index = np.cumsum(block["pair_index"], dtype=np.int32)
    link_counts = block["pair_links"]
    digests = np.frombuffer(block["digests"].tobytes().hex().encode(), np.uint8)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            **dict(zip(_SIZE_COLUMNS, sizes, strict=True)),
            "n_best": arrays.sums(
                counts["is_best"].to_numpy()[pair_index] * link_counts, offsets
            ),
            "count_sum": arrays.sums(
                counts["documents"].to_numpy()[pair_index] * link_counts, offsets
            ),
            "groups_sha256": arrays.to_string_array(digests, 64 * (sizes[0] > 0)).cast(
                pa.string()
            ),
        }
    )
