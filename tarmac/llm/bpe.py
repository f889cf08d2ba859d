"""Byte-level BPE over a corpus, with the merges run once for each distinct word."""

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tarmac.llm import arrays, blocks
from tarmac.llm.frames import select_id_and_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WHITESPACE_CHARS = [
    char for char in map(chr, range(0x3001)) if char.isspace() or char == "\u180e"
]
# True for byte values that are never the last UTF-8 byte of a whitespace character.
IS_NON_SPACE_END_BYTE = ~np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)

_ENCODE_BATCH, _DECODE_BATCH = 20_000, 128
# A word boundary falls between two bytes whose flags share a bit: non-whitespace followed by ASCII whitespace,
# or an ASCII alphanumeric followed by non-alphanumeric ASCII. A byte-level tokenizer always splits there,
# regardless of its Unicode version, so no merge crosses such a boundary.
_WORD_END_FLAGS = np.uint8(
    [IS_NON_SPACE_END_BYTE[byte] + 2 * bytes([byte]).isalnum() for byte in range(256)]
)
_WORD_START_FLAGS = np.uint8(
    [
        bytes([byte]).isspace() + 2 * (byte < 128 and not chr(byte).isalnum())
        for byte in range(256)
    ]
)


class ByteLevelBpe:
    """A distributed byte-level BPE tokenizer, loaded from a JSON file in the `tokenizers` library's format.

    `path` defaults to `DEFAULT_TOKENIZER` in the directory set by TOKENIZER_DIR. The file's truncation and
    padding settings are ignored, and no special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        tokenizer, self.added = load_tokenizer(path)
        # Both broadcasts are about the size of the tokenizer file, regardless of corpus size.
        self.tokenizer = spark.sparkContext.broadcast(tokenizer)
        self.pieces = spark.sparkContext.broadcast(build_piece_table(tokenizer))

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        decode_as: str | None = None,
        block_bytes: int = blocks.BLOCK_BYTES,
    ) -> DataFrame:
        """Return (doc_id, token_ids) for every row, including rows with null or duplicate ids.

        Each block of documents is split into words and dictionary-encoded. The distinct words are
        shuffled by hash across the corpus and tokenized once, and their ids are joined back to the word
        positions in each block. Null or empty texts have no ids, and the text of an added token, such as
        an end-of-text marker, is encoded as that token. Nothing is truncated, other columns are ignored,
        and empty input produces empty output.

        If set, `decode_as` names an extra column holding the output of `decode`, which avoids sending
        the ids to a second Python worker.
        """
        added_tokens = self.added
        tokenizer_bc = self.tokenizer
        pieces_bc = self.pieces
        word_cols = ["word_bytes", "word_sizes"]
        layout_cols = ["word_counts", "positions"]
        block_table = blocks.store_blocks(
            select_id_and_text(docs, id_col, text_col),
            word_cols + layout_cols,
            lambda batch: _pretokenize_block(batch["text"], added_tokens),
            block_bytes,
        )
        n_buckets = block_table.n_buckets
        requests_df = block_table.each(
            word_cols,
            lambda block: _build_encode_requests(
                arrays.to_string_array(block["word_bytes"], block["word_sizes"]),
                n_buckets,
                block.number,
            ),
            "block long, bucket int, word_bytes binary, word_sizes binary",
        )
        protocol = blocks.RequestProtocol(
            "ids binary, id_counts binary",
            lambda requests: _build_encode_responses(
                requests, lambda words: _encode_words(words, tokenizer_bc.value)
            ),
            lambda requests, next_n_buckets, sender_id: _build_encode_requests(
                _deduplicate_requested_words(requests)[0], next_n_buckets, sender_id
            ),
            lambda requests, _, responses: _build_encode_responses(
                requests, lambda _: _token_ids_from_responses(responses)
            ),
        )

        def build_output(block: blocks.Block, responses: pa.Table) -> pa.Table:
            ids = _assemble_token_ids(block, responses)
            decoded = {decode_as: _decode(ids, pieces_bc.value)} if decode_as else {}
            return pa.table({"doc_id": block.doc_ids, "token_ids": ids} | decoded)

        schema = "doc_id long, token_ids array<int>" + (
            f", `{decode_as}` string" if decode_as else ""
        )
        return block_table.answered(
            ["doc_ids", *layout_cols],
            block_table.exchange(requests_df, protocol),
            build_output,
            schema,
        )

    def decode(self, token_ids: str | Column) -> Column:
        """Decode an array of token ids to text, using a map-side join with the broadcast piece table.

        Special tokens are kept. Null and unknown ids are skipped, a null array decodes to an empty string,
        and invalid UTF-8 is replaced with U+FFFD.
        """
        pieces_bc = self.pieces

        @arrow_udf("string")
        def decoded(ids: pa.Array) -> pa.Array:
            return _decode(ids, pieces_bc.value)

        return decoded(token_ids)


def load_tokenizer(path: str | None = None) -> tuple[Tokenizer, list[str]]:
    """Load a byte-level BPE tokenizer and its added tokens, with truncation and padding disabled."""
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    added_tokens = _parse_added_tokens(json.loads(config_json))
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, added_tokens


def _parse_added_tokens(config: dict) -> list[str]:
    """Return the added tokens, longest first. Raise if the tokenizer is incompatible with `split_words`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_flags = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if (
        config["model"].get("type", "BPE") != "BPE"
        or config["normalizer"]
        or has_unsupported_flags
        or not is_plain_byte_level
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, a prefix space or stripping tokens is supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def build_piece_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty piece for out-of-vocabulary ids."""
    # Printable bytes map to themselves; the others map to consecutive code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 2)
    for piece, token_id in vocabulary.items():
        pieces[token_id] = (
            bytes(map(char_to_byte.get, piece))
            if char_to_byte.keys() >= set(piece)
            else piece.encode()
        )
    return pa.array(pieces, pa.large_binary())


def split_words(
    texts: pa.Array, added_tokens: list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, keeping added tokens intact. Return the words and the word count of each text."""
    data, offsets = arrays.to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _WORD_END_FLAGS[data[:-1]] & _WORD_START_FLAGS[data[1:]]
    for token in map(str.encode, added_tokens):
        search = re.compile(re.escape(token)).search
        start = 0
        while match := search(memoryview(data), start):
            start = match.start() + 1
            is_boundary[start : match.end()] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _pretokenize_block(
    texts: pa.Array, added_tokens: list[str]
) -> dict[str, np.ndarray]:
    words, counts = split_words(texts, added_tokens)
    unique_words, positions = _factorize_by_hash(words)
    data, offsets = arrays.to_utf8_buffer(unique_words)
    sizes = np.diff(offsets).astype(np.int32)
    return {
        "word_bytes": data,
        "word_sizes": sizes,
        "word_counts": counts.astype(np.int32),
        "positions": positions,
    }


def _factorize_by_hash(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words sorted by hash, and each input word's index into them."""
    encoded = words.dictionary_encode()
    order = np.argsort(arrays.text_hashes(encoded.dictionary), kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return encoded.dictionary.take(order), rank[encoded.indices.to_numpy()]


def _build_encode_requests(words: pa.Array, n_buckets: int, sender_id: int) -> pa.Table:
    """Build requests for the token ids of `words`, which must be distinct and sorted by hash."""
    return blocks.messages(
        sender_id,
        blocks.assign_buckets(arrays.text_hashes(words), n_buckets),
        word_bytes=lambda s: arrays.to_utf8_buffer(words[s])[0],
        word_sizes=pc.binary_length(words).to_numpy().astype(np.int32).__getitem__,
    )


def _deduplicate_requested_words(
    requests: pa.Table,
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct words across the requests, and each request's indices into them."""
    sizes = blocks.unpack_all(requests["word_sizes"])
    unique_words, inverse = _factorize_by_hash(
        arrays.to_string_array(
            blocks.concat_responses(requests, "word_bytes"), np.concatenate(sizes)
        )
    )
    return unique_words, np.split(inverse, np.cumsum(list(map(len, sizes)))[:-1])


def _build_encode_responses(
    requests: pa.Table, encode_fn: Callable[[pa.Array], pa.Array]
) -> pa.Table:
    unique_words, indices_by_request = _deduplicate_requested_words(requests)
    ids_by_request = list(map(encode_fn(unique_words).take, indices_by_request))
    return blocks.build_responses(
        requests,
        ids=[token_ids.flatten().to_numpy() for token_ids in ids_by_request],
        id_counts=[
            token_ids.value_lengths().to_numpy() for token_ids in ids_by_request
        ],
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoded = []
    for start in range(0, len(words), _ENCODE_BATCH):
        batch = tokenizer.encode_batch_fast(
            words.slice(start, _ENCODE_BATCH).to_pylist(), add_special_tokens=False
        )
        encoded.append(
            pa.array([encoding.ids for encoding in batch], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(encoded)


def _token_ids_from_responses(responses: pa.Table) -> pa.Array:
    ids = pa.array(blocks.concat_responses(responses, "ids").astype(np.int32))
    return pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(blocks.concat_responses(responses, "id_counts")), ids
    )


def _assemble_token_ids(block: blocks.Block, responses: pa.Table) -> pa.Array:
    ids_by_word = _token_ids_from_responses(responses)
    positions = block["positions"]
    ids = [
        ids_by_word.take(positions[chunk]).values
        for chunk in arrays.steps(len(positions))
    ]
    sizes = ids_by_word.value_lengths().to_numpy()[positions]
    offsets = arrays.prefix_sums_at(
        sizes, arrays.sizes_to_offsets(block["word_counts"])
    )
    return pa.ListArray.from_arrays(
        offsets, pa.chunked_array(ids, pa.int32()).combine_chunks()
    )


def _decode(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    batch_starts = range(0, len(ids), _DECODE_BATCH)
    return pa.concat_arrays(
        [
            _join_pieces(ids.slice(start, _DECODE_BATCH), pieces)
            for start in batch_starts
        ]
    )


def _join_pieces(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    unknown_id = len(pieces) - 1
    flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
    flat_ids = np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    data = bytearray()
    for chunk in arrays.steps(len(flat_ids)):
        data += arrays.to_utf8_buffer(pieces.take(flat_ids[chunk]))[0].data
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int32)[flat_ids]
    offsets = arrays.prefix_sums_at(
        sizes, arrays.sizes_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
    ).tolist()
    view = memoryview(data)
    return pa.array(
        [
            str(view[a:b], "utf-8", "replace")
            for a, b in zip(offsets[:-1], offsets[1:], strict=True)
        ],
        pa.string(),
    )
