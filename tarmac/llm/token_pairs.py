"""Encode the same texts with two tokenizers, tracking the byte range of every token."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import arrays, bpe

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"
_ENCODE_BATCH = 10_000
_WORDS_PER_BATCH = 25_000
# Bytes that cannot be the last byte of a whitespace character or the space marker.
_ENDS_WORD = bpe.IS_NON_SPACE_END_BYTE & (np.arange(256) != _SPACE_MARK.encode()[-1])


class Tokens(NamedTuple):
    """One tokenizer's output in order: each token's document index, id and byte range within the batch."""

    doc: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class TokenizerPair(NamedTuple):
    """A byte-level BPE tokenizer from the `tokenizers` library (side A) and a SentencePiece model (side B).

    Both encode the text with a leading space. No special tokens are added, and special token strings in the
    input are treated as plain text. `pieces` maps token ids to bytes for each side.
    """

    byte_bpe: Tokenizer
    piece_model: SentencePieceProcessor
    pieces: tuple[pa.Array, pa.Array]

    @classmethod
    def load(
        cls, byte_bpe_path: str | None = None, piece_model_path: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizers. Paths default to files in the TOKENIZER_DIR directory."""
        byte_bpe = bpe.load_tokenizer(byte_bpe_path)[0]
        model_file = Path(
            piece_model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
        )
        piece_model = SentencePieceProcessor(model_proto=model_file.read_bytes())
        return cls(
            byte_bpe,
            piece_model,
            (bpe.build_piece_table(byte_bpe), _piece_bytes(piece_model)),
        )

    def batches(self, texts: pa.Array) -> Iterator[tuple[Tokens, Tokens]]:
        """Yield both tokenizers' tokens for the same span of input, up to `_WORDS_PER_BATCH` words at a time.

        Neither tokenizer merges across word boundaries, so each distinct word is encoded once and a long
        text can span batches. Texts that are empty, or that do not round-trip byte for byte through both
        tokenizers, produce no tokens.
        """
        words, word_ids, bounds = _distinct_words(texts)
        if not len(words):
            return
        encoded = self._encode(words)
        is_lossy = ~_is_round_trip(encoded[0], self.pieces[0], words) | ~_is_round_trip(
            encoded[1], self.pieces[1], words
        )
        is_valid_doc = np.ones(len(texts), bool)
        is_valid_doc[
            np.searchsorted(bounds, np.flatnonzero(is_lossy[word_ids]), "right") - 1
        ] = False
        piece_sizes = [pc.binary_length(pieces).to_numpy() for pieces in self.pieces]
        for start in range(0, len(word_ids), _WORDS_PER_BATCH):
            docs = arrays.offsets_to_segment_ids(
                bounds.clip(start, start + _WORDS_PER_BATCH)
            )
            batch_word_ids, docs = (
                word_ids[start : start + _WORDS_PER_BATCH][is_valid_doc[docs]],
                docs[is_valid_doc[docs]],
            )
            if len(docs):
                yield tuple(
                    _build_tokens(
                        encoded[side].take(batch_word_ids), docs, piece_sizes[side]
                    )
                    for side in range(2)
                )

    def _encode(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.byte_bpe.encode_special_tokens = True
        side_a, side_b = [], []
        for start in range(0, len(words), _ENCODE_BATCH):
            batch = (
                words.slice(start, _ENCODE_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.byte_bpe.encode_batch_fast(batch, add_special_tokens=False)
            side_a.append(_id_lists([encoding.ids for encoding in encodings]))
            # Strip the leading space because SentencePiece adds its own.
            side_b.append(
                _id_lists(
                    self.piece_model.encode([word[1:] for word in batch], num_threads=1)
                )
            )
        return pa.concat_arrays(side_a), pa.concat_arrays(side_b)


def _piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
        raise ValueError(
            "only SentencePiece models whose pieces stay within a word are supported"
        )
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    return pa.array(token_bytes, pa.large_binary())


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words, returning the distinct words, each occurrence's index and each text's word offsets.

    Each text is prefixed with a space, then split before every space that follows a visible character and
    is not the text's last byte. Every word therefore starts with a space and contains at least one more byte.
    """
    data, offsets = arrays.to_utf8_buffer(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.sizes_to_offsets(non_empty)
    is_word_start = data == ord(" ")
    is_word_start[1:] &= _ENDS_WORD[data[:-1]]
    (
        is_word_start[offsets[1:][non_empty] - 1],
        is_word_start[offsets[:-1][non_empty]],
    ) = (False, True)
    starts = np.flatnonzero(is_word_start)
    encoded = arrays.to_string_array(
        data, np.diff(starts, append=len(data))
    ).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def _id_lists(token_ids: list[list[int]]) -> pa.Array:
    bounds = arrays.sizes_to_offsets(
        np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    )
    return pa.ListArray.from_arrays(
        bounds, np.fromiter(chain.from_iterable(token_ids), np.int32, bounds[-1])
    )


def _is_round_trip(encoded: pa.Array, pieces: pa.Array, words: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words whose tokens decode to the original bytes."""
    data, offsets = arrays.to_utf8_buffer(pieces.take(encoded.values))
    decoded = arrays.to_binary_array(data, offsets[encoded.offsets.to_numpy()])
    return pc.equal(decoded, words.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _build_tokens(
    ids_by_word: pa.Array, docs: np.ndarray, piece_sizes: np.ndarray
) -> Tokens:
    ids = ids_by_word.values.to_numpy()
    bounds = arrays.sizes_to_offsets(piece_sizes.take(ids))
    return Tokens(
        np.repeat(docs, np.diff(ids_by_word.offsets.to_numpy())),
        ids,
        bounds[:-1],
        bounds[1:],
    )
