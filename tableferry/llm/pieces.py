"""Tokenize a batch of texts by splitting them into pieces and encoding each distinct piece once.

A piece starts at a space before a word, or at a period or comma after a letter. Tokenizers that
never merge across word boundaries produce the same ids piece by piece as for the whole text. Token
ids are passed as binary values of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tableferry.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    iter_text_sub_batches,
)

TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PIECE_BYTES_PER_BATCH = 1 << 16
_VALIDATION_TEXT = (
    "One of the 12 3 wörds . . It's  in a\n\n line,\n of the text, e.g. a.com "
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding and check it supports piecewise encoding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    pieces = _split_into_pieces(
        pa.array([_VALIDATION_TEXT]), _build_word_start_mask(tokenizer)
    )[0].to_pylist()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    piecewise_ids = [token_id for piece in pieces for token_id in encode(piece).ids]
    may_span_pieces = any(
        token.lstrip or token.rstrip or {*" .,"} & {*token.content}
        for token in added_tokens
    )
    if may_span_pieces or piecewise_ids != encode(_VALIDATION_TEXT).ids:
        raise ValueError(f"The tokens of {path} reach beyond the ends of words")
    return tokenizer


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values that cannot start whitespace or an added token."""
    added_lead_bytes = (
        token.content.encode()[0]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    word_start_mask = np.arange(256) > 0x20
    word_start_mask[[*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]] = False
    return word_start_mask


def _split_into_pieces(
    texts: pa.Array, word_start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split each text into one or more pieces and return the pieces with per-text offsets."""
    data, offsets = flat_bytes(texts)
    is_space = np.append(data == 0x20, False)
    is_space[offsets - 1] = False
    spaces = np.flatnonzero(is_space)
    punctuation = np.flatnonzero((data == 0x2C) | (data == 0x2E))
    spaces = spaces[word_start_mask[data[spaces + 1]]]
    punctuation = punctuation[_IS_LETTER[data[punctuation - 1]]]
    boundaries = np.sort(np.concatenate([offsets, spaces, punctuation]), kind="stable")
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Encoder(Protocol):
    """Encodes each piece as one binary value of token ids, matching its ``tokenizer``'s output."""

    tokenizer: Tokenizer

    def encode(self, pieces: pa.Array) -> pa.Array: ...


class LibraryEncoder:
    """Encodes with the ``tokenizers`` library. The tokens must cover every byte of the input.

    Pieces are concatenated for encoding, and the ids are split back per piece by token length.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._opens_word = _build_word_start_mask(self.tokenizer)
        token_sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(token.content.encode())
        self._sizes = np.zeros(max(token_sizes) + 1, np.int64)
        self._sizes[list(token_sizes)] = list(token_sizes.values())
        covered_bytes = self._sizes[self._ids([_VALIDATION_TEXT])].sum()
        if self.tokenizer.normalizer or covered_bytes != len(_VALIDATION_TEXT.encode()):
            raise ValueError(
                f"The tokens of {path} do not spell out the bytes of a text"
            )

    def _ids(self, texts: list[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self.tokenizer.encode_batch_fast([texts], **options)[0].ids, TOKEN_ID
        )

    def encode(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(pieces)
        multibyte = np.flatnonzero(np.diff(offsets) > 1)
        mergeable = multibyte[
            (data[offsets[multibyte]] == 0x20)
            & self._opens_word[data[offsets[multibyte] + 1]]
        ]
        boundaries = np.delete(offsets, mergeable[mergeable > 0])
        ids = self._ids(
            [
                data[start:stop].tobytes().decode()
                for start, stop in pairwise(boundaries)
            ]
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )


def encode_by_pieces(
    batch: pa.Array, encoder: Encoder
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token ids and per-text offsets for each sub-batch. Null text is treated as empty."""
    word_start_mask = _build_word_start_mask(encoder.tokenizer)
    split_batches = [
        _split_into_pieces(texts, word_start_mask)
        for texts in iter_text_sub_batches([batch])
    ]
    dictionary_chunks = (
        pa.chunked_array([pieces for pieces, _ in split_batches])
        .dictionary_encode()
        .chunks
    )
    distinct_batches = iter_text_sub_batches(
        [dictionary_chunks[0].dictionary], _PIECE_BYTES_PER_BATCH
    )
    encoded = pa.concat_arrays([encoder.encode(pieces) for pieces in distinct_batches])
    for pieces, (_, offsets) in zip(dictionary_chunks, split_batches, strict=True):
        data, piece_offsets = flat_bytes(encoded.take(pieces.indices))
        yield data.view(TOKEN_ID), piece_offsets[offsets] // TOKEN_ID.itemsize
