"""Byte-level BPE encoding and decoding, with words split at unmergeable byte pairs.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Words are split at
all such pairs, the fragments are merged independently in vectorized passes, and their ids are
concatenated. Only normalization and pre-tokenization are delegated to the ``tokenizers`` library.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tableferry.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    iter_text_sub_batches,
)
from tableferry.llm.frames import text_or_empty, with_computed_columns
from tableferry.llm.pieces import TOKEN_ID, encode_by_pieces, load_tokenizer

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the placeholder code points (U+0100 and up) to the unprintable bytes they represent."""
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)) - set(code_points))
    return dict(zip(code_points[-len(unprintable) :], unprintable))


class Merges:
    """BPE merge rules in rank order, as rows of (left id, right id, merged id).

    ``reach`` is an upper bound on the token length in bytes.
    """

    def __init__(self, merges: np.ndarray, reach: int):
        last_merge_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_merge_rank, merges[:, 2], np.arange(len(merges)))
        if (last_merge_rank[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError("A merge must rank after the merges that make its parts")
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._none = len(merges)
        self._merged = merges[:, 2]
        self._reach = reach
        self._pair_ranks = np.append(np.argsort(pairs), self._none)
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._none
        )

    def _due(self, ranks: np.ndarray, fragments: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that are safe to merge: no higher-priority pair is in range."""
        offsets = run_offsets(fragments, np.arange(len(ranks)) // self._reach)
        block_min = np.minimum.reduceat(ranks, offsets[:-1])
        local_min = block_min.copy()
        left = np.flatnonzero(np.diff(fragments[offsets[:-1]]) == 0)
        local_min[left] = np.minimum(local_min[left], block_min[left + 1])
        local_min[left + 1] = np.minimum(local_min[left + 1], block_min[left])
        best = np.flatnonzero(
            (ranks == np.repeat(local_min, np.diff(offsets))) & (ranks < self._none)
        )
        # Pairs overlap in a run of identical ids, so merge every other one from the run's start.
        run_positions = concat_ranges(
            0, np.diff(run_offsets(best - np.arange(len(best))))
        )
        return best[
            (run_positions % 2 == 0) & (ranks[best - run_positions - 1] != ranks[best])
        ]

    def apply(self, ids: np.ndarray, ends_fragment: np.ndarray) -> np.ndarray:
        """Apply the merges within each fragment. An id merged into its left neighbor becomes -1.

        Each pass makes at least one merge in every unfinished fragment, and many in a long one.
        """
        ids, positions = ids.copy(), np.arange(len(ids))
        fragments = ends_fragment.cumsum() - ends_fragment
        ranks = np.full(len(ids), self._none)
        changed = positions[:-1]
        while len(positions):
            changed = changed[fragments[changed] == fragments[changed + 1]]
            ranks[changed] = self._ranks(
                ids[positions[changed]], ids[positions[changed + 1]]
            )
            to_merge = self._due(ranks, fragments)
            is_active = np.isin(fragments, fragments[to_merge], kind="table")
            ids[positions[to_merge]], ids[positions[to_merge + 1]] = (
                self._merged[ranks[to_merge]],
                -1,
            )
            ranks[to_merge], is_active[to_merge + 1] = -1, False
            positions = positions[is_active]
            fragments = fragments[is_active]
            ranks = ranks[is_active]
            is_new = ranks < 0
            ranks[is_new], changed = self._none, np.flatnonzero(
                is_new[:-1] | is_new[1:]
            )
        return ids


class Vocabulary:
    """A byte-level BPE vocabulary from a tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        spec = json.loads(self.tokenizer.to_str())
        self._check(spec, path)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = spec["model"]["merges"]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(
            np.array(merges, np.int64).reshape(-1, 3), max(map(len, vocab))
        )

        # Represent each added token as a one-character word outside the byte-level alphabet.
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        base_size = max(map(ord, ByteLevel.alphabet())) + 1
        self._added_letters = {
            token: chr(base_size + i) for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(map(re.escape, added_tokens), key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._letter_ids = np.zeros((2, base_size + len(added_tokens)), np.int64)
        self._letter_ids[:, base_size:] = list(added_tokens.values())
        for char in ByteLevel.alphabet():
            self._letter_ids[:, ord(char)] = vocab[char], vocab[char + suffix]

        code_points = _to_code_points(
            " ".join(token.removesuffix(suffix) for token in vocab)
        )
        self.can_adjoin = np.zeros((base_size + len(added_tokens),) * 2, bool)
        self.can_adjoin[code_points[:-1], code_points[1:]] = True

        token_bytes = [b""] * (max((vocab | added_tokens).values()) + 1)
        unicode_to_byte = _build_unicode_to_byte_map()
        for token, token_id in (vocab | added_tokens).items():
            if spec["decoder"] and token not in added_tokens:
                token_bytes[token_id] = token.translate(unicode_to_byte).encode(
                    "latin-1"
                )
            else:
                token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if spec["decoder"] else b" "

    @staticmethod
    def _check(spec: dict, path: str) -> None:
        model = spec["model"]
        decoder = spec["decoder"] or {"type": "ByteLevel"}
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            spec["pre_tokenizer"]
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        if (
            decoder["type"] != "ByteLevel"
            or any(model[option] for option in _UNSUPPORTED_OPTIONS)
            or any(token["single_word"] for token in spec["added_tokens"])
            or any(
                token["normalized"] and spec["normalizer"]
                for token in spec["added_tokens"]
            )
        ):
            raise ValueError(f"{path} uses options beyond plain byte-level BPE")

    def _words(self, texts: list[str]) -> tuple[list[str], list[int]]:
        """Pre-tokenize the texts. Return the words (one character per byte) and per-text offsets."""
        normalizer = self.tokenizer.normalizer
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        words, offsets = [], [0]
        for text in texts:
            for part in self._added.split(text):
                if part in self._added_letters:
                    words.append(self._added_letters[part])
                elif part:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            offsets.append(len(words))
        return words, offsets

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece of text as token ids packed into one binary value."""
        words, text_offsets = self._words(pieces.to_pylist())
        code_points = _to_code_points("".join(words))
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        ends_word = np.zeros(len(code_points), bool)
        ends_word[word_offsets[1:] - 1] = True
        ends_fragment = (
            ends_word | ~self.can_adjoin[code_points, np.roll(code_points, -1)]
        )
        ids = self._merges.apply(
            self._letter_ids[ends_word.astype(int), code_points], ends_fragment
        )
        offsets = lengths_to_offsets(ids >= 0)[word_offsets[text_offsets]]
        return to_binary_array(ids[ids >= 0].astype(TOKEN_ID), offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        known = np.flatnonzero(ids < len(self._spellings))
        offsets = np.searchsorted(known, offsets)
        token_bytes = self._spellings.take(ids[known])
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def with_tokens(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit integers).

    The ids match what the ``tokenizers`` library returns for the whole text without adding special
    tokens. If ``decode`` is set, the same pass decodes them into a ``decoded`` column. Each row's
    result depends only on its text; a null text has no tokens.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            for ids, offsets in encode_by_pieces(texts, vocabulary):
                decoded = [vocabulary.decode(ids, offsets)] if decode else []
                yield [np.diff(offsets), to_binary_array(ids, offsets), *decoded]

    schema = "n_tokens long, token_ids binary" + (", decoded string" if decode else "")
    return with_computed_columns(docs, text_or_empty(), encode_batches, schema)


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens. Null is treated as empty."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for data, offsets in map(flat_bytes, iter_text_sub_batches(batches)):
            yield [vocabulary.decode(data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize)]

    return with_computed_columns(df, col("token_ids"), decode_batches, "decoded string")
