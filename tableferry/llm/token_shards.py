"""A file format for Simple-8b encoded token ids that supports random-access range reads.

A shard consists of little-endian 64-bit integers:

1. Data: the packed words for the concatenated token ids of all documents.
2. Block index: the word offset of each block of token ids.
3. Document index: each document's id, a validity flag for that id, and its token count.
4. Footer: the word, block and document counts, followed by ``MAGIC``.
"""

from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tableferry.llm.batches import lengths_to_offsets
from tableferry.llm.simple8b import BLOCK_VALUES, pack, unpack

MAGIC = int.from_bytes(b"TOKS8B01", "little")

_SIGNED, _WORD = np.dtype("<i8"), np.dtype("<u8")
_FOOTER_FIELDS, _DOCUMENT_FIELDS = 4, 3


class ShardWriter:
    """Streams token ids to a file, buffering only the index and less than one block of ids."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._pending = np.zeros(0, np.uint32)
        self._words = 0
        self._blocks: list[np.ndarray] = []
        self._documents = [np.zeros((0, _DOCUMENT_FIELDS), np.int64)]

    def _write(self, values: np.ndarray) -> None:
        self._file.write(values.astype(_WORD).tobytes())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, block_offsets = pack(token_ids)
        self._write(words)
        self._blocks.append(block_offsets + self._words)
        self._words += len(words)

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        columns = doc_ids.fill_null(0).to_numpy(), has_id, np.diff(offsets)
        self._documents.append(np.stack(columns, axis=1))
        token_ids = np.concatenate([self._pending, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % BLOCK_VALUES
        self._write_blocks(token_ids[:aligned_length])
        self._pending = token_ids[aligned_length:]

    def finish(self) -> tuple[int, int]:
        """Write the last block, indexes and footer, and return the document and token counts."""
        self._write_blocks(self._pending)
        block_offsets = np.concatenate(self._blocks)
        documents = np.concatenate(self._documents)
        self._write(block_offsets)
        self._write(documents)
        self._write(np.array([self._words, len(block_offsets), len(documents), MAGIC]))
        return len(documents), int(documents[:, -1].sum())


class ShardReader:
    """Loads a shard's ``doc_ids`` and token ``offsets``, and reads token ids on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() // _WORD.itemsize - _FOOTER_FIELDS
        num_words, num_blocks, num_documents, magic = (
            self._read(footer_offset, _FOOTER_FIELDS) if footer_offset >= 0 else [0] * 4
        )
        if (
            magic != MAGIC
            or footer_offset
            != num_words + num_blocks + _DOCUMENT_FIELDS * num_documents
        ):
            raise ValueError("This is not a whole token shard")
        index = self._read(num_words, footer_offset - num_words)
        self._blocks = np.append(index[:num_blocks], num_words)
        doc_ids, has_id, token_counts = (
            index[num_blocks:].reshape(-1, _DOCUMENT_FIELDS).T
        )
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = lengths_to_offsets(token_counts)

    def _read(self, word_offset: int, count: int) -> np.ndarray:
        data = self._file.read_at(count * _WORD.itemsize, word_offset * _WORD.itemsize)
        return np.frombuffer(data, _SIGNED)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        block, offset = divmod(start, BLOCK_VALUES)
        start_word, stop_word = self._blocks[[block, -(-stop // BLOCK_VALUES)]]
        return unpack(self._read(start_word, stop_word - start_word).view(_WORD))[
            offset : offset + stop - start
        ]
