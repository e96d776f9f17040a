"""Vectorized word tokenization. A word is a run of characters other than ASCII whitespace."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logkiln.llm.arrays import GOLDEN_GAMMA, texts_to_buffers, expand_segments, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as a flat byte buffer with offsets.

    Word `i` is `data[offsets[i]:offsets[i + 1]]`, including one trailing space. Text `t` contains
    the words from `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = mix64(chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        word_idx, chunk_idx = expand_segments((lengths - 1) // 8)
        byte_offsets = 8 * (chunk_idx + 1)
        tail_chunks = (
            chunks[starts[word_idx] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(
                tail_chunks + byte_offsets.astype(np.uint64) * np.uint64(GOLDEN_GAMMA)
            ),
        )
        return hashes


def split_words(
    texts: pa.Array, translation_table: bytes = PRESERVE_CASE
) -> TokenizedTexts:
    """Normalize texts with `translation_table` and split them into words. Nulls yield no words."""
    raw_bytes, text_offsets = texts_to_buffers(texts)
    normalized = np.frombuffer(
        np.insert(raw_bytes, text_offsets[1:], _SPACE)
        .tobytes()
        .translate(translation_table),
        np.uint8,
    )
    in_word = normalized != _SPACE
    is_word_end = np.zeros(len(normalized), bool)
    is_word_end[1:] = in_word[:-1] & ~in_word[1:]
    keep_mask = in_word | is_word_end
    return TokenizedTexts(
        data=normalized[keep_mask],
        offsets=np.concatenate([[0], np.flatnonzero(is_word_end[keep_mask]) + 1]),
        bounds=np.searchsorted(
            np.flatnonzero(is_word_end), text_offsets + np.arange(len(text_offsets))
        ),
    )
