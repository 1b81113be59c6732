"""Vectorized whitespace tokenization and 64-bit word hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row and column index in a ragged array with the given row lengths."""
    row_ids = np.repeat(np.arange(len(counts)), counts)
    return row_ids, np.arange(len(row_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and replace non-alphanumerics with spaces, preserving character offsets."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return [text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(cleaned)]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each string without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


class Words:
    """The whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    Per word, ``starts`` and ``ends`` are byte offsets into ``data``, ``text_no`` is the index of
    its text, ``place`` is its position in that text and ``hashes`` is the hash of its bytes. Per
    text, ``counts`` is the word count, ``firsts`` the index of its first word and ``text_starts``
    its byte offset.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        text_bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
        word_bounds = np.searchsorted(self.starts, text_bounds)
        self.text_starts = text_bounds[:-1]
        self.firsts = word_bounds[:-1]
        self.counts = np.diff(word_bounds)
        self.text_no, self.place = ragged_indices(self.counts)
        self.hashes = self.hash_beginnings(self.ends - self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def hash_beginnings(self, lengths: np.ndarray) -> np.ndarray:
        """Hash each word's prefix of the given byte length, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        row_ids, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[row_ids]
        offset = 8 * (chunk_idx + 1)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64((chunks[self.starts[word_idx] + offset] & masks) ^ mix64(offset)),
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return np.flatnonzero(self.place + width <= np.repeat(self.counts, self.counts))

    def grams(self, offsets: Iterable[int]) -> np.ndarray:
        """Hash the n-gram at the given offsets from each word. Only valid at ``window_starts``."""
        ngram_hashes = np.zeros(len(self), np.uint64)
        for offset in offsets:
            shifted = self.hashes[offset:]
            ngram_hashes *= _FIRST_MULTIPLIER
            ngram_hashes[: len(shifted)] += shifted
        return mix64(ngram_hashes)

    def around(
        self, word_indices: np.ndarray, offsets: np.ndarray, fill_value: int = 0
    ) -> np.ndarray:
        """Return a row of context hashes per word, padded with ``fill_value`` outside its text."""
        positions = self.place[word_indices, None] + offsets
        in_bounds = (positions >= 0) & (
            positions < self.counts[self.text_no[word_indices], None]
        )
        context_hashes = self.hashes.take(word_indices[:, None] + offsets, mode="clip")
        return np.where(in_bounds, context_hashes, np.uint64(fill_value))

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is an index array or a mask."""
        return np.bincount(self.text_no[selection], minlength=len(self.counts))
