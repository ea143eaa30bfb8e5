"""Vectorized word splitting for Arrow string arrays, with no Python object allocated per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# UTF-8 (lead byte, min second byte, max second byte, byte length) of Unicode symbol blocks:
# Latin-1 symbols, general punctuation through arrows, CJK punctuation, and emoji.
_SYMBOL_RANGES = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0xAF, 3),
    (0xE3, 0x80, 0x80, 3),
    (0xF0, 0x9F, 0x9F, 4),
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_POSITION_MULTIPLIER = splitmix64(np.arange(1))[0]


def utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their ``len(strings) + 1`` zero-based offsets."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. Null texts have no words."""

    values: pa.Array
    first: np.ndarray
    _utf8: np.ndarray
    _text_starts: np.ndarray
    _edges: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        separators: bytes = WHITESPACE,
        lower: bool = True,
        at_signs: bool = False,
    ) -> Self:
        """Split texts on ASCII ``separators``.

        ``at_signs`` also splits on non-ASCII symbols and punctuation. ``lower`` lowercases A-Z.
        """
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        utf8, text_starts = utf8_buffers(padded)
        data = (_mask_symbols(utf8) if at_signs else utf8).tobytes()
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(data.translate(is_word_byte), bool)
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        offsets = lengths_to_offsets(bounds[1::2] - bounds[::2])
        word_bytes = data.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        values = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )
        return cls(
            values, np.searchsorted(bounds, text_starts) // 2, utf8, text_starts, bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, "right") - 1

    def encode(self, fold_case: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words as ``(indices, vocabulary)``, optionally lowercased."""
        encoded = self.values.dictionary_encode()
        if not fold_case:
            return encoded.indices.to_numpy(), encoded.dictionary
        lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
        return (
            lowercased.indices.take(encoded.indices).to_numpy(),
            lowercased.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_words(self.values)

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text start and end code point offsets of words ``first`` through ``last``."""
        continuations = np.flatnonzero(self._utf8 & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_starts = to_char_offsets(self._text_starts[self.owners_at(first)])
        starts = self._edges[2 * first]
        ends = self._edges[2 * last + 1]
        return (
            to_char_offsets(starts) - text_starts,
            to_char_offsets(ends) - text_starts,
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte chunks."""
    data, offsets = utf8_buffers(words)
    windows = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = windows[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return splitmix64(chunks + remaining.view(np.uint64) * _POSITION_MULTIPLIER)

    lengths = np.diff(offsets)
    hashes = hash_chunks(offsets[:-1], lengths)
    # Most words fit in a single 8-byte chunk.
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = lengths[long_words] - 1 >> 3
    words = np.repeat(long_words, extra_chunks)
    consumed = 8 * concat_ranges(1, extra_chunks)
    np.add.at(
        hashes, words, hash_chunks(offsets[words] + consumed, lengths[words] - consumed)
    )
    return hashes


def lookup_vocab_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def _mask_symbols(utf8: np.ndarray) -> np.ndarray:
    masked = utf8.copy()
    lead_offsets = np.flatnonzero(utf8 >= 0xC2)
    first_byte = utf8[lead_offsets]
    second_byte = utf8[lead_offsets + 1]
    for lead, low, high, length in _SYMBOL_RANGES:
        starts = lead_offsets[
            (first_byte == lead) & (second_byte >= low) & (second_byte <= high)
        ]
        masked[starts[:, None] + np.arange(length)] = ord(" ")
    return masked
