"""Batch tokenization using a Hugging Face ``tokenizers`` JSON definition."""

import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstream.llm.words import Words, hash_words, utf8_buffers

_CACHED_WORDS = 600_000
_CACHED_WORD_LENGTH = 32

# A plain word consists of Latin-1 letters with optional trailing ASCII punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(string.punctuation)}]*$"
_PROBE_TEXT = " ".join(
    [
        " It's a  probe,\tof\n\nwhite\r\nspace\x0b1 2\x0c. . é ́x",
        _LETTERS,
        *(f"Word{punct} words{punct}{punct}" for punct in string.punctuation),
    ]
)


class _WordCache:
    """Bounded cache from words to packed token ids, with vectorized lookups."""

    def __init__(self):
        self._words = pa.nulls(1, pa.large_string())
        self._ids = pa.nulls(1, pa.large_binary())
        # Sorted hashes and their rows. A null sentinel with the max hash keeps searches in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null on a miss. Compares words to rule out hash collisions."""
        hashes = hash_words(words)
        rows = np.empty(len(words), np.int32)
        order = np.argsort(hashes)
        rows[order] = self._rows.take(np.searchsorted(self._hashes, hashes.take(order)))
        is_hit = pc.equal(self._words.take(rows), words)
        return self._ids.take(pc.if_else(is_hit, rows, None))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Add words within the length limit until the cache is full."""
        is_short = pc.utf8_length(words).to_numpy() <= _CACHED_WORD_LENGTH
        to_cache = np.flatnonzero(is_short)[: _CACHED_WORDS + 1 - len(self._words)]
        if not len(to_cache):
            return
        hashes = hash_words(words)[to_cache]
        order = np.argsort(hashes)
        insert_at = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_at, hashes[order])
        self._rows = np.insert(self._rows, insert_at, len(self._words) + order)
        self._words = pa.concat_arrays([self._words, words.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


class Encoder:
    """Batch encoder that matches the tokenizer's output exactly, without adding special tokens.

    A probe text checks whether the tokenizer discards whitespace and treats a run of letters as one
    word. If so, distinct words are encoded once and stored in a bounded cache, and plain words go
    directly to the tokenizer's model, which is several times faster. Otherwise the encoder falls
    back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._known = _WordCache()
        ids_by_word = self._encode_words(
            pa.array(_PROBE_TEXT.split(), pa.large_string())
        )
        self._goes_by_word = b"".join(ids_by_word.to_pylist()) == self._encode_text(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the ``len(texts) + 1`` text offsets into them."""
        if self._goes_by_word:
            words = Words.split(texts, lower=False)
            indices, vocabulary = words.encode()
            encoded = self._encode_words(vocabulary).take(indices)
            bounds = words.first
        else:
            encoded = self._encode_texts(texts.fill_null(""))
            bounds = np.arange(len(texts) + 1)
        data, offsets = utf8_buffers(encoded)
        return data.view("<u4"), offsets[bounds] // 4

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return packed ids per word, encoding a plain word's letters and suffix separately."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        letters = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), "")
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words, _LETTERS), words
        ).dictionary_encode()
        return pc.binary_join_element_wise(
            self._known_or(self._encode_letters, letters),
            self._known_or(self._encode_texts, remainders.dictionary).take(
                remainders.indices
            ),
            pa.scalar(b"", pa.large_binary()),
        )

    def _known_or(
        self, encode_fn: Callable[[pa.Array], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return packed ids per word, calling ``encode_fn`` on the distinct cache misses."""
        cached = self._known.get(words)
        if not cached.null_count:
            return cached
        misses = words.filter(cached.is_null()).dictionary_encode()
        ids = encode_fn(misses.dictionary)
        self._known.add(misses.dictionary, ids)
        return pc.replace_with_mask(cached, cached.is_null(), ids.take(misses.indices))

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        normalized = "\0".join(words.to_numpy(zero_copy_only=False)).translate(
            self._spellings
        )
        ids, offsets = [], [0]
        for tokens in map(self._model.tokenize, normalized.split("\0")):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        buffers = [
            None,
            pa.py_buffer(4 * np.array(offsets, np.int64)),
            pa.py_buffer(_pack_ids(ids)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
