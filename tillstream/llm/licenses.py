"""Detect license notices in documents using patience alignment against templates.

Every match contains its template's first keyword, so the full text is scanned for those keywords
and the template is aligned around each occurrence (the seed). Aligning locally keeps words unique
when a document has several notices. If template words remain unmatched, the alignment is widened
to the sentence boundaries, regardless of distance. No shuffle is required.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, get, lit, sort_array

from tillstream.llm.documents import annotate, column_named
from tillstream.llm.license_templates import TEMPLATES, Template
from tillstream.llm.patience import align
from tillstream.llm.words import NOT_ALPHANUMERIC, Words, lookup_vocab_indices

_NOTICES_SCHEMA = "notices array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
_RESULT_COLUMNS = ("license", "coverage", "licenses", "notices")
_SENTENCE_END = re.compile(
    r"""
    [.!?] (?<=\w{5}.) ["')”’]? \s                           # a stop after a long word
    | [.!?] (?<!\b[A-Z].) (?<!\n\d.) ["')”’]? \s++ (?![a-z\d(])  # no abbreviation or list number
    | [。！？]
    | \n (?<!:\n) (?<!:\r\n) [ \t\r]*+ \n                   # a blank line that opens no list
    """,
    re.VERBOSE,
)


class _Pattern(NamedTuple):
    license: str
    words: tuple[str, ...]
    key_words: tuple[str, ...]
    sentences: tuple[int, ...]


class _Match(NamedTuple):
    license: str
    coverage: float
    seed: int
    places: list[int]
    is_widened: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the license notices found in its text.

    A notice is an alignment that covers at least ``min_coverage`` of a template's words and all
    its keywords. Matching ignores case, punctuation and line breaks. Any number of words may be
    inserted within the template's sentences; a match may extend into adjacent sentences by a third
    of the template length on either side. A notice is never widened across another notice. When
    notices overlap, the one with the most matched words is kept; ties are broken by higher
    coverage, then shorter span, then alphabetical order of license.

    - ``notices``: license, coverage and code point span of each notice, best match first.
    - ``license``, ``coverage``: from the best match; null and 0 for no match or a null text.
    - ``licenses``: the distinct licenses, sorted.

    These replace ``keep`` columns of the same name. Texts are never truncated, duplicate rows are
    preserved, and empty input produces empty output.
    """
    patterns = defaultdict(list)
    for template in templates:
        words, keywords = map(_tokenize, (template.text, template.key_words))
        pattern = _Pattern(
            template.license, words, keywords, _find_sentence_offsets(template.text)
        )
        if not pattern.key_words or not set(pattern.key_words) <= set(pattern.words):
            raise ValueError(
                f"a template of {template.license} needs key words from its own text"
            )
        patterns[pattern.key_words[0]].append(pattern)

    def scan_batch(batch: pa.RecordBatch) -> list:
        return [_find_notices(batch["text"], patterns, min_coverage)]

    passthrough_cols = [name for name in keep if name.lower() not in _RESULT_COLUMNS]
    best_notice = get("notices", 0)
    return annotate(docs, scan_batch, _NOTICES_SCHEMA, passthrough_cols).select(
        *map(column_named, passthrough_cols),
        best_notice["license"].alias("license"),
        coalesce(best_notice["coverage"], lit(0.0)).alias("coverage"),
        sort_array(array_distinct("notices.license")).alias("licenses"),
        "notices",
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, NOT_ALPHANUMERIC, at_signs=True)


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(_split_words(pa.array([text])).values.to_pylist())


def _find_sentence_offsets(text: str) -> tuple[int, ...]:
    """Return the position of each sentence's first word, followed by the total word count."""
    return tuple(
        np.unique(_split_words(pa.array(_SENTENCE_END.split(text))).first).tolist()
    )


def _find_notices(
    texts: pa.Array, patterns: dict[str, list[_Pattern]], min_coverage: float
) -> list[list]:
    def sort_key(match: _Match) -> tuple:
        first, last = match.places[0], match.places[-1]
        return -len(match.places), -match.coverage, last - first, match.license, first

    words = _split_words(texts)
    matches = [
        m for m in _find_matches(texts, words, patterns) if m.coverage >= min_coverage
    ]
    selected, (is_covered, is_seed) = [], np.zeros((2, len(words.values)), bool)
    is_seed[[match.seed for match in matches]] = True
    for match in sorted(matches, key=sort_key):
        span = slice(match.places[0], match.places[-1] + 1)
        spans_other_seed = (
            match.is_widened and is_seed[span].sum() > is_seed[match.places].sum()
        )
        if not spans_other_seed and not is_covered[span].any():
            is_covered[span] = True
            selected.append(match)

    spans = [(match.places[0], match.places[-1]) for match in selected]
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    notices = [[] for _ in words.counts]
    starts, ends = words.char_spans(first, last)
    for match, text_id, start, end in zip(
        selected, words.owners_at(first), starts, ends
    ):
        notices[text_id].append((match.license, match.coverage, start, end))
    return notices


def _find_matches(
    texts: pa.Array, words: Words, patterns: dict[str, list[_Pattern]]
) -> Iterator[_Match]:
    seeds = np.flatnonzero(
        lookup_vocab_indices(words.values, pa.array(list(patterns), pa.string())) >= 0
    )
    for text_id in np.unique(words.owners_at(seeds)).tolist():
        start, end = words.first[text_id : text_id + 2].tolist()
        text = _IndexedText(texts[text_id].as_py(), words.values[start:end])
        for keyword in sorted(patterns.keys() & text.places.keys()):
            for seed, pattern in product(text.places[keyword], patterns[keyword]):
                for positions, is_widened in text.alignments(seed, pattern):
                    coverage = len(positions) / len(pattern.words)
                    batch_positions = [start + pos for pos in positions]
                    yield _Match(
                        pattern.license,
                        coverage,
                        start + seed,
                        batch_positions,
                        is_widened,
                    )


class _IndexedText:
    """A tokenised text with a positional word index and sentence offsets."""

    def __init__(self, text: str, words: pa.Array):
        self.words = tuple(words.to_numpy(zero_copy_only=False))
        self.sentences = _find_sentence_offsets(text)
        self.places = defaultdict(list)
        for pos, word in enumerate(self.words):
            self.places[word].append(pos)

    def alignments(
        self, seed: int, pattern: _Pattern
    ) -> Iterator[tuple[list[int], bool]]:
        """Yield the local alignment around ``seed``, then a widened one if it matches more words."""
        length = len(pattern.words)
        seed_offset = pattern.words.index(self.words[seed])
        start = max(seed - seed_offset - length // 3, 0)
        end = seed - seed_offset + length + length // 3
        local = [
            start + pos
            for pos in _find_aligned_positions(self.words[start:end], pattern)
        ]
        if local:
            yield local, False
        if len(local) == length:
            return

        first_sentence = bisect_right(self.sentences, seed) - bisect_right(
            pattern.sentences, seed_offset
        )
        bounds = self.sentences[
            max(first_sentence, 0) : first_sentence + len(pattern.sentences)
        ]
        before = self._outwards(
            pattern.words[:seed_offset], min(start, bounds[0]), seed, -1
        )
        after = self._outwards(
            pattern.words[seed_offset + 1 :], seed + 1, max(end, bounds[-1]), 1
        )
        widened = [*before, seed, *after]
        if len(widened) > len(local) and {
            self.words[pos] for pos in widened
        }.issuperset(pattern.key_words):
            yield widened, True

    def _outwards(
        self, target_words: tuple[str, ...], start: int, end: int, step: int
    ) -> list[int]:
        """Return positions in ``[start, end)`` aligned with ``target_words`` in direction ``step``.

        The window contains only the nearest occurrences of each target word, to keep them unique.
        The occurrence limit doubles until all target words present in the range are matched or
        the window includes every occurrence.
        """
        occurrences = []
        for word, count in Counter(target_words).items():
            positions = self.places.get(word, [])
            in_range = range(bisect_left(positions, start), bisect_left(positions, end))
            occurrences.append((positions, in_range[::step], count))
        max_matches = sum(
            min(len(in_range), count) for _, in_range, count in occurrences
        )
        n_occurrences = sum(len(in_range) for _, in_range, _ in occurrences)
        best, window, factor = [], [], 1
        while len(best) < max_matches and len(window) < n_occurrences:
            nearest = (
                positions[i]
                for positions, in_range, count in occurrences
                for i in in_range[: factor * count]
            )
            window = sorted(nearest)[::step]
            pairs = align([self.words[pos] for pos in window], target_words[::step])
            best = max(best, [window[i] for i, _ in pairs], key=len)
            factor *= 2
        return best[::step]


@lru_cache(maxsize=4096)
def _find_aligned_positions(window: tuple[str, ...], pattern: _Pattern) -> list[int]:
    """Return window positions aligned with the pattern, or ``[]`` if any keyword is unmatched."""
    positions = [pos for pos, _ in align(window, pattern.words)]
    return (
        positions
        if {window[pos] for pos in positions}.issuperset(pattern.key_words)
        else []
    )
