"""Sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Match]:
    """Return sorted ``(text index, template index)`` pairs of matching words.

    Words that are unique in both sequences and appear in the same order become anchors. The gaps
    between anchors are aligned the same way, since a repeated word may be unique within a gap. In a
    gap without anchors, only the common prefix and suffix are matched.
    """
    matches = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        template_pos = _unique_word_positions(template, template_range)
        text_pos = _unique_word_positions(text, text_range)
        common = [
            (text_pos[word], template_pos[word])
            for word in text_pos
            if word in template_pos
        ]
        anchors = longest_increasing_subsequence(common) or _match_prefix_and_suffix(
            text, template, text_range, template_range
        )
        if anchors:
            matches += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += [gap for gap in new_gaps if all(gap)]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Find a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, int]:
    counts = Counter(words[pos] for pos in positions)
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _match_prefix_and_suffix(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[Match]:
    def match_prefix(text_range: range, template_range: range) -> list[Match]:
        matches = []
        for i, j in zip(text_range, template_range):
            if text[i] != template[j]:
                break
            matches.append((i, j))
        return matches

    prefix = match_prefix(text_range, template_range)
    return (
        prefix
        + match_prefix(
            text_range[len(prefix) :][::-1], template_range[len(prefix) :][::-1]
        )[::-1]
    )
