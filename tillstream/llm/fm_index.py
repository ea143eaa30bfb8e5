"""An FM-index over the word ids of one shard, with vectorized search for many phrases at once."""

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, mark_run_starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys = keys << symbol_bits | padded[step : step + size]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_idx = np.arange(size)
    while len(tied_idx):
        order = np.argsort(keys)
        suffixes = suffix_array[tied_idx] = suffix_array[tied_idx][order]
        is_run_start = mark_run_starts(keys[order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied_idx, 0))
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_idx = tied_idx[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, following the branch given by ``bits``."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class FMIndex:
    """The Burrows-Wheeler transform of a sequence of positive symbols, with a sampled suffix array.

    The wavelet tree is stored level by level and splits on the least significant bit first. Its
    leaves are then in symbol order, so descending for a symbol gives its rank plus the number of
    smaller symbols, which is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(symbols)
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        level = symbols[suffix_array - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = level & 1 << bit != 0
            self._levels.append(RankBitVector(is_set))
            level = np.concatenate([level.compress(~is_set), level.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        A phrase is ``symbols[end - length : end]``; symbols below 1 never match.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active, steps = np.arange(len(ends)), 0
        while len(active):
            steps += 1
            query_symbols = symbols[ends[active] - steps]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, query_symbols >> bit & 1)
            rows = bounds[:, active] = np.where(query_symbols > 0, rows, 0)
            active = active[(rows[0] < rows[1]) & (lengths[active] > steps)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sample."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = level.descend(rows, level[rows])
            steps += 1
        return positions
