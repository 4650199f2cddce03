"""Word-level FM-index (Ferragina and Manzini, 2000) for one shard, with vectorised queries."""

from __future__ import annotations

import numpy as np

from tundish.llm.batches import group_start_mask, sizes_to_offsets, concat_ranges


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words))
        self.n_zeros = len(bits) - self.ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree stored as a wavelet matrix: one bit vector per level, left children first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.levels = []
        for shift in range(max(n_symbols - 1, 1).bit_length()):
            bits = (symbols & (1 << shift)) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols plus equal ones before each position.

        Levels are sorted least significant bit first, so the leaves are in symbol order and
        successive rank queries end at that count. ``symbols`` defaults to those at ``positions``.
        """
        for shift, level in enumerate(self.levels):
            ranks = level.rank(positions)
            is_right = level.get(positions) if symbols is None else symbols >> shift & 1
            positions = np.where(is_right, level.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over a sequence of symbols in the range 1 to ``n_symbols - 1``."""

    def __init__(
        self, symbols: np.ndarray, n_symbols: int, sample_interval: int
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text, n_symbols)
        self.size = len(text)
        self.transform = WaveletTree(text[suffixes - 1], n_symbols)
        is_sampled = suffixes % sample_interval == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase, using backward search."""
        ranges = np.repeat([[0], [self.size]], len(starts), axis=1)
        active = np.arange(len(starts))
        positions = ends - 1
        while len(active):
            ranges[:, active] = self.transform.descend(
                ranges[:, active], symbols[positions]
            )
            still_active = (ranges[0, active] < ranges[1, active]) & (
                positions > starts[active]
            )
            active = active[still_active]
            positions = positions[still_active] - 1
        return ranges

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Map suffix array ranges to text positions by stepping back to a sampled suffix."""
        rows = concat_ranges(starts, ends - starts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Build a suffix array by prefix doubling on ties. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(n_symbols - 1, 1).bit_length()
    prefix_length = min(63 // symbol_bits, 8)
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while True:
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
        is_group_start = group_start_mask(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return suffixes
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
