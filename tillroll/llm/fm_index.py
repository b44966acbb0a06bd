"""An FM-index over a sequence of integer symbols, with vectorised multi-pattern search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), with the
wavelet tree of Grossi, Gupta and Vitter (2003) for rank queries.
"""

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, run_lengths, run_starts

# Left-padding value for short patterns.
NO_SYMBOL = -1


class FmIndex:
    """Indexes symbols from 1 to ``n_symbols - 1``, sampling every ``sample_rate``-th position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._n_rows = len(text)
        self._last_column = WaveletTree(text[suffixes - 1], n_symbols)
        is_sampled = suffixes % sample_rate == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first matching row and match count, using backward search."""
        bounds = np.tile([[0], [self._n_rows]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = ((bounds[0] < bounds[1]) & (symbols != NO_SYMBOL)).nonzero()[0]
            bounds[:, active] = self._last_column.sorted_rank(
                symbols[active], bounds[:, active]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            found = self._is_sampled.bits(rows) == 1
            positions[pending[found]] += self._samples[
                self._is_sampled.rank(rows[found])
            ]
            pending = pending[~found]
            rows = self._last_column.sorted_place(rows[~found])
            positions[pending] += 1
        return positions


class WaveletTree:
    """A balanced wavelet tree, with the nodes of each level concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        depth = max(n_symbols - 1, 1).bit_length()
        n_smaller = lengths_to_offsets(
            np.bincount(symbols, minlength=2**depth)
        ).astype(np.int32)
        pos = np.arange(len(symbols), dtype=np.int32)
        self._levels = []
        for shift in reversed(range(depth)):
            children = symbols >> shift
            bits = children & 1
            # A child's offset plus a bit's rank in the whole level gives its position in the child.
            sizes = np.diff(n_smaller[:: 2**shift]).reshape(-1, 2)
            prefix_counts = (sizes.cumsum(axis=0, dtype=np.int32) - sizes).ravel()
            offsets = n_smaller[: -1 : 2**shift] - prefix_counts
            self._levels.append((shift, BitVector(bits.astype(bool)), offsets))

            ones_before = bits.cumsum(dtype=np.int32) - bits
            next_level = np.empty_like(symbols)
            next_level[offsets.take(children) + _rank_bits(bits, pos, ones_before)] = (
                symbols
            )
            symbols = next_level

    def sorted_rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols."""
        for shift, level, offsets in self._levels:
            children = symbols >> shift
            pos = offsets[children] + _rank_bits(children & 1, pos, level.rank(pos))
        return pos

    def sorted_place(self, pos: np.ndarray) -> np.ndarray:
        """Return ``sorted_rank`` for the symbol stored at each position (the LF mapping)."""
        children = np.zeros_like(pos)
        for _, level, offsets in self._levels:
            children = 2 * children + level.bits(pos)
            pos = offsets[children] + _rank_bits(children & 1, pos, level.rank(pos))
        return pos


def _rank_bits(
    bits: np.ndarray, pos: np.ndarray, ones_before: np.ndarray
) -> np.ndarray:
    """Count the occurrences of the given bit before each position."""
    zeros_before = pos - ones_before
    return zeros_before + bits * (ones_before - zeros_before)


class BitVector:
    """Bits packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def bits(self, pos: np.ndarray) -> np.ndarray:
        return (self._words[pos >> 6] >> (pos & 63).astype(np.uint64) & 1).astype(
            np.int64
        )

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (1 << (pos & 63).astype(np.uint64)) - 1
        return self._ones_before[pos >> 6] + np.bitwise_count(
            self._words[pos >> 6] & mask
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique zero sentinel.

    Each round sorts only the suffixes that are still tied, and in prose most ties resolve quickly.
    """
    n_bits = max(len(text), int(text.max())).bit_length()
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    rank, length = text.astype(np.int64), 1
    while len(tied):
        positions = suffixes[tied]
        keys, positions = _sort_by_key(
            rank[positions] << n_bits | rank.take(positions + length, mode="clip"),
            positions,
            n_bits,
        )
        group_starts = run_starts(keys)
        sizes = run_lengths(group_starts, len(keys))
        suffixes[tied], rank[positions] = positions, tied[group_starts].repeat(sizes)
        tied = tied[(sizes > 1).repeat(sizes)]
        length = 2 * length
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by keys of ``2 * n_bits`` bits. Much faster when a key and value pack into one int64."""
    if 3 * n_bits < 64:
        packed = np.sort(keys << n_bits | values)
        return packed >> n_bits, packed & (2**n_bits - 1)
    order = keys.argsort()
    return keys[order], values[order]
