"""Prediction by partial matching (PPM) with static counts, escape method C and exclusion.

Each n-gram is a byte and its ``order`` preceding bytes, packed into an integer with the last byte
in the least significant position.
"""

from typing import NamedTuple

import numpy as np

N_SYMBOLS = 256
MAX_ORDER = 6
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


def extract_ngrams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of the texts delimited by ``offsets``."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(
        len(data), ">i8", padded, offset=1, strides=1
    ) & _low_bytes_mask(order + 1)
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= int.from_bytes([PADDING] * (order - position)) << 8 * (
            position + 1
        )
    return ngrams


class _Counts(NamedTuple):
    """A sorted lookup table from integer keys to total counts."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> "_Counts":
        keys, inverse = np.unique(keys, return_inverse=True)
        return cls(keys, np.bincount(inverse, counts).astype(float))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the total for each key, or zero if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.totals[indices], 0)


class _Level(NamedTuple):
    """Count tables for all contexts of a given length."""

    gram_counts: _Counts
    totals: _Counts
    n_followers: _Counts
    # Total count of each context's symbols in its parent, where they are excluded after an escape.
    excluded_in_parent: _Counts


class ContextTree:
    """Next-byte counts for contexts of up to ``order`` bytes, with one level per context length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            ngram_counts = _Counts.of(ngrams & _low_bytes_mask(length + 1), counts)
            parent = self._levels[-1].gram_counts if length else ngram_counts
            contexts = ngram_counts.keys >> 8
            excluded = _Counts.of(
                contexts, parent.get(ngram_counts.keys & _low_bytes_mask(length))
            )
            self._levels.append(
                _Level(
                    ngram_counts,
                    _Counts.of(contexts, ngram_counts.totals),
                    _Counts.of(contexts),
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escape costs."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            keys = ngrams[pending] & _low_bytes_mask(length + 1)
            count = level.gram_counts.get(keys)
            escapes = level.n_followers.get(keys >> 8)
            total = level.totals.get(keys >> 8) - excluded + escapes
            seen = escapes > 0
            probs[pending[seen]] *= np.where(count, count, escapes)[seen] / total[seen]
            pending = pending[count == 0]
            excluded = level.excluded_in_parent.get(keys[count == 0] >> 8)
        probs[pending] /= N_SYMBOLS - len(self._levels[0].gram_counts.keys)
        return -np.log2(probs)


def _low_bytes_mask(n_bytes: int) -> int:
    return 256**n_bytes - 1
