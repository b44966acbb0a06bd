"""Select an anchor in each sliding window of a text, so identical windows get identical anchors.

Implements mod-sampling (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024): the anchor offset is
the offset of the window's minimizer (the word with the smallest hash) modulo the stride. Adjacent
windows usually share an anchor, so a text has only about 1.5 anchors per stride.
"""

import numpy as np

from tillroll.llm.batches import concat_ranges, run_lengths, run_starts

WORD_BYTES = 8
# A hash and a position are packed into 32 bits, which limits each text slice to this many bytes.
SLICE_BYTES = 1 << 16
MAX_WINDOW = SLICE_BYTES // 2
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows that share an anchor.

    Anchors are ``window - stride + 1`` bytes long. Windows never cross the text boundaries in
    ``offsets``.
    """
    words = read_packed_words(data, min(window, WORD_BYTES))
    n_words = max(window - WORD_BYTES + 1, 1)
    anchor_offsets = np.arange(n_words, dtype=np.int32) % stride
    anchors = np.arange(max(len(data) - window + 1, 0), dtype=np.int32)
    for start in range(0, len(anchors), SLICE_BYTES - window):
        chunk = anchors[start : start + SLICE_BYTES - window]
        chunk += anchor_offsets[
            _find_minimizer_offsets(
                words[start : start + len(chunk) + n_words - 1], n_words
            )
        ]
    starts = window_starts(offsets, window)
    anchors = anchors[starts]
    run_offsets = run_starts(anchors)
    return (
        starts[run_offsets],
        run_lengths(run_offsets, len(starts)),
        anchors[run_offsets],
    )


def _find_minimizer_offsets(words: np.ndarray, n_words: int) -> np.ndarray:
    """Return the offset of the leftmost minimum hash in each window of ``n_words`` words."""
    positions = np.arange(len(words), dtype=np.uint32)
    minimizers = (words * HASH_MULTIPLIER >> 48).astype(np.uint32) << 16 | positions
    span = 1
    while span < n_words:
        step = min(span, n_words - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step
    return (minimizers & 0xFFFF) - positions[: len(minimizers)]


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the start position of every window that fits entirely within one text."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def read_packed_words(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Pack the ``n_bytes`` bytes (at most eight) starting at each position into an integer."""
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1)
    return words if n_bytes == WORD_BYTES else words & np.uint64(256**n_bytes - 1)


def word_offsets(length: int) -> list[int]:
    """Return the offsets of words that together cover exactly ``length`` bytes."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), max(length - WORD_BYTES, 0)]


def hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start position."""
    words = read_packed_words(data, min(length, WORD_BYTES))
    state = np.zeros(len(starts), np.uint64)
    for offset in word_offsets(length):
        state = (state ^ words[starts + offset]) * HASH_MULTIPLIER
        state ^= state >> 29
    return state.view(np.int64)
