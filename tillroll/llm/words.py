"""Vectorized word tokenization for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import unflatten_bytes, flatten_bytes, lengths_to_offsets

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WORD_BYTE_FLAGS = bytes(byte not in SEPARATORS for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """A tokenized batch. ``ids`` index into ``vocabulary``; ``offsets`` delimit each text's ids."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(raw.translate(WORD_BYTE_FLAGS), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = (in_word & ~continues_word[:-1]).nonzero()[0]
    ends = (in_word & ~continues_word[1:]).nonzero()[0] + 1

    word_bytes = np.frombuffer(raw.translate(LOWER_CASE, SEPARATORS), np.uint8)
    words = unflatten_bytes(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = starts.searchsorted(offsets)
    rows = np.arange(len(texts)).repeat(np.diff(word_offsets))
    text_starts = offsets[rows]
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_offsets,
        rows,
        starts - text_starts,
        ends - text_starts,
    )
