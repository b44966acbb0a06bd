"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
import string
from array import array
from collections.abc import Container, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.batches import (
    Columns,
    unflatten_bytes,
    flatten_bytes,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 1 << 20
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
LAST_LATIN_LETTER = ord("ɏ")
PUNCTUATION = b'.,;:!?#$%&*)"'

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and return ``doc_id, piece, start, length, ids``.

    ``eos_token_id`` is appended to each document. Documents longer than ``max_tokens`` are split
    so that only the first piece can be partial. ``ids`` holds token ids as little-endian uint32.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_token_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // max_tokens)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = (n_tokens - (n_pieces - 1) * max_tokens).repeat(
            n_pieces
        ) + piece_index * max_tokens
        length = np.minimum(end, max_tokens)
        return {
            "doc_id": batch["doc_id"].to_numpy().repeat(n_pieces),
            "piece": piece_index,
            "start": end - length,
            "length": length,
            "ids": unflatten_bytes(ids, lengths_to_offsets(length) * ID_TYPE.itemsize),
        }

    return map_text_batches(docs, tokenize_batch, PIECES_SCHEMA)


class Encoder:
    """Encode texts using a ``tokenizers`` JSON config, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split into words
    and each word's token ids are cached per task. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spellings = [
            pre_tokenize(chr(code))[0][0] for code in range(LAST_LATIN_LETTER + 1)
        ]
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if not self._by_word:
            return _flatten_ids(map(self._text_ids, texts.to_pylist()))
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        n_tokens = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, n_tokens)],
            lengths_to_offsets(n_tokens)[boundaries.searchsorted(offsets)],
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, tokenizing and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget_words()
        cache_indices = np.full(len(words), -1)
        matches = pc.index_in(self._words, words)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = _flatten_ids(self._word_ids(new_words.cast(pa.large_string())))
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _word_ids(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield each word's token ids. Plain words skip pre-tokenization, which is 3x faster."""
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        plain_words = "\0".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
        byte_level_words = plain_words.translate(self._byte_spellings).split(
            self._byte_spellings[0]
        )
        plain_tokens = map(self._tokenizer.model.tokenize, byte_level_words)
        fallback_ids = map(
            self._text_ids, words.filter(pc.invert(is_plain)).to_pylist()
        )
        for use_fast_path in is_plain.to_numpy(zero_copy_only=False).tolist():
            yield (
                [token.id for token in next(plain_tokens)]
                if use_fast_path
                else next(fallback_ids)
            )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._offsets = _flatten_ids([])


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.array(ids, ID_TYPE), np.array(offsets)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex and no token spans words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and all(
            re.fullmatch(r"<[\w|/>]*", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where the byte-level regex splits in any context.

    These are between a letter and punctuation, between a visible character and a space or line
    feed, and after a line feed that separates two visible characters.
    """
    raw = data.tobytes()

    def match_bytes(byte_values: Container[int]) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    # Two-byte UTF-8 characters with these lead bytes are never whitespace.
    is_visible = match_bytes(range(0x21, 0x7F))
    is_lead = match_bytes(range(0xC3, 0xE0))
    is_newline = match_bytes(b"\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = is_visible
    is_boundary[2:] |= is_lead[:-1]
    is_boundary[:-1] &= match_bytes(b" \n")
    is_boundary[1:-1] |= is_boundary[:-2] & is_newline[:-1] & (is_visible | is_lead)[1:]
    is_boundary[1:-1] |= (
        match_bytes(string.ascii_letters.encode())[:-1] & match_bytes(PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    return is_boundary.nonzero()[0]
