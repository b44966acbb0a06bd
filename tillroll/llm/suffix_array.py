"""Build suffix arrays for batches of short texts using Lyndon grouping.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The algorithm is sequential within a text, so it is vectorised across texts: each NumPy call
advances all of them by one step.
"""

import numpy as np

from tillroll.llm.batches import concat_ranges, run_lengths, run_starts


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as indices into ``data``.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. A suffix stops at the end of its text and
    sorts before any longer suffix that has it as a prefix.
    """
    n_texts = len(offsets) - 1
    # Append a sentinel to each text that sorts before every byte value.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(n_texts + 1)
    group_ids, previous_smaller = build_lyndon_groups(symbols, bounds)
    suffix_array = _emit_groups(group_ids, previous_smaller, bounds)
    n_sentinels_before = np.arange(n_texts, dtype=np.int32).repeat(np.diff(offsets))
    return np.delete(suffix_array, bounds[:-1]) - n_sentinels_before


def build_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their longest Lyndon prefix and find each one's previous smaller suffix.

    Groups are processed in descending order. Processing a group appends its prefix to that of each
    member's previous smaller suffix, which moves to a new group directly above its current one.
    """
    groups = _SuffixGroups(symbols, bounds)
    # Unprocessed suffixes form a doubly linked list. A processed suffix keeps its last left pointer.
    left = np.arange(-1, len(symbols) - 1, dtype=np.int32)
    right = left + 2
    low, high = bounds[:-1], bounds[1:] - 1
    while (is_active := high > low).any():
        low = low[is_active]
        current_groups = groups.ending_at[high[is_active]]
        members = groups.members(current_groups)

        # Members adjacent in the list repeat the same prefix and share a previous smaller suffix.
        predecessors = left[members]
        run_offsets = (groups.of[predecessors] != groups.of[members]).nonzero()[0]
        repeat_counts = run_lengths(run_offsets, len(members))
        parents = predecessors[run_offsets]
        successors = right[members[run_offsets + repeat_counts - 1]]
        left[members] = parents.repeat(repeat_counts)
        left[successors], right[parents] = parents, successors

        in_text = symbols[parents] != 0
        groups.promote(parents[in_text], repeat_counts[in_text])
        high = current_groups - 1
    return groups.of, left


class _SuffixGroups:
    """An ordered partition of suffixes. A group's id is its first index in the suffix array."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        n = len(symbols)
        self.of, self.ending_at, self._size, self._first, self._n_listed = np.empty(
            (5, n), np.int32
        )
        # Member lists are written once, on group creation. At most n moves occur, so 2n slots suffice.
        self._lists = np.empty(2 * n, np.int32)
        self._n_used = 0

        keys = (np.arange(len(bounds) - 1) << 9).repeat(np.diff(bounds)) | symbols
        keys = np.sort(keys << 32 | np.arange(n))
        group_offsets = run_starts(keys >> 32)
        self._create(group_offsets, keys.astype(np.int32), group_offsets)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups, in text order."""
        n_listed = self._n_listed[groups]
        suffixes = self._lists[concat_ranges(self._first[groups], n_listed)].astype(
            np.intp
        )
        return suffixes[self.of[suffixes] == groups.repeat(n_listed)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, by ascending repeat count."""
        old_groups = self.of[suffixes].astype(np.int64)
        keys = old_groups << 32 | repeat_counts
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        group_offsets = run_starts(old_groups)
        n_moved = run_lengths(group_offsets, len(old_groups))
        source_groups = old_groups[group_offsets]
        n_remaining = self._size[source_groups] - n_moved
        self._size[source_groups] = n_remaining
        self.ending_at[source_groups + np.maximum(n_remaining, 1) - 1] = source_groups
        group_offsets = run_starts(keys[order])
        self._create(
            concat_ranges(source_groups + n_remaining, n_moved)[group_offsets],
            suffixes[order],
            group_offsets,
        )

    def _create(
        self, groups: np.ndarray, suffixes: np.ndarray, group_offsets: np.ndarray
    ) -> None:
        sizes = run_lengths(group_offsets, len(suffixes))
        self.of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._n_listed[groups] = sizes
        self._first[groups] = self._n_used + group_offsets
        self._lists[self._n_used : self._n_used + len(suffixes)] = suffixes
        self._n_used += len(suffixes)


def _emit_groups(
    group_ids: np.ndarray, previous_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort each group by the text after its prefix, in one forward scan of the partial suffix array.

    The suffixes whose prefix ends just before a given suffix form a chain of previous-smaller
    pointers. When the scan reaches that suffix, each is the smallest remaining in its group.
    """
    suffix_array = np.zeros(len(group_ids) + 1, np.int32)
    next_slot = np.arange(len(group_ids), dtype=np.int32)
    is_pending = np.ones(len(group_ids), bool)
    cursor, last = bounds[:-1].copy(), bounds[1:] - 1
    suffix_array[cursor], is_pending[last] = last, False
    suffix = last - 1
    while len(cursor):
        for _ in range((last - cursor).min() + 1):
            in_chain = is_pending[suffix]
            to_insert = suffix[in_chain]
            groups = group_ids[to_insert]
            slots = next_slot[groups]
            suffix_array[slots], next_slot[groups], is_pending[to_insert] = (
                to_insert,
                slots + 1,
                False,
            )
            cursor += ~in_chain
            suffix = np.where(
                in_chain, previous_smaller[suffix], suffix_array[cursor] - 1
            )
        is_active = cursor <= last
        cursor = cursor[is_active]
        last = last[is_active]
        suffix = suffix[is_active]
    return suffix_array[:-1]
