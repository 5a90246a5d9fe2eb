"""Suffix sorting using prefix-free parsing (Boucher et al., 2019).

Texts are split at *triggers*, content-defined windows selected by a rolling hash. A *phrase* runs
from the start of one trigger to the end of the next. A phrase suffix contains only its closing
trigger, so no phrase suffix is a proper prefix of another. Text suffixes are therefore ordered
first by their phrase suffixes, ranked by the suffix array of the *dictionary* of distinct phrases.
Ties are broken by the following phrases, ranked by the suffix array of the *parse*. Each phrase is
sorted once, regardless of how often it occurs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from postloom.llm.batches import concat_bytes, lengths_to_indices, lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TriggerSelector:
    """Selects trigger windows so that every string of ``min_bytes`` bytes contains a complete one.

    A window is a trigger if its minimum rolling hash is its first or its last (a closed syncmer;
    Edgar, 2021). Unlike "hash modulo p is zero", this leaves no gap of more than ``max_gap`` bytes
    in any text, so no phrase exceeds the minimum repeat length.
    """

    def __init__(self, min_bytes: int):
        if min_bytes < 4:
            raise ValueError("repeats must have at least 4 bytes")
        self.min_bytes = min_bytes
        self.window = min_bytes // 2
        self._hashed_bytes = min(8, self.window // 2)
        self.max_gap = self.window - self._hashed_bytes

    def find(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and offset in ``data`` of each trigger within a single text."""
        byte_windows = np.ndarray(
            len(data) + self.window, "<u8", data + bytes(self.window + 8), 0, 1
        )
        hash_state = byte_windows << np.uint64(64 - 8 * self._hashed_bytes)
        hash_state *= _HASH_MULTIPLIER
        hash_state >>= np.uint64(32)
        hashes = min_hashes = hash_state.astype(np.uint32)
        width = 1
        while width <= self.max_gap:
            step = min(width, self.max_gap + 1 - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_trigger = (min_hashes == hashes[: len(min_hashes)]) | (
            min_hashes == hashes[self.max_gap :]
        )
        starts = np.flatnonzero(is_trigger[: len(data)])
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.window <= offsets[text_ids + 1]
        return text_ids[in_bounds], starts[in_bounds]


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order, and whether each shares ``min_bytes`` with the next."""

    excerpts: np.ndarray
    positions: np.ndarray
    equals_next: np.ndarray


def sort_suffixes(excerpts: pa.Array, selector: TriggerSelector) -> SuffixArray:
    """Sort all suffixes of ``excerpts`` that are at least ``min_bytes`` bytes long.

    Each excerpt must be at least ``min_bytes`` long and end at most ``min_bytes`` after the start
    of its first trigger, so that all of these suffixes begin in its first phrase.
    """
    data, offsets = concat_bytes(excerpts)
    excerpt_ids, trigger_starts = selector.find(data, offsets)
    n_triggers = np.bincount(excerpt_ids)
    trigger_offsets = lengths_to_offsets(n_triggers)
    first_triggers = trigger_starts[trigger_offsets[:-1]]
    first_phrases = lengths_to_offsets(n_triggers + 1)[:-1]
    starts = np.insert(trigger_starts, trigger_offsets[:-1], offsets[:-1]).tolist()
    ends = np.insert(
        trigger_starts + selector.window, trigger_offsets[1:], offsets[1:]
    ).tolist()
    phrases = pa.array(
        [data[start:end] for start, end in zip(starts, ends)], pa.binary()
    )

    parse = pc.rank(phrases, tiebreaker="dense").to_numpy()
    parse_ranks = compute_suffix_ranks(parse, n_triggers + 1)[first_phrases + 1]
    dictionary = phrases.take(first_phrases).dictionary_encode()
    phrase_bytes, phrase_offsets = concat_bytes(dictionary.dictionary)
    dictionary_ranks = compute_suffix_ranks(
        np.frombuffer(phrase_bytes, np.uint8), np.diff(phrase_offsets)
    )

    rows, positions = lengths_to_indices(np.diff(offsets) - selector.min_bytes + 1)
    phrase_suffix_ranks = dictionary_ranks[
        phrase_offsets[dictionary.indices.to_numpy()][rows] + positions
    ]
    order = np.argsort(
        phrase_suffix_ranks * (parse_ranks.max() + 1) + parse_ranks[rows]
    )
    rows = rows[order]
    positions = positions[order]
    phrase_suffix_ranks = phrase_suffix_ranks[order]

    # Distinct phrase suffixes differ within the phrase, so only ties need the rest compared.
    ties = np.flatnonzero(phrase_suffix_ranks[:-1] == phrase_suffix_ranks[1:])
    bytes_before_trigger = (first_triggers - offsets[:-1])[rows[ties]] - positions[ties]
    lcp_from_trigger = _common_prefix_lengths(
        data,
        first_triggers[rows[ties]],
        first_triggers[rows[ties + 1]],
        selector.min_bytes,
    )
    equals_next = np.zeros(len(rows), bool)
    equals_next[ties] = bytes_before_trigger + lcp_from_trigger >= selector.min_bytes
    return SuffixArray(rows, positions, equals_next)


def compute_suffix_ranks(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences. Equal suffixes share a rank.

    Uses prefix doubling (Manber and Myers, 1993), packing as many ranks as fit into each sort key.
    """
    sequence_ids, positions = lengths_to_indices(lengths)
    suffix_lengths = (lengths[sequence_ids] - positions).astype(np.int32)
    ranks, depth = symbols.astype(np.int64) + 1, 1
    while depth < lengths.max():
        n_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        next_depth = depth * (63 // n_bits)
        for shift in range(depth, min(next_depth, lengths.max()), depth):
            keys <<= n_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        ranks = np.unique(keys, return_inverse=True)[1] + 1
        depth = next_depth
    return ranks


def _common_prefix_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of positions, up to ``limit``."""
    pairs, pair_indices = np.unique(left * len(data) + right, return_inverse=True)
    windows = sliding_window_view(np.frombuffer(data + bytes(limit), np.uint8), limit)
    mismatches = windows[pairs // len(data)] != windows[pairs % len(data)]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), limit)[
        pair_indices
    ]
