"""Vectorized array helpers for processing text one Arrow batch at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedBatch:
    """A batch of texts, split on ASCII whitespace and flattened into one token sequence.

    For each token, ``codes`` holds its index in ``vocabulary``, ``rows`` the index of its text,
    ``positions`` its index within that text, and ``room`` the number of tokens remaining in the
    text, including itself.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        row_indices = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        self.counts = np.bincount(row_indices, minlength=len(texts))
        self.rows, self.positions = lengths_to_indices(self.counts)
        self.room = self.counts[self.rows] - self.positions


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent sequence index and position within that sequence."""
    seq_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        seq_indices,
        np.arange(len(seq_indices)) - lengths_to_offsets(lengths)[seq_indices],
    )


def concat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the values into one byte string and return it with their offsets."""
    values = values.cast(pa.binary())
    return b"".join(values.to_pylist()), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def build_span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask of length ``size`` marking positions in any ``[start, end)`` span."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount(ends.clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    row_base = row_indices.astype(np.int64) << 32
    starts = np.sort(row_base + starts)
    ends = np.sort(row_base + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)
