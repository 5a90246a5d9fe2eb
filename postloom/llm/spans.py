"""Final step of substring and suffix deduplication: merge spans and remove them from the texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.batches import as_lists, as_structs, merge_spans

SPANS_TYPE = "array<struct<start: int, end: int>>"


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate ``(document, start, end)`` rows into ``(document, spans)``.

    The size of each list is bounded by the length of the document's text.
    """
    return spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


class MergedSpans:
    """A batch's spans, merged into maximal intervals per row. A null list is treated as empty."""

    def __init__(self, span_lists: pa.Array):
        spans = span_lists.flatten()
        self._rows, self._starts, self._ends = merge_spans(
            pc.list_parent_indices(span_lists).to_numpy(),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )
        self.counts = np.bincount(self._rows, minlength=len(span_lists))

    def lengths(self) -> np.ndarray:
        """Return the total length of each row's merged spans."""
        return np.bincount(
            self._rows, self._ends - self._starts, len(self.counts)
        ).astype(np.int64)

    def as_lists(self) -> pa.Array:
        """Return each row's merged spans as a sorted list."""
        return as_lists(as_structs(start=self._starts, end=self._ends), self.counts)

    def edges(self) -> Iterator[np.ndarray]:
        """Yield each row's span boundaries as alternating start and end offsets."""
        edges = np.column_stack([self._starts, self._ends]).ravel()
        return (
            edges[2 * start : 2 * end]
            for start, end in pairwise([0, *np.cumsum(self.counts)])
        )


def cut(text: bytes, edges: np.ndarray) -> bytes:
    """Remove byte ranges from ``text``, given as alternating start and end offsets in ``edges``."""
    bounds = [0, *edges.tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
