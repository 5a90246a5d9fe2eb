"""Encode texts as their N-best SentencePiece id sequences, and decode ids back to text.

If no piece spans two adjacent bytes, every segmentation has a boundary there. These boundaries
split a text into *segments*, mostly words. The lattice for each distinct segment in a batch is
built and scored once by a forward Viterbi pass. A text's best path is the concatenation of its
segments' best paths. The next N - 1 paths only need to deviate in the N - 1 segments with the
smallest margin between best and second-best score, since changing any one of those gives a path at
least as good as any that deviates elsewhere. The backward A* search runs over those segments. This
yields the exact N-best paths for the whole text in one pass with no shuffle.
"""

import base64
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.constants import nested_literal
from postloom.llm.batches import as_lists, as_structs, concat_bytes, lengths_to_offsets
from postloom.llm.frames import Annotated, apply_arrow_udf, sanitize_text
from postloom.llm.piece_lattice import SCORE_UNIT, BackwardSearch, Lattice, PieceModel

N_BEST = 4

_ENCODED_SCHEMA = """ids array<int>, score double, alternatives
    array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"""
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def encode(documents: DataFrame, model: PieceModel, n_best: int = N_BEST) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, and the next best as ``alternatives``.

    A score is the sum of the pieces' log probabilities. Alternatives are sorted best first, and
    there are ``n_best - 1`` unless the text has fewer. Each is stored as a list of ``edits``, which
    replace the zero-based range ``[start, end)`` of the best ids with the edit's ``ids``. Use
    ``nth_best`` to apply them. Tie-breaking is deterministic and independent of other rows.

    Texts are not normalised, so every segmentation decodes to exactly the original text. A null or
    empty text has no ids, a score of 0 and no alternatives.
    """
    if n_best < 1:
        raise ValueError("at least the best segmentation is needed")
    text = F.coalesce(
        F.concat(F.lit(model.prefix), F.nullif(sanitize_text(), F.lit(""))), F.lit("")
    )
    encoded = apply_arrow_udf(
        _segment, _ENCODED_SCHEMA, text, model=model, n_best=n_best
    )
    return Annotated.compute(documents, encoded).as_columns()


def nth_best(rank: int | Column) -> Column:
    """Return the ids of an encoded row's segmentation at one-based ``rank``, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        before = F.slice(ids, 1, edit["start"])
        after = F.slice(ids, edit["end"] + 1, F.size(ids))
        return F.concat(before, edit["ids"], after)

    edits = F.get("alternatives", F.lit(rank) - 2)["edits"]
    edited_ids = F.aggregate(F.reverse(edits), F.col("ids"), apply_edit)
    return F.when(F.lit(rank) == 1, F.col("ids")).otherwise(edited_ids)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of ids to text, returning null for a null array.

    Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    encoded = [base64.b64encode(surface).decode() for surface in model.surfaces]
    surfaces = nested_literal(encoded, "array<binary>").cast("array<string>")
    text = F.make_valid_utf8(
        F.array_join(F.transform(ids, lambda i: F.get(surfaces, i)), "")
    )
    return (
        F.regexp_replace(text, rf"\A\Q{model.prefix}\E", "") if model.prefix else text
    )


def _segment(texts: pa.Array, model: PieceModel, n_best: int) -> pa.Array:
    segments, text_offsets = _split_segments(texts, model)
    codes = segments.indices.to_numpy()
    lattice = Lattice(segments.dictionary, model)
    pieces, lengths, margins = lattice.best_paths()
    id_offsets, margins = lengths_to_offsets(lengths[codes]), margins[codes]
    scores = np.diff(
        lengths_to_offsets(lattice.forward[lattice.last_nodes][codes])[text_offsets]
    )

    candidates = [
        start + _n_smallest_indices(margins[start:end], n_best - 1)
        for start, end in pairwise(text_offsets)
    ]
    search = BackwardSearch(lattice, np.unique(codes[np.concatenate(candidates)]))
    alternatives = [
        _find_alternatives(
            search,
            codes[indices].tolist(),
            id_offsets[indices] - base_offset,
            score,
            n_best,
        )
        for indices, base_offset, score in zip(
            candidates, id_offsets[text_offsets], scores.tolist()
        )
    ]
    ids = as_lists(pieces, lengths).take(codes[: text_offsets[-1]]).flatten()
    return as_structs(
        ids=as_lists(ids, np.diff(id_offsets[text_offsets])),
        score=scores * SCORE_UNIT,
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
    )


def _split_segments(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all segments in order, and the index of each text's first segment.

    A sentinel segment is appended so that the array is never empty.
    """
    data, offsets = concat_bytes(texts)
    data += b" "
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joinable[byte_values[:-1] << 8 | byte_values[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _n_smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` smallest values, in ascending index order."""
    return (
        np.sort(np.argpartition(values, n)[:n])
        if n < len(values)
        else np.arange(len(values))
    )


def _find_alternatives(
    search: BackwardSearch,
    segment_ids: list[int],
    starts: np.ndarray,
    text_score: int,
    n_best: int,
) -> list[dict]:
    if not segment_ids:
        return []
    (best_score, best_path), *alternatives = islice(search.paths(segment_ids), n_best)
    return [
        {
            "score": (text_score - best_score + score) * SCORE_UNIT,
            "edits": [
                (start, start + len(old_ids), new_ids)
                for start, old_ids, new_ids in zip(starts.tolist(), best_path, path)
                if new_ids != old_ids
            ],
        }
        for score, path in alternatives
    ]
