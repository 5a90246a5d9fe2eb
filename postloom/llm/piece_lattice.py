"""A SentencePiece vocabulary, with Viterbi and n-best A* search over its segmentation lattice."""

import heapq
import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from postloom.llm.batches import concat_bytes, lengths_to_indices

# Scores are fixed-point integers in millionths, so that sums are exact and equal paths tie.
SCORE_UNIT = 1e-6

# As in SentencePiece, a byte of an unknown character scores this much below the worst piece.
_FALLBACK_PENALTY = 10.0
_NO_OTHER_PATH = np.iinfo(np.int64).max


class PieceModel:
    """A vocabulary of pieces with log probabilities, and byte fallback for unknown characters.

    ``surfaces`` holds the bytes of each piece id, with plain spaces. ``scores`` holds the scores of
    the ids that can match text, and ``byte_ids`` the ids of the 256 fallback bytes. ``prefix`` is
    prepended to every text.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        prefix: str = " ",
    ):
        self.surfaces = surfaces
        self.byte_ids = np.array(byte_ids, np.int32)
        self.prefix = prefix
        fallback_score = min(scores.values()) - _FALLBACK_PENALTY
        scores_by_id = np.array(
            [scores.get(piece_id, fallback_score) for piece_id in range(len(surfaces))]
        )
        self.scores = np.rint(scores_by_id / SCORE_UNIT).astype(np.int64)

        # Build the trie: arc i consumes one byte to go from state ``arcs[i] // 256`` to i + 1.
        arcs: dict[int, int] = {}
        piece_by_state = {}
        self.joinable = np.zeros(256 * 256, bool)
        self.joinable.reshape(256, 256)[:, 0x80:0xC0] = True
        for piece_id in scores:
            state = 0
            for byte in surfaces[piece_id]:
                state = arcs.setdefault(state * 256 + byte, len(arcs) + 1)
            piece_by_state[state] = piece_id
            self.joinable[
                [left * 256 + right for left, right in pairwise(surfaces[piece_id])]
            ] = True
        self.arcs = pd.Index(list(arcs))
        self.accepted = np.array(
            [piece_by_state.get(s, -1) for s in range(len(arcs) + 1)], np.int32
        )

    @classmethod
    def load(cls, path: str | os.PathLike) -> "PieceModel":
        """Load a SentencePiece model file, which must have byte fallback.

        A unigram model's scores are already log probabilities. A BPE model stores integer merge
        ranks, which cannot be summed meaningfully, so its probabilities come from Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                "the model has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, np.rint(scores)):
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks * np.sum(1 / ranks))
        surfaces = {i: processor.id_to_piece(i).replace("▁", " ").encode() for i in ids}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        return cls(
            [surfaces.get(piece_id, b"") for piece_id in range(len(processor))],
            dict(zip(ids, scores)),
            byte_ids,
            " " if processor.normalize("a").startswith("▁") else "",
        )


class Lattice:
    """The segmentation lattice of a batch of strings, with forward Viterbi scores.

    A node is a position in a string and an edge is a piece. ``forward`` holds the score of the best
    path to each node. The forward pass is vectorized across strings, one byte position per step.
    """

    def __init__(self, strings: pa.Array, model: PieceModel):
        data, offsets = concat_bytes(strings)
        string_ids, positions = lengths_to_indices(np.diff(offsets))
        string_ends = offsets[string_ids + 1]
        starts, lengths, pieces = _find_piece_matches(
            np.frombuffer(data, np.uint8), string_ends, model
        )
        end_positions = (positions[starts] + lengths).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )
        order = np.argsort(end_positions, kind="stable")
        self.sources = (starts + string_ids[starts])[order]
        self.targets = self.sources + lengths[order]
        self.pieces = pieces[order]
        self.scores = model.scores[self.pieces]
        self.first_nodes = offsets[:-1] + np.arange(len(strings))
        self.last_nodes = offsets[1:] + np.arange(len(strings))

        self.forward = np.full(len(data) + len(strings), np.iinfo(np.int64).min)
        self.forward[self.first_nodes] = 0
        for low, high in pairwise(np.cumsum(np.bincount(end_positions)).tolist()):
            candidate_scores = (
                self.forward[self.sources[low:high]] + self.scores[low:high]
            )
            np.maximum.at(self.forward, self.targets[low:high], candidate_scores)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best paths' flattened pieces, lengths and margins over the second best."""
        score_gaps = (
            self.forward[self.targets] - self.forward[self.sources] - self.scores
        )
        backpointers = np.full(len(self.forward), -1)
        optimal_edges = np.flatnonzero(score_gaps == 0)
        np.maximum.at(backpointers, self.targets[optimal_edges], optimal_edges)
        score_gaps[backpointers[backpointers >= 0]] = _NO_OTHER_PATH
        margins = np.full(len(self.forward), _NO_OTHER_PATH)
        np.minimum.at(margins, self.targets, score_gaps)

        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last_nodes
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self.sources[backpointers[nodes]]
        return (
            self.pieces[backpointers[on_path]],
            np.add.reduceat(on_path, self.first_nodes, dtype=np.int64),
            np.minimum.reduceat(
                np.where(on_path, margins, _NO_OTHER_PATH), self.first_nodes
            ),
        )


class BackwardSearch:
    """Backward A* search over any sequence of selected lattice strings (Nagata, 1994).

    A hypothesis is a path suffix. The forward score of its first node is an exact heuristic for
    the remaining prefix, so complete paths are popped from the queue in best-first order.
    """

    def __init__(self, lattice: Lattice, string_ids: np.ndarray):
        self._last_node = dict(
            zip(string_ids.tolist(), lattice.last_nodes[string_ids].tolist())
        )
        rows, positions = lengths_to_indices(
            (lattice.last_nodes - lattice.first_nodes + 1)[string_ids]
        )
        nodes = lattice.first_nodes[string_ids][rows] + positions
        self._forward = dict(zip(nodes.tolist(), lattice.forward[nodes].tolist()))
        self._edges_into: dict[int, list[tuple[int, int, int]]] = {}
        edges = np.flatnonzero(np.isin(lattice.targets, nodes, kind="table"))
        columns = lattice.targets, lattice.sources, lattice.scores, lattice.pieces
        for target, *edge in zip(*(column[edges].tolist() for column in columns)):
            self._edges_into.setdefault(target, []).append(tuple(edge))

    def paths(self, string_ids: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield each path's score and pieces per string, starting with the ``best_paths`` path."""
        best_prefix_scores = [0]
        for string_id in string_ids:
            best_prefix_scores.append(
                best_prefix_scores[-1] + self._forward[self._last_node[string_id]]
            )
        # Break ties in LIFO order, so that equal hypotheses never widen the search.
        tiebreaker = count(0, -1)
        queue = [(0, 0, 0, len(string_ids) - 1, self._last_node[string_ids[-1]], None)]
        while queue:
            _, _, score, segment, node, suffix = heapq.heappop(queue)
            if node not in self._edges_into:
                if segment == 0:
                    yield score, _unroll_path(suffix, len(string_ids))
                    continue
                segment, node = segment - 1, self._last_node[string_ids[segment - 1]]
            for source, edge_score, piece_id in self._edges_into[node]:
                bound = (
                    score
                    + edge_score
                    + self._forward[source]
                    + best_prefix_scores[segment]
                )
                hypothesis = (
                    score + edge_score,
                    segment,
                    source,
                    (segment, piece_id, suffix),
                )
                heapq.heappush(queue, (-bound, next(tiebreaker), *hypothesis))


def _unroll_path(path: tuple | None, n_segments: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_segments)]
    while path:
        segment, piece_id, path = path
        pieces[segment].append(piece_id)
    return pieces


def _find_piece_matches(
    data: np.ndarray, string_ends: np.ndarray, model: PieceModel
) -> list[np.ndarray]:
    """Return the start, length and id of every piece in ``data`` that lies within one string."""
    is_char_start = data & 0xC0 != 0x80
    char_lengths = np.searchsorted([0, 0xC0, 0xE0, 0xF0], data, side="right")
    has_piece = np.zeros(len(data), bool)
    matches = []
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    for length in count(1):
        states = model.arcs.get_indexer(states * 256 + data[starts + length - 1]) + 1
        pieces = model.accepted[states]
        match_starts = starts[pieces >= 0]
        matches.append(
            (
                match_starts,
                np.full(len(match_starts), length, np.int16),
                pieces[pieces >= 0],
            )
        )
        has_piece[match_starts[char_lengths[match_starts] == length]] = True
        can_extend = (states > 0) & (starts + length < string_ends[starts])
        starts = starts[can_extend]
        states = states[can_extend]
        if not len(starts):
            break
    fallback_starts = np.flatnonzero(
        ~has_piece[is_char_start][np.cumsum(is_char_start) - 1]
    )
    matches.append(
        (
            fallback_starts,
            np.ones(len(fallback_starts), np.int16),
            model.byte_ids[data[fallback_starts]],
        )
    )
    return [np.concatenate(column) for column in zip(*matches)]
