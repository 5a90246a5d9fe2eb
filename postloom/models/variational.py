"""NumPy routines that topic-model tasks run on each Arrow batch.

Implements the E-step of online variational Bayes for latent Dirichlet allocation (Hoffman,
Blei and Bach, 2010), vectorised over all tokens in a batch. ``weights`` is a (topics, terms)
matrix of pseudo-counts. Both Dirichlet priors are ``1 / n_topics``.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SWEEPS_PER_CHECK = 5

# A document has converged once the mean change in its topic counts per iteration is within this
# tolerance or, for very long documents, within single-precision resolution.
_SETTLED = 1e-3
_RESOLUTION = 1e-6

# Statistics are fixed-point multiples of this fraction of a token, so sums are order-independent.
_UNIT = 2.0**-24

# A *tile* holds the affinities of equal-length documents, shaped (topics, positions, documents).
# The maximum size fits in a core's cache; tiles below the minimum are not worth a separate pass.
_TILE_SIZE = 100_000
_LEAST_TILE_SIZE = 4_000


def encode(
    terms: pa.Array, vocabulary: Mapping[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all in-vocabulary terms, in order, and their count per document."""
    encoded = terms.flatten().dictionary_encode()
    distinct_terms = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_indices = np.array(
        [vocabulary.get(term, -1) for term in distinct_terms], np.int32
    )
    tokens = vocab_indices[encoded.indices.to_numpy()]
    doc_indices = np.repeat(
        np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy()
    )
    in_vocab = tokens >= 0
    return tokens[in_vocab], np.bincount(doc_indices[in_vocab], minlength=len(terms))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def init_random_weights(k: int, n_terms: int, seed: int) -> np.ndarray:
    """Return random initial weights for training from scratch."""
    return np.random.default_rng(seed).gamma(100, 0.01, (k, n_terms)).astype(np.float32)


def get_top_terms(weights: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the indices and probabilities of each topic's top ``n`` terms, highest first."""
    top_terms = []
    for topic in weights.astype(np.float64):
        indices = np.argsort(-topic, kind="stable")[:n].copy()
        top_terms.append((indices, topic[indices] / topic.sum()))
    return top_terms


def infer_topic_distributions(
    weights: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a (documents, topics) matrix. Rows sum to 1, or are all zeros for empty documents."""
    distributions = np.zeros((len(lengths), len(weights)), np.float32)
    if len(tokens):
        mixtures = _infer_mixtures(
            _compute_token_affinities(weights, tokens), lengths[lengths > 0]
        )
        distributions[lengths > 0] = (mixtures / mixtures.sum(axis=0)).T
    return distributions


def accumulate_statistics(
    weights: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    prior_exponent: float,
    totals: np.ndarray,
) -> None:
    """Add a batch's sufficient statistics to ``totals`` in place.

    ``totals`` holds the expected count of each (topic, term) pair, followed by the document count.
    As ``prior_exponent`` goes from 0 to 1, the document-topic prior anneals from 1 to
    ``1 / n_topics``.
    """
    totals[-1] += len(lengths)
    if len(tokens):
        term_stats = totals[:-1].reshape(weights.shape)
        terms, tokens = np.unique(tokens, return_inverse=True)
        topic_totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
        batch_weights = weights.take(terms, axis=1)
        term_stats[:, terms] += compute_term_statistics(
            batch_weights, topic_totals, tokens, lengths, prior_exponent
        )


def compute_term_statistics(
    weights: np.ndarray,
    topic_totals: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    prior_exponent: float,
) -> np.ndarray:
    """Compute (topics, terms) sufficient statistics from the weights of only the batch's terms.

    ``topic_totals`` is a column vector of each topic's total weight over the full vocabulary.
    """
    term_stats = np.zeros(weights.shape, np.int64)
    lengths = lengths[lengths > 0]
    if len(tokens):
        affinities = _compute_term_affinities(weights, topic_totals)
        mixtures = _infer_mixtures(affinities, lengths, prior_exponent, tokens)
        all_docs = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        for doc_indices, terms in _iter_tiles(
            all_docs, tokens, starts, lengths, len(weights)
        ):
            tile_inputs = _take_columns(affinities, terms), mixtures.take(
                doc_indices, axis=1
            )
            resp = _compute_responsibilities(*tile_inputs, lengths[doc_indices])
            resp *= 1 / _UNIT
            for topic_stats, increments in zip(
                term_stats, np.rint(resp, out=resp).astype(np.int64)
            ):
                np.add.at(topic_stats, terms.ravel(), increments.ravel())
    return term_stats


class OnlineLearner:
    """Holds a model's weights and updates them one mini-batch at a time."""

    def __init__(
        self, weights: np.ndarray, prior: float | np.ndarray, corpus_size: int
    ):
        self.weights = weights.copy()
        self.prior = prior
        self.corpus_size = corpus_size

    def step(self, statistics: np.ndarray, learning_rate: float) -> None:
        """Update the weights from batch statistics scaled to corpus size. Skips empty batches."""
        self.step_terms(
            np.s_[:],
            statistics[:-1].reshape(self.weights.shape),
            statistics[-1],
            learning_rate,
        )

    def step_terms(
        self,
        terms: np.ndarray | slice,
        term_stats: np.ndarray,
        batch_size: int,
        learning_rate: float,
    ) -> None:
        """Like ``step``, but takes statistics for only the terms present in the batch."""
        if batch_size:
            counts = term_stats.astype(np.float32)
            counts *= _UNIT * learning_rate * self.corpus_size / np.int64(batch_size)
            self.weights *= 1 - learning_rate
            self.weights += learning_rate * self.prior
            for topic, topic_counts in zip(self.weights, counts):
                topic[terms] += topic_counts


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to within 0.1% using the asymptotic series at ``x + 2``."""
    shifted = x + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1))


def _compute_token_affinities(weights: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return (topics, tokens) affinities, scaled to at most 1 per token so float32 suffices."""
    topic_totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
    return _compute_term_affinities(weights.take(tokens, axis=1), topic_totals)


def _compute_term_affinities(
    weights: np.ndarray, topic_totals: np.ndarray
) -> np.ndarray:
    result = np.empty(weights.shape, np.float32, order="F")
    scale = exp_digamma(topic_totals)
    block_width = _TILE_SIZE // (8 * len(weights)) + 1
    for start in range(0, weights.shape[1], block_width):
        block = np.s_[:, start : start + block_width]
        affinities = exp_digamma(weights[block].astype(np.float64)) / scale
        result[block] = affinities / affinities.max(axis=0)
    return result


def _take_columns(affinities: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``affinities[:, indices]``, reading by column to match the memory layout."""
    return np.ascontiguousarray(np.moveaxis(affinities.T.take(indices, axis=0), -1, 0))


def _compute_responsibilities(
    affinities: np.ndarray, mixtures: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each topic's responsibility for each token, shaped (topics, tokens) or as a tile."""
    if affinities.ndim == 3:
        resp = affinities * exp_digamma(mixtures)[:, None]
    else:
        resp = np.repeat(exp_digamma(mixtures), lengths, axis=1)
        resp *= affinities
    resp /= resp.sum(axis=0) + np.finfo(np.float32).tiny
    return resp


def _infer_mixtures(
    affinities: np.ndarray,
    lengths: np.ndarray,
    prior_exponent: float = 1.0,
    tokens: np.ndarray | None = None,
) -> np.ndarray:
    """Infer (topics, documents) mixtures. Each document converges independently of its batch.

    ``affinities`` has one column per token, unless ``tokens`` is given to index its columns.
    """
    n_topics = len(affinities)
    tokens = np.arange(affinities.shape[1]) if tokens is None else tokens
    prior = np.float32(n_topics**-prior_exponent)
    result = np.tile((prior + lengths / n_topics).astype(np.float32), (n_topics, 1))
    active = np.ones(len(lengths), bool)
    tolerances = np.maximum(_SETTLED, _RESOLUTION * lengths)
    starts = np.cumsum(lengths) - lengths
    while active.any():
        for doc_indices, columns in _iter_tiles(
            np.flatnonzero(active), tokens, starts, lengths, n_topics
        ):
            tile = _take_columns(affinities, columns)
            mixtures = result.take(doc_indices, axis=1)
            tile_lengths = lengths[doc_indices]
            for _ in range(_SWEEPS_PER_CHECK):
                previous = mixtures
                resp = _compute_responsibilities(tile, mixtures, tile_lengths)
                mixtures = prior + _sum_by_document(resp, tile_lengths)
            result[:, doc_indices] = mixtures
            active[doc_indices] = (
                np.abs(mixtures - previous).mean(axis=0) > tolerances[doc_indices]
            )
    return result


def _iter_tiles(
    doc_indices: np.ndarray,
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of equal-length documents with their tokens, shaped (positions, documents).

    Documents with uncommon lengths are yielded last as one group, with a flat token array.
    """
    length_counts = np.bincount(lengths[doc_indices])
    is_common = (length_counts > 1) & (
        length_counts * np.arange(len(length_counts)) * k >= _LEAST_TILE_SIZE
    )
    is_tiled = is_common[lengths[doc_indices]]
    tiled = doc_indices[is_tiled]
    untiled = doc_indices[~is_tiled]
    sorted_docs = tiled[np.argsort(lengths[tiled], kind="stable")]
    for group in np.split(sorted_docs, np.cumsum(length_counts[is_common]))[:-1]:
        positions = np.arange(lengths[group[0]])[:, None]
        n_tiles = min(
            len(group) * len(positions) * k // _TILE_SIZE + 1, len(group) // 2
        )
        for tile_docs in np.array_split(group, n_tiles):
            yield tile_docs, tokens[starts[tile_docs] + positions].astype(np.intp)
    if len(untiled):
        ends = np.cumsum(lengths[untiled])
        offsets = starts[untiled] + lengths[untiled] - ends
        yield untiled, tokens[np.arange(ends[-1]) + offsets.repeat(lengths[untiled])]


def _sum_by_document(resp: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the output of ``_compute_responsibilities`` into a (topics, documents) matrix."""
    if resp.ndim == 3:
        return resp[:, 0] + _pairwise_sum(resp[:, 1:])
    return np.add.reduceat(resp, np.cumsum(lengths) - lengths, axis=1)


def _pairwise_sum(tile: np.ndarray) -> np.ndarray:
    """Sum over positions in ``reduceat`` order, so tiled and flat inputs round identically."""
    k, n_positions, n_documents = tile.shape
    if n_positions < 8:
        return tile.sum(axis=1)
    if n_positions > 128:
        half = n_positions // 16 * 8
        return _pairwise_sum(tile[:, :half]) + _pairwise_sum(tile[:, half:])
    n_aligned = n_positions // 8 * 8
    sums = (
        tile[:, :n_aligned].reshape(k, -1, 8, n_documents).sum(axis=1)
        if n_aligned > 8
        else tile[:, :8]
    )
    for _ in range(3):
        sums = sums[:, ::2] + sums[:, 1::2]
    return sum(
        (tile[:, position] for position in range(n_aligned, n_positions)), sums[:, 0]
    )
