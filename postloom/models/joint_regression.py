"""Fit multinomial logistic regressions for several penalties in shared passes over the data.

The loss matches MLlib's estimator, which reads, caches and scans the examples again for every
penalty. Here they are cached once, and one Spark job computes the next gradient for all active fits.

*Examples* are ``(label, indices, counts)`` rows. Since the penalty applies to unit-variance features,
per-feature weights such as inverse document frequencies do not affect the fit and can be omitted.
"""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.models.descent import minimize

# Pickle this module by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAST_ROWS_PER_TASK = 10_000
_FITS_PER_REDUCER = 4

# Sized so that the matrix rows gathered by one tile fit in a core's CPU cache.
_TILE_SIZE = 3_000

# Sized so that each chunk of scores converted to errors also fits in the CPU cache.
_ROWS_AT_ONCE = 1_250


class LinearFit(NamedTuple):
    """A fitted model and its minimum penalised loss.

    ``coefficients`` has shape ``(n_features, n_classes)`` and applies to raw counts.
    """

    loss: float
    intercepts: np.ndarray
    features: np.ndarray
    coefficients: np.ndarray

    def used_features(self) -> list[int]:
        """Return the feature indices with a nonzero coefficient."""
        return self.features[self.coefficients.any(axis=1)].tolist()


def tasks_per_pass(spark: SparkSession, n_rows: int) -> int:
    """Return the task count, capped at the number of cores as each task emits a full gradient."""
    return min(
        n_rows // _LEAST_ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )


def fit_jointly(
    examples: DataFrame,
    features: Sequence[int],
    class_sizes: Sequence[int],
    penalties: Sequence[tuple[float, float]],
    max_iterations: int,
) -> list[LinearFit]:
    """Fit one model per ``(reg, l1_share)`` penalty.

    ``features`` must list feature indices in ascending order, and no feature may be constant.
    """
    spark = examples.sparkSession
    n_rows = sum(class_sizes)
    features = np.asarray(features, int)
    priors = np.array([n / n_rows for n in class_sizes])
    initial_point = np.vstack([np.zeros((len(features), len(priors))), np.log(priors)])
    entropy = math.fsum(-prior * math.log(prior) for prior in priors)
    fits = [LinearFit(entropy, initial_point[-1], features, initial_point[:-1])] * len(
        penalties
    )
    if not len(features) or len(priors) < 2:
        return fits

    strengths = [(reg * l1_share, reg * (1 - l1_share)) for reg, l1_share in penalties]
    # A rare class has low curvature in its intercept, but not in the terms that predict it.
    hessian_diag = np.full(initial_point.shape, (priors * (1 - priors)).max())
    hessian_diag[-1] = priors * (1 - priors)
    optimizers = [
        minimize(initial_point, hessian_diag, *l1_l2, max_iterations)
        for l1_l2 in strengths
    ]
    packed_df = examples.mapInArrow(partial(_pack_batches, features), "block binary")
    # Every pass waits for its largest task, so repartition the blocks once to avoid skew.
    n_tasks = tasks_per_pass(spark, n_rows)
    balanced_df = (
        packed_df.repartition(n_tasks) if n_tasks > 1 else packed_df.coalesce(1)
    )
    blocks = balanced_df.rdd.map(lambda row: row["block"])
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums, sum_squares = blocks.map(
            partial(_compute_moments, len(features))
        ).treeReduce(np.add)
        stddevs = np.sqrt((sum_squares - sums**2 / n_rows) / (n_rows - 1))
        scaling = sums / n_rows, stddevs[:, None]
        points = {
            fit_id: next(optimizer) for fit_id, optimizer in enumerate(optimizers)
        }
        while points:
            for fit_id, result in _evaluate(
                blocks, points, strengths, scaling, n_rows
            ).items():
                try:
                    points[fit_id] = optimizers[fit_id].send(result)
                except StopIteration as stop:
                    del points[fit_id]
                    loss, best_point = stop.value
                    if loss < entropy and best_point[:-1].any():
                        intercepts, coefficients = _unscale_coefficients(
                            best_point, *scaling
                        )
                        fits[fit_id] = LinearFit(
                            loss, intercepts, features, coefficients
                        )
        return fits
    finally:
        blocks.unpersist()


def count_correct(
    examples: DataFrame, fits: Sequence[LinearFit]
) -> list[tuple[int, int]]:
    """Return ``(n_examples, n_correct)`` for each fit. All fits must have the same features.

    A null label represents a class that was not seen in training.
    """
    features = fits[0].features
    intercepts = np.array([fit.intercepts for fit in fits])
    if not intercepts.size:
        return [(examples.count(), 0)] * len(fits)
    coefficients_bc = examples.sparkSession.sparkContext.broadcast(
        _stack_and_pad(f.coefficients for f in fits)
    )

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, counts = _entries(batch, features)
            row_tiles = _build_tiles(
                rows.repeat(counts), columns.repeat(counts), len(features)
            )
            predicted = _scores(
                row_tiles, len(batch), intercepts, coefficients_bc.value
            ).argmax(axis=1)
            hits = (predicted == batch["label"].fill_null(-1).to_numpy()).sum(axis=1)
            sizes = np.full(len(hits), len(batch))
            yield pa.record_batch(
                {"fit": np.arange(len(hits)), "n": sizes, "hits": hits}
            )

    by_fit = examples.mapInArrow(
        evaluate_batches, "fit long, n long, hits long"
    ).groupBy("fit")
    totals = {
        fit_id: (n, hits)
        for fit_id, n, hits in by_fit.agg(F.sum("n"), F.sum("hits")).collect()
    }
    coefficients_bc.destroy()
    return [totals.get(fit_id, (0, 0)) for fit_id in range(len(fits))]


def _evaluate(
    blocks: RDD,
    points: dict[int, np.ndarray],
    strengths: list,
    scaling: tuple,
    n_rows: int,
) -> dict[int, tuple[float, np.ndarray]]:
    """Compute each point's L2-penalised mean log loss and gradient, aggregating on executors."""
    shared = blocks.context.broadcast((points, scaling))
    partials = blocks.mapPartitionsWithIndex(
        partial(_compute_partial_gradients, shared)
    )
    if blocks.getNumPartitions() > 1:
        partials = partials.partitionBy(math.ceil(len(points) / _FITS_PER_REDUCER))
    totals = partials.mapPartitions(
        partial(_aggregate_gradients, shared, strengths, n_rows)
    )
    results = {}
    for fit_id, loss, rows, scale, values in totals.collect():
        gradient = np.zeros_like(points[fit_id])
        gradient[rows] = scale * values
        results[fit_id] = loss, gradient
    totals.cleanShuffleDependencies()
    shared.destroy()
    return results


def _compute_partial_gradients(
    shared: Broadcast, task: int, blocks: Iterator[bytes]
) -> Iterator[tuple]:
    """Yield the partition's total log loss and raw-count gradient for each point.

    The first class is the reference and needs no sums: scores are relative to it, and a row's errors
    sum to 0. Gradients are emitted as float32, so each block's errors are summed in float32 too.
    """
    points, scaling = shared.value
    relative_params = (
        _unscale_coefficients(point[:, 1:] - point[:, :1], *scaling)
        for point in points.values()
    )
    intercepts, coefficients = zip(*relative_params)
    intercepts = np.array(intercepts)
    coef_matrix = _stack_and_pad(coefficients)
    losses = np.zeros(len(points))
    gradient = np.zeros_like(coef_matrix)
    for labels, row_tiles, feature_tiles, _ in map(pickle.loads, blocks):
        scores = _sum_by_row(row_tiles, len(labels), coef_matrix)
        errors = np.zeros((len(labels) + 1, coef_matrix.shape[1]), np.float32)
        for start in range(0, len(labels), _ROWS_AT_ONCE):
            rows = np.s_[start : min(start + _ROWS_AT_ONCE, len(labels))]
            loss, grad_chunk = _compute_losses_and_errors(
                scores[rows], intercepts, labels[rows]
            )
            losses += loss
            errors[rows] = grad_chunk.T
            gradient[-1] += grad_chunk.sum(axis=1)
        _accumulate_tiles(feature_tiles, errors, gradient)
    for fit_id, loss, grad_chunk in zip(
        points, losses, np.hsplit(gradient, len(points))
    ):
        yield fit_id, (
            task,
            loss,
            np.column_stack([-grad_chunk.sum(axis=1), grad_chunk]).astype(np.float32),
        )


def _compute_losses_and_errors(
    raw_scores: np.ndarray, intercepts: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return each fit's total log loss and each row's errors for all classes but the first."""
    logits = np.ascontiguousarray(raw_scores.T).reshape(*intercepts.shape, len(labels))
    logits += intercepts[:, :, None]
    one_hot = (labels == np.arange(1, intercepts.shape[1] + 1)[:, None]).astype(
        np.float64
    )
    max_logits = logits.max(axis=1, initial=0)
    losses = max_logits - np.einsum("fcr,cr->fr", logits, one_hot)
    logits -= max_logits[:, None]
    errors = np.exp(logits, out=logits)
    sum_exp = errors.sum(axis=1) + np.exp(-max_logits)
    errors *= 1 / sum_exp[:, None]
    errors -= one_hot
    return (losses + np.log(sum_exp)).sum(axis=1), errors.reshape(-1, len(labels))


def _aggregate_gradients(
    shared: Broadcast, strengths: list, n_rows: int, parts: Iterator[tuple]
) -> Iterator[tuple]:
    """Sum the partial results in task order and compress the gradients for the driver.

    Features at 0 whose gradient is well below the L1 threshold are omitted. Without L1, the gradient
    vanishes at the minimum, so the optimizer converges just as closely with scaled float16 values.
    """
    points, (means, stddevs) = shared.value
    losses, gradient_sums = {}, {}
    for fit_id, (_, loss, partial_grad) in sorted(
        parts, key=lambda record: record[1][0]
    ):
        losses[fit_id] = losses.get(fit_id, 0) + loss
        gradient_sums[fit_id] = gradient_sums.get(fit_id, 0) + partial_grad.astype(
            np.float64
        )
    for fit_id, gradient in gradient_sums.items():
        gradient /= n_rows
        gradient[:-1] = (gradient[:-1] - np.outer(means, gradient[-1])) / stddevs
        point, (l1, l2) = points[fit_id], strengths[fit_id]
        gradient[:-1] += l2 * point[:-1]
        loss = losses[fit_id] / n_rows + l2 * (point[:-1] ** 2).sum() / 2
        rows, dtype = np.s_[:], np.float16
        if l1:
            is_active = ((point != 0) | (np.abs(gradient) >= l1 / 2)).any(axis=1)
            rows = np.append(np.flatnonzero(is_active[:-1]), -1)
            dtype = np.float32
        scale = np.abs(gradient).max(axis=0) / 2**15 + np.finfo(float).tiny
        yield fit_id, loss, rows, scale, (gradient[rows] / scale).astype(dtype)


def _unscale_coefficients(
    point: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> tuple:
    """Convert a point for standardized features to intercepts and coefficients for raw counts."""
    coefficients = point[:-1] / stddevs
    return point[-1] - np.einsum("f,fc->c", means, coefficients), coefficients


def _pack_batches(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into a block of labels, row tiles, feature tiles and count moments."""
    for batch in filter(len, batches):
        rows, columns, counts = _entries(batch, features)
        sums = np.array([np.bincount(columns, counts**power) for power in (1, 2)])
        nonzero_idx = np.flatnonzero(sums[0])
        rows, columns = rows.repeat(counts), columns.repeat(counts)
        transposed = np.divmod(np.sort(columns * len(batch) + rows), len(batch))
        tiles = _build_tiles(rows, columns, len(features)), _build_tiles(
            *transposed, len(batch)
        )
        block = batch["label"].to_numpy(), *tiles, (nonzero_idx, sums[:, nonzero_idx])
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _compute_moments(n_features: int, block: bytes) -> np.ndarray:
    """Return the per-feature sum and sum of squares of the block's counts."""
    (nonzero_idx, sums), moments = pickle.loads(block)[-1], np.zeros((2, n_features))
    moments[:, nonzero_idx] = sums
    return moments


def _entries(batch: pa.RecordBatch, features: np.ndarray) -> tuple:
    """Return the batch as sparse COO arrays ``(rows, columns, counts)``.

    Columns are positions in ``features``; entries for any other feature are dropped.
    """
    indices = batch["indices"].flatten().to_numpy()
    positions = np.full(max(indices.max(initial=0), features.max(initial=0)) + 1, -1)
    positions[features] = np.arange(len(features))
    columns = positions[indices]
    rows = np.arange(len(batch)).repeat(
        batch["indices"].value_lengths().fill_null(0).to_numpy()
    )
    mask = columns >= 0
    return (
        rows[mask],
        columns[mask],
        batch["counts"].flatten().to_numpy()[mask].astype(np.int64),
    )


def _build_tiles(keys: np.ndarray, indices: np.ndarray, pad_index: int) -> list[tuple]:
    """Pack ``(key, index)`` pairs, sorted by key, into 2D tiles with one column of indices per key.

    Keys with a similar number of indices share a tile, which is padded with ``pad_index``.
    """
    sizes = np.bincount(keys)
    starts = np.cumsum(sizes) - sizes
    indices = np.append(indices, pad_index).astype(np.min_scalar_type(pad_index))
    alignment = 2 ** np.maximum(np.frexp(sizes)[1] - 3, 0)
    heights = -(-sizes // alignment) * alignment
    tiles = []
    for height in np.unique(heights[heights > 0]):
        group_keys = np.flatnonzero(heights == height)
        offsets = np.arange(height)[:, None]
        n_tiles = min(math.ceil(len(group_keys) * height / _TILE_SIZE), len(group_keys))
        for tile_keys in np.array_split(group_keys.astype(np.int32), n_tiles):
            tiles.append(
                (
                    tile_keys,
                    indices[
                        np.where(
                            offsets < sizes[tile_keys], starts[tile_keys] + offsets, -1
                        )
                    ],
                )
            )
    return tiles


def _stack_and_pad(matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Stack the matrices horizontally and append a row of zeros for the tiles' padding index."""
    matrices = list(matrices)
    stacked = np.zeros(
        (len(matrices[0]) + 1, sum(matrix.shape[1] for matrix in matrices))
    )
    np.concatenate(matrices, axis=1, out=stacked[:-1])
    return stacked


def _accumulate_tiles(tiles: list[tuple], matrix: np.ndarray, sums: np.ndarray) -> None:
    """For each key, add the ``matrix`` rows at its indices to its row of ``sums``, in place."""
    for keys, indices in tiles:
        sums[keys] = sums.take(keys, axis=0) + matrix.take(indices, axis=0).sum(axis=0)


def _sum_by_row(
    row_tiles: list[tuple], n_rows: int, coef_matrix: np.ndarray
) -> np.ndarray:
    """For each example, sum the ``coef_matrix`` rows of its features."""
    sums = np.zeros((n_rows, coef_matrix.shape[1]))
    for rows, indices in row_tiles:
        sums[rows] = coef_matrix.take(indices, axis=0).sum(axis=0)
    return sums


def _scores(
    row_tiles: list, n_rows: int, intercepts: np.ndarray, coef_matrix: np.ndarray
) -> np.ndarray:
    """Return the logits, with shape ``(n_fits, n_classes, n_rows)``."""
    logits = _sum_by_row(row_tiles, n_rows, coef_matrix) + intercepts.ravel()
    return np.ascontiguousarray(logits.T).reshape(*intercepts.shape, n_rows)
