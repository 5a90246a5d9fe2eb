"""Train many topic models on the same corpus by shuffling documents instead of weights.

The weights of dozens of models are much larger than a mini-batch, so shuffling them at every step,
as ``topic_shards`` does, would dominate the runtime. Instead, models are assigned to *lanes*:
load-balanced partitions where their weights are initialized and kept. Each job trains the lanes on
a few mini-batches, each of which is shuffled only once. Only each topic's top terms are collected.

Records use the same format as in ``topic_shards``.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from postloom.models import variational
from postloom.models.topic_shards import deliver, exact_totals
from postloom.sources.scratch import create_scratch_folder

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Checkpoint lane state at this interval to truncate the lineage recomputed after executor loss.
_JOBS_PER_CHECKPOINT = 10

_PART = "step int, category string, tokens binary, lengths binary"


class Candidate(NamedTuple):
    """A model to fit, with the term, document and token counts of its category."""

    category: str
    k: int
    seed: int
    n_terms: int
    n_documents: int
    n_tokens: int


def heaviest_terms(
    candidates: Sequence[Candidate],
    mini_batches: Sequence[DataFrame],
    jobs: Sequence[Sequence[tuple[int, float, float]]],
    n_lanes: int,
    n: int,
) -> dict[Candidate, list[tuple]]:
    """Train the candidates and return the ``variational.get_top_terms`` result for each.

    Each job is a sequence of ``(mini-batch index, focus, rate)`` steps. Mini-batches have columns
    ``(category, tokens, step)``, where ``step`` is the mini-batch index.
    """
    spark = mini_batches[0].sparkSession
    sc = spark.sparkContext
    folder = create_scratch_folder(spark)
    lanes = partition_by_size(
        candidates, [c.k * c.n_tokens for c in candidates], n_lanes
    )

    @cache
    def route_batches(*batch_ids: int) -> RDD:
        df = reduce(DataFrame.union, (mini_batches[batch_id] for batch_id in batch_ids))
        parts = df.mapInArrow(_pack_batches, _PART).rdd
        return parts.mapPartitionsWithIndex(
            partial(_route_to_lanes, lanes)
        ).partitionBy(len(lanes))

    assignments = sc.parallelize(enumerate(lanes), 1).partitionBy(len(lanes))
    states = [assignments.mapValues(_init_lane_state)]
    try:
        for job_number, steps in enumerate(jobs, start=1):
            messages = route_batches(*sorted({batch_id for batch_id, _, _ in steps}))
            state = deliver(messages, states[-1], partial(_train, steps), stays=True)
            if job_number == len(jobs):
                states.append(state)
                break
            if job_number % _JOBS_PER_CHECKPOINT:
                states.append(state.persist(StorageLevel.MEMORY_AND_DISK))
                state.count()
            else:
                path = (folder / f"after_job_{job_number}").path
                state.saveAsPickleFile(path, batchSize=1)
                states.append(sc.pickleFile(path).partitionBy(len(lanes)))
            states[-2].unpersist()
        results = dict(states[-1].mapValues(partial(_extract_top_terms, n)).collect())
        return {
            c: top
            for lane, group in enumerate(lanes)
            for c, top in zip(group, results[lane])
        }
    finally:
        for state in states[-2:]:
            state.unpersist()


def partition_by_size(
    items: Sequence, sizes: Sequence[int], n_groups: int
) -> list[list]:
    """Greedily split ``items`` into at most ``n_groups`` non-empty groups of similar total size."""
    groups = [[] for _ in range(n_groups)]
    totals = np.zeros(n_groups)
    for index in sorted(range(len(items)), key=lambda index: -sizes[index]):
        smallest = totals.argmin()
        groups[smallest].append(items[index])
        totals[smallest] += sizes[index]
    return [group for group in groups if group]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each Arrow batch's tokens and document lengths by mini-batch and category."""
    for batch in batches:
        for key in (
            pa.table(batch).group_by(["step", "category"]).aggregate([]).to_pylist()
        ):
            mask = pc.and_(
                *(pc.equal(batch[column], value) for column, value in key.items())
            )
            docs = batch["tokens"].filter(mask)
            arrays = [
                [a.to_numpy().tobytes()] for a in (docs.flatten(), docs.value_lengths())
            ]
            columns = [pa.array([key["step"]], pa.int32()), [key["category"]], *arrays]
            yield pa.record_batch(
                columns, names=["step", "category", "tokens", "lengths"]
            )


def _route_to_lanes(
    lanes: list[list[Candidate]], task: int, parts: Iterator[tuple]
) -> Iterator[tuple]:
    """Route each packed record to every lane that has a model for its category."""
    for index, part in enumerate(parts):
        for lane, candidates in enumerate(lanes):
            if any(candidate.category == part["category"] for candidate in candidates):
                yield lane, ((task, index), tuple(part))


def _init_lane_state(candidates: list[Candidate]) -> tuple:
    """Build a lane's initial state, with ``(category, n_documents, weights)`` for each model."""
    return None, [
        (
            c.category,
            c.n_documents,
            variational.init_random_weights(c.k, c.n_terms, c.seed),
        )
        for c in candidates
    ]


def _train(
    steps: Sequence[tuple], lane: int, models: list, parts: dict
) -> Iterator[tuple]:
    """Run the training steps for every model in a lane and yield the updated state."""
    chunks = defaultdict(list)
    learners = defaultdict(list)
    for batch_id, category, *arrays in parts.values():
        chunks[batch_id, category].append([np.frombuffer(a, np.int32) for a in arrays])
    for model_id, (category, corpus_size, weights) in enumerate(models):
        learner = variational.OnlineLearner(weights, 1 / len(weights), corpus_size)
        learners[category].append(learner)
        models[model_id] = category, corpus_size, learner.weights
    for category, category_learners in learners.items():
        for batch_id, focus, rate in steps:
            if (batch_id, category) in chunks:
                tokens, lengths = map(np.concatenate, zip(*chunks[batch_id, category]))
                _update_learners(category_learners, tokens, lengths, focus, rate)
    yield lane, (None, models)


def _update_learners(
    learners: list, tokens: np.ndarray, lengths: np.ndarray, focus: float, rate: float
) -> None:
    is_used = np.bincount(tokens) > 0
    terms = np.flatnonzero(is_used)
    tokens = (np.cumsum(is_used, dtype=np.int32) - 1)[tokens]
    for learner in learners:
        totals = exact_totals(learner.weights).sum(axis=0)[:, None]
        term_weights = learner.weights.take(terms, axis=1)
        stats = variational.compute_term_statistics(
            term_weights, totals, tokens, lengths, focus
        )
        learner.step_terms(terms, stats, len(lengths), rate)


def _extract_top_terms(n: int, own_data: tuple) -> list[list[tuple]]:
    return [variational.get_top_terms(weights, n) for _, _, weights in own_data[1]]
