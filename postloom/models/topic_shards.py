"""Train topic models with their weights sharded across the executors.

Weights are partitioned by term into *shards*, and each mini-batch is split into *blocks* of
documents. Each step requires two shuffles: shards send every block the weights for the terms it
uses, and blocks send back their sufficient statistics. Only the final weights are collected.

Every record is ``(receiver, (sender, payload))``. A ``None`` sender marks the receiver's state.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from postloom.models import variational
from postloom.sources.scratch import create_scratch_folder

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shards are checkpointed after each job to truncate the lineage and free disk space.
_STEPS_PER_JOB = 10

_BLOCK = "category string, terms binary, tokens binary, lengths binary"


def train(
    learners: Sequence[variational.OnlineLearner],
    categories: Sequence[str],
    mini_batches: Sequence[DataFrame],
    steps: Sequence[tuple[int, float, float]],
    n_shards: int,
) -> list[np.ndarray]:
    """Run the ``(mini-batch index, focus, rate)`` steps and return each learner's final weights.

    Mini-batches have columns ``(category, tokens)``, and each of their partitions becomes a block.
    """
    spark = mini_batches[0].sparkSession
    sc = spark.sparkContext
    folder = create_scratch_folder(spark)
    corpus_sizes = [learner.corpus_size for learner in learners]
    blocks, requests = {}, {}
    for batch_id in {batch_id for batch_id, _, _ in steps}:
        packed = mini_batches[batch_id].mapInArrow(_pack_batches, _BLOCK).rdd
        blocks[batch_id] = _partition_and_persist(
            packed.mapPartitionsWithIndex(_block), n_shards
        )
        requests[batch_id] = _partition_and_persist(
            blocks[batch_id].flatMap(partial(_request_weights, n_shards)), n_shards
        )

    initial_state = [
        (shard, (None, _get_shard_parameters(learners, shard, n_shards)))
        for shard in range(n_shards)
    ]
    checkpoint = sc.parallelize(initial_state, n_shards)
    try:
        for start in range(0, len(steps), _STEPS_PER_JOB):
            states = [checkpoint.partitionBy(n_shards)]
            for batch_id, focus, rate in steps[start : start + _STEPS_PER_JOB]:
                weights = deliver(
                    requests[batch_id], states[-1], partial(_serve_weights, categories)
                )
                stats = deliver(
                    weights,
                    blocks[batch_id],
                    partial(_compute_block_statistics, categories, focus),
                )
                update = partial(_update_shard, corpus_sizes, rate)
                states.append(deliver(stats, states[-1], update, stays=True).cache())
            path = (folder / f"from_step_{start}").path
            states[-1].saveAsPickleFile(path, batchSize=1)
            for state in states:
                state.unpersist()
            states[-1].cleanShuffleDependencies()
            checkpoint = sc.pickleFile(path)
        final_weights = [np.empty_like(learner.weights) for learner in learners]
        for shard, shard_weights in checkpoint.mapValues(_extract_weights).collect():
            for model_weights, weight_slice in zip(final_weights, shard_weights):
                model_weights[:, shard::n_shards] = weight_slice
        return final_weights
    finally:
        for rdd in (*blocks.values(), *requests.values()):
            rdd.unpersist()


def _partition_and_persist(records: RDD, n_partitions: int) -> RDD:
    return records.partitionBy(n_partitions).persist(StorageLevel.MEMORY_AND_DISK)


def deliver(
    messages: RDD, receivers: RDD, handler: Callable, stays: bool = False
) -> RDD:
    """Return the records from ``handler(receiver, state, payloads_by_sender)`` for each receiver.

    Only the messages are shuffled: a union of co-partitioned RDDs preserves their partitioning.
    """

    def process_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        inboxes = defaultdict(dict)
        for receiver, (sender, payload) in records:
            inboxes[receiver][sender] = payload
        for receiver, inbox in inboxes.items():
            yield from handler(receiver, inbox.pop(None), inbox)

    n_partitions = receivers.getNumPartitions()
    combined = receivers.union(messages.partitionBy(n_partitions)).partitionBy(
        n_partitions
    )
    return combined.mapPartitions(process_partition, preservesPartitioning=stays)


def _get_shard_parameters(
    learners: Sequence[variational.OnlineLearner], shard: int, n_shards: int
) -> list[tuple]:
    """Return each model's weights and prior for the terms in this shard."""
    cols = np.s_[:, shard::n_shards]
    return [
        (m.weights[cols], m.prior[cols] if np.ndim(m.prior) else m.prior)
        for m in learners
    ]


def _extract_weights(own_data: tuple) -> list[np.ndarray]:
    """Return a shard's weights without the priors, which are equally large in incremental fits."""
    return [weights for weights, _ in own_data[1]]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each category's distinct terms, token indices into them, and document lengths."""
    by_category = defaultdict(list)
    for batch in batches:
        for name in batch["category"].unique().to_pylist():
            by_category[name].append(
                batch["tokens"].filter(pc.equal(batch["category"], name))
            )
    for name, chunks in by_category.items():
        docs = pa.concat_arrays(chunks)
        terms, tokens = np.unique(docs.flatten().to_numpy(), return_inverse=True)
        arrays = {
            "terms": terms,
            "tokens": tokens,
            "lengths": docs.value_lengths().to_numpy(),
        }
        packed = {
            column: [values.astype(np.int32).tobytes()]
            for column, values in arrays.items()
        }
        yield pa.record_batch({"category": [name], **packed})


def _block(block: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    documents = {
        name: [np.frombuffer(a, np.int32) for a in arrays] for name, *arrays in rows
    }
    yield block, (None, documents)


def _request_weights(n_shards: int, record: tuple) -> Iterator[tuple]:
    """Emit a request to each shard for the weight columns this block needs, by category."""
    block, (_, documents) = record
    for shard in range(n_shards):
        columns = {
            category: terms[terms % n_shards == shard] // n_shards
            for category, (terms, _, _) in documents.items()
        }
        yield shard, (block, columns)


def _serve_weights(
    categories: Sequence[str], shard: int, share: list, orders: dict
) -> Iterator[tuple]:
    """Send each block its requested weights and this shard's partial topic totals, per model."""
    totals = [exact_totals(weights) for weights, _ in share]
    for block, columns in orders.items():
        response = {
            model_id: (weights.take(columns[category], axis=1), totals[model_id])
            for model_id, (category, (weights, _)) in enumerate(zip(categories, share))
            if category in columns
        }
        yield block, (shard, response)


def exact_totals(weights: np.ndarray) -> np.ndarray:
    """Sum each topic's integer and fractional parts separately to avoid rounding error."""
    topic_parts = (
        (integer_part := np.floor(topic), topic - integer_part) for topic in weights
    )
    return np.array(
        [[part.sum(dtype=np.float64) for part in parts] for parts in topic_parts]
    ).T


def _compute_block_statistics(
    categories: Sequence[str], focus: float, block: int, documents: dict, supplies: dict
) -> Iterator[tuple]:
    """Send each shard this block's column indices, statistics and document count, per model."""
    n_shards = len(supplies)
    responses = [{} for _ in range(n_shards)]
    for category, (terms, tokens, lengths) in documents.items():
        columns, shard_ids = np.divmod(terms, n_shards)
        indices_by_shard = [
            np.flatnonzero(shard_ids == shard) for shard in range(n_shards)
        ]
        columns_by_shard = [columns[indices] for indices in indices_by_shard]
        tokens = np.argsort(np.concatenate(indices_by_shard))[tokens]
        ends = np.cumsum([len(indices) for indices in indices_by_shard])
        for model_id in (i for i, name in enumerate(categories) if name == category):
            weights, totals = zip(
                *(supplies[shard][model_id] for shard in range(n_shards))
            )
            totals = sum(totals).sum(axis=0)[:, None]
            stats = variational.compute_term_statistics(
                np.hstack(weights), totals, tokens, lengths, focus
            )
            for shard, shard_stats in enumerate(np.hsplit(stats, ends[:-1])):
                responses[shard][model_id] = (
                    columns_by_shard[shard],
                    shard_stats,
                    len(lengths),
                )
    for shard, response in enumerate(responses):
        yield shard, (block, response)


def _update_shard(
    corpus_sizes: Sequence[int], rate: float, shard: int, share: list, answers: dict
) -> Iterator[tuple]:
    """Aggregate the statistics from all blocks and apply one update to the shard's weights."""
    updated = []
    for model_id, (weights, prior) in enumerate(share):
        totals = np.zeros(weights.size + 1, np.int64)
        by_term = totals[:-1].reshape(weights.shape)
        for columns, stats, n_documents in (
            a[model_id] for a in answers.values() if model_id in a
        ):
            by_term[:, columns] += stats
            totals[-1] += n_documents
        learner = variational.OnlineLearner(weights, prior, corpus_sizes[model_id])
        learner.step(totals, rate)
        updated.append((learner.weights, prior))
    yield shard, (None, updated)
