"""Fit multiple topic models across multiple categories in shared Spark jobs.

Training uses online variational Bayes (Hoffman, Blei and Bach, 2010). Documents are encoded once
and written to twenty random *mini-batches* of 5% each. In each *step*, every task computes partial
statistics for one mini-batch from the same weights. These are summed as integers and applied in a
single update, so the model is independent of the task count and file layout. Only small fits update
on the driver; larger ones distribute their weights with ``topic_shards``, or with ``topic_lanes``
when searching over many models.

MLlib's estimator uses the same kind of update, but it scans the corpus once per step and model, its
result depends on the file layout, and it cannot resume training from a saved model.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions.randomness import random_below
from postloom.models import topic_lanes, topic_shards, variational
from postloom.models.topics import N_TOP_TERMS, TopicModel, TopicSummary
from postloom.operators.validation import collect_compressed
from postloom.operators.vocabulary import (
    MAX_VOCABULARY_SIZE,
    rank_terms,
    count_term_usage,
)
from postloom.sources.scratch import materialize, create_scratch_folder, scratch_scope

ITERATIONS = 100
SEED = 2
MAX_TOPICS = 128

# Models are fitted in groups of at most this many weights (128 MB) to bound memory usage.
MAX_WEIGHTS_PER_GROUP = MAX_TOPICS * MAX_VOCABULARY_SIZE

_N_MINI_BATCHES = 20

# The learning rate at step t is (offset + t) ** -decay. With only 100 steps, a small offset fits
# the documents better than MLlib's default of 1024.
_LEARNING_OFFSET = 4
_LEARNING_DECAY = 0.51

# Early topics are mostly noise, which is reinforced if a document concentrates on one of them. A
# new fit therefore starts with a prior that favors mixed topics and anneals it over these steps.
_WARM_UP_STEPS = 20

# Work is measured in token-topic pairs. The minimum justifies the overhead of launching a task;
# the maximum takes a few seconds to process.
_LEAST_WORK_PER_TASK = 50_000
_MOST_WORK_PER_TASK = 8_000_000

# Within these limits, it is fastest to broadcast the weights and aggregate on the driver.
_MOST_WORK_ON_DRIVER = 100_000
_MOST_WEIGHTS_ON_DRIVER = 250_000

_MOST_WEIGHTS_PER_SHARD = 2**23

# Approximate limits on the weights and tokens (64 MB each) and mini-batches held by a lane's task.
_MOST_WEIGHTS_PER_LANE = 2**24
_MOST_TOKENS_PER_LANE = 2**24
_MOST_STEPS_PER_LANE = 5

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@dataclass(frozen=True)
class TopicSpec:
    """The category, topic count and random seed of a model to fit."""

    category: str
    k: int
    seed: int = SEED

    def __post_init__(self):
        if not 1 <= self.k <= MAX_TOPICS:
            raise ValueError(f"a model has 1 to {MAX_TOPICS} topics, not {self.k}")


class TopicCorpus:
    """A corpus of materialized ``(id, category, terms)`` rows for the given categories.

    Two counts and at most ``max_terms`` terms per category are collected to the driver.
    """

    def __init__(
        self,
        documents: DataFrame,
        categories: Sequence[str],
        max_terms: int = MAX_VOCABULARY_SIZE,
    ):
        self._documents = documents.filter(F.col("category").isin(*categories))
        self._max_terms = max_terms
        aggregates = F.count("*"), F.coalesce(F.sum(F.array_size("terms")), F.lit(0))
        sizes = self._documents.groupBy("category").agg(*aggregates).collect()
        self.n_documents: dict[str, int] = {category: n for category, n, _ in sizes}
        self._n_tokens: dict[str, int] = {category: n for category, _, n in sizes if n}

    def fit(
        self, specs: Sequence[TopicSpec], iterations: int = ITERATIONS
    ) -> list[TopicModel]:
        """Fit one model per spec, in order, skipping categories that have no terms.

        Each model depends only on its spec and documents, not on the other models being fitted.
        """
        return [
            model for group in self.fit_in_groups(specs, iterations) for model in group
        ]

    def fit_in_groups(
        self, specs: Sequence[TopicSpec], iterations: int = ITERATIONS
    ) -> Iterator[list[TopicModel]]:
        """Like ``fit``, but yield each group of models as soon as it is trained."""
        nonempty_specs = [spec for spec in specs if spec.category in self._n_tokens]
        return self._fitted_groups(nonempty_specs, iterations)

    def update(
        self, models: Sequence[TopicModel], iterations: int = ITERATIONS
    ) -> list[TopicModel]:
        """Incrementally train ``models`` on this corpus, whose documents must be new to them.

        The existing weights serve as the prior (Broderick et al., 2013), so every topic keeps its
        index and learned state. Existing and new terms are ranked together by cumulative frequency,
        and the least frequent are evicted when the vocabulary is full.
        """
        affected = [model for model in models if model.category in self._n_tokens]
        templates = self._blank_models(affected)
        initial_models = (
            _remap_vocabulary(model, templates[model.category]) for model in affected
        )
        updated = {
            model.category: model
            for group in _group_models_by_size(initial_models)
            for model in self._train(
                group, [initial.weights for initial in group], iterations
            )
        }
        return [updated.get(model.category, model) for model in models]

    def _fitted_groups(self, specs: list[TopicSpec], iterations: int) -> Iterator[list]:
        for group in _group_models_by_size(map(self._random_start, specs)):
            yield self._train(
                group, [1 / model.k for model in group], iterations, _WARM_UP_STEPS
            )

    @cached_property
    def _own_blank_models(self) -> dict[str, TopicModel]:
        return self._blank_models([])

    @scratch_scope()
    def _blank_models(self, old_models: Sequence[TopicModel]) -> dict[str, TopicModel]:
        """Build a template model (a vocabulary but no topics) for each category that has terms."""
        spark = self._documents.sparkSession
        usage = count_term_usage(self._documents, "category").drop("n_docs")
        if old_models:
            old_usage = spark.createDataFrame(
                pa.concat_tables(m.usage() for m in old_models)
            )
            grouped_usage = usage.unionByName(old_usage).groupBy("category", "term")
            usage = grouped_usage.agg(F.sum("n_uses").alias("n_uses"))
        usage = materialize(usage)
        top_terms = collect_compressed(rank_terms(usage, self._max_terms)).sort_by(
            "term_index"
        )
        templates = {}
        for category, n_terms in usage.groupBy("category").count().collect():
            category_terms = top_terms.filter(pc.field("category") == category)
            templates[category] = TopicModel(
                category,
                category_terms["term"].combine_chunks(),
                np.zeros((0, len(category_terms)), np.float32),
                self.n_documents[category],
                category_terms["n_uses"].to_numpy(),
                n_terms - len(category_terms),
            )
        return templates

    def _random_start(self, spec: TopicSpec) -> TopicModel:
        template = self._own_blank_models[spec.category]
        weights = variational.init_random_weights(
            spec.k, len(template.vocabulary), spec.seed
        )
        return replace(template, weights=weights)

    @scratch_scope()
    def _train(
        self, models: list[TopicModel], priors: list, iterations: int, warm_up: int = 0
    ) -> list[TopicModel]:
        work = (
            sum(model.k * self._n_tokens[model.category] for model in models)
            / _N_MINI_BATCHES
        )
        n_cores = self._documents.sparkSession.sparkContext.defaultParallelism
        n_tasks = _tasks_per_step(work, n_cores)
        mini_batches = _store_mini_batches(self._documents, models, n_tasks)
        learners = [
            variational.OnlineLearner(
                model.weights, prior, self.n_documents[model.category]
            )
            for model, prior in zip(models, priors)
        ]
        categories = [model.category for model in models]
        steps = _build_schedule(iterations, warm_up)
        n_weights = sum(model.weights.size for model in models)
        if work <= _MOST_WORK_ON_DRIVER and n_weights <= _MOST_WEIGHTS_ON_DRIVER:
            trained = _train_on_driver(learners, categories, mini_batches, steps)
        else:
            n_shards = max(n_tasks, math.ceil(n_weights / _MOST_WEIGHTS_PER_SHARD))
            trained = topic_shards.train(
                learners, categories, mini_batches, steps, n_shards
            )
        return [
            replace(model, weights=weights) for model, weights in zip(models, trained)
        ]


class TopicSearch(TopicCorpus):
    """A corpus for model selection. Fits the same models, but returns only their summaries."""

    def _fitted_groups(self, specs: list[TopicSpec], iterations: int) -> Iterator[list]:
        """Yield each group's summaries as soon as it is trained, in no guaranteed order.

        Training is parallelized across models. If there are fewer models than cores, or a
        mini-batch is too large for one task, it falls back to the regular data-parallel fit.
        """
        candidates = [self._candidate(spec) for spec in specs]
        n_cores = self._documents.sparkSession.sparkContext.defaultParallelism
        n_tokens = sum({c.category: c.n_tokens for c in candidates}.values())
        if len(candidates) < n_cores or not (
            steps_per_job := _steps_per_lane(n_tokens)
        ):
            for models in super()._fitted_groups(specs, iterations):
                yield [model.summary() for model in models]
            return
        steps = _build_schedule(iterations, _WARM_UP_STEPS)
        jobs = [
            steps[i : i + steps_per_job] for i in range(0, iterations, steps_per_job)
        ]
        sizes = [c.k * c.n_terms for c in candidates]
        n_groups = math.ceil(sum(sizes) / (n_cores * _MOST_WEIGHTS_PER_LANE))
        for group in topic_lanes.partition_by_size(candidates, sizes, n_groups):
            yield self._summarise(group, jobs, n_cores)

    def _candidate(self, spec: TopicSpec) -> topic_lanes.Candidate:
        template = self._own_blank_models[spec.category]
        sizes = (
            len(template.vocabulary),
            template.n_documents,
            self._n_tokens[spec.category],
        )
        return topic_lanes.Candidate(spec.category, spec.k, spec.seed, *sizes)

    @scratch_scope()
    def _summarise(
        self, group: list[topic_lanes.Candidate], jobs: list[list], n_lanes: int
    ) -> list[TopicSummary]:
        templates = {c.category: self._own_blank_models[c.category] for c in group}
        n_tokens = sum(self._n_tokens[category] for category in templates)
        n_tasks = _tasks_per_step(n_tokens / _N_MINI_BATCHES, n_lanes)
        mini_batches = _store_mini_batches(
            self._documents, list(templates.values()), n_tasks
        )
        top_terms = topic_lanes.heaviest_terms(
            group, mini_batches, jobs, n_lanes, N_TOP_TERMS
        )
        return [templates[c.category].summary(top_terms[c]) for c in group]


def _steps_per_lane(n_tokens: int) -> int:
    """Return how many mini-batches fit in a task, keeping job boundaries equal across epochs."""
    capacity = min(
        _MOST_TOKENS_PER_LANE * _N_MINI_BATCHES // n_tokens, _MOST_STEPS_PER_LANE
    )
    return max(
        (n for n in range(1, capacity + 1) if _N_MINI_BATCHES % n == 0), default=0
    )


def _build_schedule(iterations: int, warm_up: int) -> list[tuple[int, float, float]]:
    """Return the mini-batch index, focus (warm-up progress) and learning rate for each step."""
    return [
        (
            step % _N_MINI_BATCHES,
            step / warm_up if step < warm_up else 1.0,
            (_LEARNING_OFFSET + step + 1) ** -_LEARNING_DECAY,
        )
        for step in range(iterations)
    ]


def _train_on_driver(
    learners: list[variational.OnlineLearner],
    categories: list[str],
    mini_batches: list[DataFrame],
    steps: list[tuple[int, float, float]],
) -> list[np.ndarray]:
    for batch_id, focus, rate in steps:
        models = [
            (category, learner.weights)
            for category, learner in zip(categories, learners)
        ]
        for learner, stats in zip(
            learners, _sum_statistics(mini_batches[batch_id], models, focus)
        ):
            learner.step(stats, rate)
    return [learner.weights for learner in learners]


def _tasks_per_step(work: float, n_cores: int) -> int:
    """Return a task count that uses the cores where worthwhile, then scales with the workload."""
    min_tasks = min(n_cores, math.ceil(work / _LEAST_WORK_PER_TASK))
    return max(min_tasks, math.ceil(work / _MOST_WORK_PER_TASK))


def _group_models_by_size(models: Iterator[TopicModel]) -> Iterator[list[TopicModel]]:
    group: list[TopicModel] = []
    for model in models:
        if (
            sum(member.weights.size for member in [*group, model])
            > MAX_WEIGHTS_PER_GROUP
            and group
        ):
            yield group
            group = []
        group.append(model)
    if group:
        yield group


def _remap_vocabulary(model: TopicModel, template: TopicModel) -> TopicModel:
    """Remap ``model`` to the vocabulary of ``template``, initializing new terms to the prior."""
    indices = (
        pc.index_in(template.vocabulary, model.vocabulary).fill_null(-1).to_numpy()
    )
    weights = np.where(
        indices >= 0, model.weights.take(indices, axis=1), np.float32(1 / model.k)
    )
    return replace(
        template, weights=weights, n_documents=model.n_documents + template.n_documents
    )


def _store_mini_batches(
    documents: DataFrame, models: list[TopicModel], n_tasks: int
) -> list[DataFrame]:
    """Materialize ``(category, tokens)``, partitioned by mini-batch with one file per task."""
    spark = documents.sparkSession
    by_category = {model.category: model for model in models}
    vocab_bc = spark.sparkContext.broadcast(
        {c: m.term_positions() for c, m in by_category.items()}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for category, vocabulary in vocab_bc.value.items():
                category_batch = batch.filter(pc.equal(batch["category"], category))
                tokens, lengths = variational.encode(
                    category_batch["terms"], vocabulary
                )
                token_lists = pa.ListArray.from_arrays(
                    np.append(0, np.cumsum(lengths)), tokens
                )
                yield category_batch.drop_columns("terms").append_column(
                    "tokens", token_lists
                )

    folder = create_scratch_folder(spark) / "mini_batches"
    step = random_below(_N_MINI_BATCHES, "step", "id").cast("int")
    file_id = (step * n_tasks + random_below(n_tasks, "task", "id")).cast("int")
    (
        documents.filter(F.col("category").isin(*by_category))
        .select(step.alias("step"), file_id.alias("file"), "category", "terms")
        .mapInArrow(encode, "step int, file int, category string, tokens array<int>")
        .repartitionById(_N_MINI_BATCHES * n_tasks, "file")
        .drop("file")
        .write.partitionBy("step")
        .parquet(folder.path)
    )
    vocab_bc.destroy()

    # These files are small but expensive to process. Use a separate session, configured so that
    # Spark does not pack several of them into one partition.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.openCostInBytes", spark.conf.get(_SPLIT_BYTES))
    reader.conf.set(_SPLIT_BYTES, spark.conf.get(_SPLIT_BYTES))
    df = reader.read.schema("category string, tokens array<int>, step int").parquet(
        folder.path
    )
    return [df.filter(F.col("step") == batch_id) for batch_id in range(_N_MINI_BATCHES)]


def _sum_statistics(
    mini_batch: DataFrame, models: list[tuple[str, np.ndarray]], focus: float
) -> list[np.ndarray]:
    """Aggregate the mini-batch's sufficient statistics for each ``(category, weights)`` model.

    Results use the layout of ``variational.accumulate_statistics``. Tasks emit only nonzero
    entries, at most one per unit of work.
    """
    ends = np.cumsum([weights.size + 1 for _, weights in models])
    models_bc = mini_batch.sparkSession.sparkContext.broadcast(models)
    task = _make_statistics_task(models_bc, ends, focus)
    entries = mini_batch.mapInArrow(task, "entry long, amount long")
    collected = entries.toArrow()
    totals = np.zeros(ends[-1], np.int64)
    models_bc.destroy()
    np.add.at(totals, collected["entry"].to_numpy(), collected["amount"].to_numpy())
    return np.split(totals, ends[:-1])


def _make_statistics_task(
    models: Broadcast, ends: np.ndarray, focus: float
) -> Callable:
    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ends[-1], np.int64)
        for batch in batches:
            for (category, weights), model_stats in zip(
                models.value, np.split(totals, ends[:-1])
            ):
                docs = batch["tokens"].filter(pc.equal(batch["category"], category))
                tokens = docs.flatten().to_numpy()
                lengths = docs.value_lengths().to_numpy()
                variational.accumulate_statistics(
                    weights, tokens, lengths, focus, model_stats
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"entry": nonzero_indices, "amount": totals[nonzero_indices]}
        )

    return compute_statistics
