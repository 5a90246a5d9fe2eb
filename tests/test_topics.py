import math
import pickle
from collections import Counter
from datetime import timezone
from functools import partial
from itertools import permutations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array

from postloom.models import topic_fitting, topic_lanes, topic_shards, variational
from postloom.models.topic_fitting import TopicCorpus, TopicSearch, TopicSpec
from postloom.models.topic_matching import solve_linear_assignment
from postloom.models.topics import TopicModel, TopicModels
from postloom.plans import topic_modelling
from postloom.plans.topic_modelling import SERVED_TOPIC_COUNTS, TUNED_TOPIC_COUNTS
from postloom.sources import schemas
from postloom.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, group_rows, collect_dicts, settings
from tests.topic_checks import assert_valid_topic_distribution, term_overlap_ratio

DOCUMENTS_SCHEMA = "id bigint, category string, terms array<string>"


def make_themed_documents(spark, n_documents: int, themes: str = "abc"):
    """Create six-term documents, each drawn from one theme's ten terms (e.g. ``a0`` to ``a9``)."""
    term_expr = f"concat(substr('{themes}', int(id % {len(themes)}) + 1, 1), pmod(hash(id, i), 10))"
    terms_expr = f"transform(sequence(1, 6), i -> {term_expr}) AS terms"
    return materialize(
        spark.range(n_documents).selectExpr("id", "'x' AS category", terms_expr)
    )


def make_unique_term_documents(spark, n_documents: int):
    """Create ten-term documents in which every term is unique across the corpus."""
    terms_expr = (
        "transform(sequence(0, 9), i -> concat('t\u00e9', id * 10 + i)) AS terms"
    )
    return spark.range(n_documents).selectExpr("id", "'x' AS category", terms_expr)


def record_result_sizes(monkeypatch, target_class: type, method_name: str) -> list[int]:
    """Patch a method to append the size in bytes of each result to the returned list."""
    sizes = []
    original = getattr(target_class, method_name)

    def record_size(self):
        result = original(self)
        sizes.append(
            result.nbytes if isinstance(result, pa.Table) else len(pickle.dumps(result))
        )
        return result

    monkeypatch.setattr(target_class, method_name, record_size)
    return sizes


def get_topic_themes(model: TopicModel) -> list[str]:
    return ["".join(sorted({term[0] for term in terms})) for terms in model.top_terms()]


@pytest.fixture(scope="module")
def documents(spark):
    return make_themed_documents(spark, 9_000)


@pytest.fixture(scope="module")
def model(documents) -> TopicModel:
    return TopicCorpus(documents, ["x", "absent"]).fit(
        [TopicSpec("x", 3), TopicSpec("absent", 2)]
    )[-1]


def test_exp_digamma():
    x = np.geomspace(0.02, 1e6, 50)
    digamma = [
        (math.lgamma(v * 1.00001) - math.lgamma(v * 0.99999)) / (v * 0.00002) for v in x
    ]
    assert variational.exp_digamma(x) == pytest.approx(np.exp(digamma), rel=1e-3, abs=0)


def test_fit_recovers_synthetic_themes(model):
    assert sorted(get_topic_themes(model)) == ["a", "b", "c"]
    assert model.weights.sum() == pytest.approx(6 * 9_000, rel=0.01)


def test_fit_is_independent_of_partitioning_and_other_specs(spark, documents, model):
    spark_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(spark, spark_conf):
        corpus = TopicCorpus(materialize(documents.repartition(5)), ["x"])
        other_seed_model, refitted = corpus.fit(
            [TopicSpec("x", 3, seed=9), TopicSpec("x", 3)]
        )
    assert np.array_equal(refitted.weights, model.weights)
    assert not np.array_equal(other_seed_model.weights, model.weights)


def test_fit_is_independent_of_task_count(documents, monkeypatch):
    corpus = TopicCorpus(documents, ["x"])
    original_sum_statistics = topic_fitting._sum_statistics
    fitted, task_counts = [], set()

    def record_task_count(mini_batch, *args):
        task_counts.add(mini_batch.rdd.getNumPartitions())
        return original_sum_statistics(mini_batch, *args)

    monkeypatch.setattr(topic_fitting, "_sum_statistics", record_task_count)
    work_per_step = 3 * 6 * 9_000 / 20
    for n_tasks in (1, 3, 23):
        monkeypatch.setattr(
            topic_fitting, "_MOST_WORK_PER_TASK", math.ceil(work_per_step / n_tasks)
        )
        fitted += corpus.fit([TopicSpec("x", 3)], iterations=6)
    assert task_counts == {1, 3, 23}
    assert all(
        np.array_equal(refitted.weights, fitted[0].weights) for refitted in fitted
    )


@pytest.mark.parametrize("n_shards", [1, 5])
def test_sharded_training_matches_driver_training(
    spark, documents, monkeypatch, n_shards
):
    small_category_df = make_df(
        [(-1, "y", ["p", "q", "p"]), (-2, "y", []), (-3, "y", None)], DOCUMENTS_SCHEMA
    )
    corpus = TopicCorpus(documents.union(small_category_df), ["x", "y"])
    new_corpus = TopicCorpus(make_themed_documents(spark, 2_000, "bd"), ["x"])

    def fit_and_update() -> list[TopicModel]:
        specs = [TopicSpec("x", 3), TopicSpec("y", 2), TopicSpec("x", 9)]
        fitted = corpus.fit(specs, iterations=22)
        return [*fitted, *new_corpus.update(fitted[:1], iterations=3)]

    expected_models = fit_and_update()
    monkeypatch.setattr(topic_fitting, "_MOST_WORK_ON_DRIVER", 0)
    monkeypatch.setattr(topic_fitting, "_tasks_per_step", lambda work, cores: n_shards)
    for actual, expected in zip(fit_and_update(), expected_models, strict=True):
        assert np.array_equal(actual.weights, expected.weights)


def test_large_model_training_does_not_collect_statistics(spark, monkeypatch):
    terms_expr = "transform(sequence(0, 9), i -> concat('t', id * 10 + i)) AS terms"
    corpus = TopicCorpus(
        spark.range(1_500).selectExpr("id", "'x' AS category", terms_expr), ["x"]
    )
    monkeypatch.delattr(topic_fitting, "_sum_statistics")
    (fitted,) = corpus.fit([TopicSpec("x", 20)], iterations=2)
    (updated,) = corpus.update([fitted], iterations=2)
    assert fitted.weights.shape == updated.weights.shape == (20, 15_000)
    learned_fraction = 1 - (1 - 5**-0.51) * (1 - 6**-0.51)
    added_weight = updated.weights.sum() - fitted.weights.sum()
    assert added_weight == pytest.approx(15_000 * learned_fraction, rel=1e-3)


def test_update_collects_weights_without_prior(spark, monkeypatch):
    corpus = TopicCorpus(make_unique_term_documents(spark, 1_500), ["x"])
    fitted = corpus.fit([TopicSpec("x", 20)], iterations=1)
    collected_sizes = record_result_sizes(monkeypatch, RDD, "collect")
    (updated,) = corpus.update(fitted, iterations=2)
    assert sum(collected_sizes) == pytest.approx(updated.weights.nbytes, rel=0.01)


def test_vocabularies_and_saved_models_are_collected_compressed(
    spark, folder, monkeypatch
):
    documents = make_unique_term_documents(spark, 1_500)
    collected_sizes = record_result_sizes(monkeypatch, type(documents), "toArrow")
    (fitted,) = TopicCorpus(documents, ["x"]).fit([TopicSpec("x", 3)], iterations=0)
    assert fitted.vocabulary.to_pylist() == sorted(f"t\u00e9{n}" for n in range(15_000))
    assert 0 < sum(collected_sizes) < fitted.vocabulary.nbytes

    TopicModels(spark, [fitted]).save(folder / "models")
    collected_sizes.clear()
    loaded = TopicModels.load(folder / "models").by_category["x"]
    assert 0 < sum(collected_sizes) < fitted.vocabulary.nbytes + fitted.weights.nbytes
    assert loaded.usage() == fitted.usage() and np.array_equal(
        loaded.weights, fitted.weights
    )


def test_update_without_terms_leaves_model_unchanged(model):
    new_documents_df = make_df([(0, "x", []), (1, "x", None)], DOCUMENTS_SCHEMA)
    assert TopicCorpus(new_documents_df, ["x"]).update([model]) == [model]


def test_fit_in_groups_matches_single_fit(documents, monkeypatch):
    corpus = TopicCorpus(documents, ["x"])
    specs = [TopicSpec("x", 3), TopicSpec("x", 2)]
    expected_models = corpus.fit(specs, iterations=5)
    monkeypatch.setattr(topic_fitting, "MAX_WEIGHTS_PER_GROUP", 100)
    for (actual,), expected in zip(
        corpus.fit_in_groups(specs, iterations=5), expected_models, strict=True
    ):
        assert np.array_equal(actual.weights, expected.weights)


@pytest.mark.parametrize("room", ["ample", "few weights", "few tokens"])
def test_search_summaries_match_direct_fit(spark, documents, monkeypatch, room):
    small_category_df = make_df(
        [(-1, "y", ["p", "q", "p"]), (-2, "y", []), (-3, "y", None)], DOCUMENTS_SCHEMA
    )
    args = documents.union(small_category_df), ["x", "y", "absent"]
    specs = [TopicSpec("x", 3), TopicSpec("x", 9), TopicSpec("absent", 2)]
    specs += [
        TopicSpec("y", 2, seed) for seed in range(spark.sparkContext.defaultParallelism)
    ]
    expected = [
        fitted.summary() for fitted in TopicCorpus(*args).fit(specs, iterations=12)
    ]

    monkeypatch.setattr(topic_lanes, "_JOBS_PER_CHECKPOINT", 2)
    if room == "few tokens":
        monkeypatch.setattr(topic_fitting, "_MOST_TOKENS_PER_LANE", 100)
        monkeypatch.delattr(topic_lanes, "heaviest_terms")
    else:
        monkeypatch.delattr(topic_shards, "train")
        monkeypatch.delattr(topic_fitting, "_sum_statistics")
    if room == "few weights":
        cores = spark.sparkContext.defaultParallelism
        monkeypatch.setattr(topic_fitting, "_MOST_WEIGHTS_PER_LANE", 200 // cores + 4)
    groups = list(TopicSearch(*args).fit_in_groups(specs, iterations=12))
    assert len(groups) == (2 if room == "few weights" else 1)
    assert sorted(sum(groups, []), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("k", [1, 3, 20])
def test_tiled_and_untiled_term_statistics_match(monkeypatch, k):
    rng = np.random.default_rng(k)
    lengths = rng.permutation([*range(35), 129, 130, 300] * 5)
    weights = (1 / k + rng.gamma(0.3, 20, (k, 200))).astype(np.float32)
    totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
    args = (weights, totals, rng.integers(0, 200, lengths.sum()), lengths, 1.0)
    results = []
    for tile_threshold in (0, math.inf):
        monkeypatch.setattr(variational, "_LEAST_TILE_SIZE", tile_threshold + 1)
        results.append(variational.compute_term_statistics(*args))
    assert np.array_equal(*results)


def test_inference_converges_for_every_document():
    rng = np.random.default_rng(0)
    lengths = np.array([*rng.integers(1, 300, 50), 200_000])
    nearly_equal_topics = rng.gamma(100, 0.01, (4, 50)).astype(np.float32)
    affinities = variational._compute_token_affinities(
        nearly_equal_topics, rng.integers(0, 50, lengths.sum())
    )
    mixtures = variational._infer_mixtures(affinities, lengths)

    responsibilities = variational._compute_responsibilities(
        affinities, mixtures, lengths
    )
    next_mixtures = 1 / 4 + np.add.reduceat(
        responsibilities, np.cumsum(lengths) - lengths, axis=1
    )
    assert (
        np.abs(next_mixtures - mixtures).mean(axis=0)
        < np.maximum(1.1e-3, lengths * 2e-6)
    ).all()


def test_inference_matches_mllib_and_fit_is_no_worse(spark, supplied):
    posts_df = topic_modelling.prepare_post_documents(
        supplied.posts, supplied.cleaner(), ["Sci/Tech"]
    )
    train_df, held_out_df = (
        materialize(posts_df.filter(f"id % 5 {op} 0")) for op in ("!=", "=")
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(train_df)
    lda = LDA(k=4, maxIter=100, seed=2, optimizeDocConcentration=False).fit(
        vectorizer.transform(train_df)
    )
    weights = lda.topicsMatrix().toArray().T.astype(np.float32)
    mllib_model = TopicModel(
        "Sci/Tech", pa.array(vectorizer.vocabulary), weights, 0, weights.sum(0)
    )
    (postloom_model,) = TopicCorpus(train_df, ["Sci/Tech"]).fit(
        [TopicSpec("Sci/Tech", 4)]
    )

    inferred_df = lda.transform(
        vectorizer.transform(TopicModels(spark, [mllib_model]).assign(held_out_df))
    )
    distributions = np.array(
        inferred_df.select("weights", vector_to_array("topicDistribution")).collect()
    )
    assert (
        np.quantile(np.abs(distributions[:, 0] - distributions[:, 1]).max(axis=1), 0.9)
        < 0.01
    )

    def log_likelihood(fitted: TopicModel) -> float:
        terms = held_out_df.toArrow()["terms"].combine_chunks()
        tokens, lengths = variational.encode(terms, fitted.term_positions())
        mixtures = np.repeat(
            variational.infer_topic_distributions(fitted.weights, tokens, lengths),
            lengths,
            axis=0,
        )
        topics = fitted.weights / fitted.weights.sum(axis=1, keepdims=True)
        return np.log((mixtures.T * topics[:, tokens]).sum(axis=0)).mean()

    assert log_likelihood(postloom_model) >= log_likelihood(mllib_model)


def test_saved_models_score_rows_independently(spark, model, folder):
    TopicModels(spark, [model]).save(folder / "models")
    loaded = TopicModels.load(folder / "models")
    assert np.array_equal(loaded.by_category["x"].weights, model.weights)

    rows = [
        (0, "x", ["b1", "new", "b1"]),
        (1, "y", ["b1"]),
        (2, "x", ["new"]),
        (3, None, []),
    ]
    rows += [(4, "x", None), (5, "x", ["a1", "c2", "c3"] * 500)]
    scored = collect_dicts(loaded.assign(make_df(rows, DOCUMENTS_SCHEMA).coalesce(1)))
    assert [row["n_known"] for row in scored] == [2, None, 0, None, 0, 1500]
    topic_b, topic_c = (get_topic_themes(model).index(theme) for theme in "bc")
    assert [row["topic"] for row in scored] == [topic_b, None, 0, None, 0, topic_c]
    assert scored[1]["weights"] is None and scored[2]["weights"] == [0, 0, 0]
    assert (
        collect_dicts(loaded.assign(make_df(rows[:1], DOCUMENTS_SCHEMA))) == scored[:1]
    )


def test_update_learns_new_terms_and_preserves_topic_ids(model):
    new_documents_df = make_df(
        [(n, "x", ["b1", "b2", "brand_new"] * 2) for n in range(1_500)],
        DOCUMENTS_SCHEMA,
    )
    (updated,) = TopicCorpus(new_documents_df, ["x"]).update([model])

    assert (
        get_topic_themes(updated) == get_topic_themes(model)
        and updated.n_documents == 10_500
    )
    assert "brand_new" in updated.top_terms()[get_topic_themes(model).index("b")]
    assert updated.weights.sum() - model.weights.sum() == pytest.approx(
        6 * 1_500, rel=0.01
    )


def test_update_evicts_rare_terms_when_vocabulary_is_full(
    spark, awkward, folder, monkeypatch
):
    initial_df = make_df(
        [(n, "x", ["kept"] * 3 + ["fair"] * 2 + ["rare"]) for n in range(20)],
        DOCUMENTS_SCHEMA,
    )
    monkeypatch.setattr(
        topic_modelling, "TopicCorpus", partial(TopicCorpus, max_terms=3)
    )
    models = TopicModels(
        spark, TopicCorpus(initial_df, ["x"], 3).fit([TopicSpec("x", 1)], iterations=20)
    )
    titles = ["fresh fresh"] * 25 + ["stray", "rare"]
    posts = [(n, None, title, None, None, None, "x") for n, title in enumerate(titles)]

    args = make_df(posts, schemas.POSTS), awkward.cleaner(), models, folder / "updated"
    (row,) = collect_dicts(topic_modelling.update_models(*args))
    assert set(row["terms_after"]) == {"kept", "fresh", "fair"}
    assert (row["n_new_terms"], row["n_dropped_terms"], row["n_rejected_terms"]) == (
        1,
        1,
        1,
    )
    assert list(TopicModels.load(folder / "updated").by_category["x"].n_uses) == [
        60,
        50,
        40,
    ]


@pytest.mark.parametrize("size", range(1, 7))
def test_linear_assignment_matches_brute_force(size):
    for gains in np.random.default_rng(size).integers(0, 6, (40, size, size)):
        assignment = solve_linear_assignment(gains)
        max_gain = max(
            gains[range(size), order].sum() for order in permutations(range(size))
        )
        assert (
            sorted(assignment) == list(range(size))
            and gains[range(size), assignment].sum() == max_gain
        )


def _documents_by_category(data) -> dict[str, dict[int, list[str]]]:
    posts = group_rows(data.table("posts"), "category")
    return {
        category: {
            post["id"]: data.terms()[post["descriptions"]] for post in posts[category]
        }
        for category in SERVED_TOPIC_COUNTS
    }


def test_term_overlap_is_higher_within_topics_than_across(data):
    assignments = group_rows(data.query("train_topic_models"), "category")
    assert assignments.keys() == SERVED_TOPIC_COUNTS.keys()
    for category, terms in _documents_by_category(data).items():
        rows = assignments[category]
        assert sorted(row["id"] for row in rows) == sorted(terms)
        for row in rows:
            assert row["n_terms"] == len(terms[row["id"]])
            assert_valid_topic_distribution(
                row, SERVED_TOPIC_COUNTS[category], row["n_terms"]
            )
        assert (
            term_overlap_ratio((row["topic"], terms[row["id"]]) for row in rows) > 1.3
        )


def test_topic_descriptions_list_top_terms_by_weight(data):
    topics = group_rows(data.query("describe_tuned_topics"), "category", "topic")
    assert sorted(topics) == [
        (c, t) for c, k in TUNED_TOPIC_COUNTS.items() for t in range(k)
    ]
    for rows in topics.values():
        weights = [row["weight"] for row in sorted(rows, key=lambda row: row["rank"])]
        assert len({row["term"] for row in rows}) == 10
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    vocabularies = group_rows(data.sql("category_vocabulary"), "category")
    for category, rows in group_rows(
        data.query("describe_tuned_topics"), "category"
    ).items():
        top_terms = {row["term"] for row in rows}
        frequent_terms = {
            row["term"] for row in vocabularies[category] if row["term_index"] < 5
        }
        assert len(top_terms) >= 15 and len(top_terms & frequent_terms) >= 3


def c_v(terms: list[str], texts: list) -> float:
    doc_term_matrix = np.array(
        [[term in text for term in terms] for text in texts], float
    )
    p_term = doc_term_matrix.mean(axis=0)
    p_joint = doc_term_matrix.T @ doc_term_matrix / len(doc_term_matrix) + 1e-12
    npmi = np.log(p_joint / np.outer(p_term, p_term)) / -np.log(p_joint)
    topic_vector = npmi.sum(axis=0)
    return float(
        (
            npmi
            @ topic_vector
            / np.linalg.norm(npmi, axis=1)
            / np.linalg.norm(topic_vector)
        ).mean()
    )


def test_learned_topic_coherence_exceeds_frequent_term_baseline(supplied):
    texts = _documents_by_category(supplied)
    learned_topics = group_rows(supplied.query("learned_topic_coherence"), "category")
    for baseline in supplied.sql("baseline_topic_coherence"):
        rows, category_texts = learned_topics[baseline["category"]], list(
            texts[baseline["category"]].values()
        )
        assert len(rows) == SERVED_TOPIC_COUNTS[baseline["category"]]
        assert all(
            row["c_v"] == pytest.approx(c_v(row["top_terms"], category_texts))
            for row in rows
        )
        assert mean(row["c_v"] for row in rows) > baseline["c_v"]


def test_coherence_curves_match_scores_recomputed_from_top_terms(data):
    curves = group_rows(data.query("tune_topic_counts"), "category")
    for category, terms in _documents_by_category(data).items():
        rows, texts = sorted(curves[category], key=lambda row: row["k"]), list(
            map(set, terms.values())
        )
        assert [len(row["top_terms"]) for row in rows] == list(range(2, 21))
        assert [row for row in rows if row["is_best"]] == [
            max(rows, key=lambda r: r["coherence"])
        ]
        for row in rows:
            assert (
                row["n_docs"] == len(texts)
                and len(set(map(frozenset, row["top_terms"]))) > 1
            )
            assert row["coherence"] == pytest.approx(
                mean(c_v(t, texts) for t in row["top_terms"])
            )


def test_training_fits_single_term_category_and_skips_category_without_terms(
    awkward, folder
):
    texts = [
        ("solo solo", "Business"),
        ("", "Business"),
        (None, "Sports"),
        ("the of", "Sports"),
    ]
    posts = [
        (n, None, text, None, None, None, category)
        for n, (text, category) in enumerate(texts)
    ]
    training = topic_modelling.TopicTraining(
        make_df(posts, schemas.POSTS), awkward.cleaner(), folder
    )

    expected = [("Business", topic, 1, "solo", 1.0) for topic in range(3)]
    assert_same_rows(training.models.top_terms(), expected)
    assert_same_rows(
        training.post_topics.read().select("id", "n_known"), [(0, 2), (1, 0)]
    )


def test_resumed_search_fits_only_missing_models(awkward, folder, monkeypatch):
    fitted_topic_counts = []
    original_fit_in_groups = TopicCorpus.fit_in_groups

    def record_topic_counts(self, specs):
        fitted_topic_counts.extend(spec.k for spec in specs)
        return original_fit_in_groups(self, specs)

    monkeypatch.setattr(TopicCorpus, "fit_in_groups", record_topic_counts)
    for topic_counts in ([2], [2, 3], [2, 3]):
        curve_df = topic_modelling.tune_topic_counts(
            awkward.posts, awkward.cleaner(), folder, ["World"], topic_counts
        )
    assert fitted_topic_counts == [2, 3] and curve_df.count() == 2


def test_topic_matching_across_seeds_maximises_shared_terms(supplied):
    for category, rows in group_rows(
        supplied.query("match_topics_across_fits"), "category"
    ).items():
        assert sorted(row["other_topic"] for row in rows) == list(
            range(SERVED_TOPIC_COUNTS[category])
        )
        overlap_totals = [
            sum(
                len(set(row["terms"]) & set(other["other_terms"]))
                for row, other in zip(rows, permuted_rows)
            )
            for permuted_rows in permutations(rows)
        ]
        assert (
            sum(row["n_shared"] for row in rows)
            == overlap_totals[0]
            == max(overlap_totals)
        )


def test_daily_volume_counts_topic_assignments(data):
    created_at = {post["id"]: post["created_utc"] for post in data.table("posts")}
    daily_assignments = group_rows(
        (
            row | {"day": created_at[row["id"]].astimezone(timezone.utc).date()}
            for row in data.query("train_topic_models")
            if created_at[row["id"]]
        ),
        "category",
        "day",
    )
    expected = [
        (
            category,
            day,
            topic,
            n := sum(row["topic"] == topic for row in rows),
            len(rows),
            n / len(rows),
        )
        for (category, day), rows in daily_assignments.items()
        for topic in range(SERVED_TOPIC_COUNTS[category])
    ]
    assert_same_rows(data.result("daily_topic_volume").drop("topic_words"), expected)


def test_new_posts_are_assigned_topics_using_existing_vocabulary(supplied):
    new_posts = [
        (row["post_id"], row["category"], row["descriptions"])
        for row in supplied.sql("ingest_new_posts")
    ]
    cleaned_df = supplied.cleaner().clean(
        make_df(new_posts, "post_id string, category string, descriptions string")
    )
    terms = {row["post_id"]: row["terms"] for row in collect_dicts(cleaned_df)}
    vocabulary = {
        (row["category"], row["term"]) for row in supplied.sql("category_vocabulary")
    }

    rows = supplied.query("assign_topics_to_new_posts")
    assert sorted(row["post_id"] for row in rows) == sorted(terms)
    for row in rows:
        membership_counts = Counter(
            (row["category"], term) in vocabulary for term in terms[row["post_id"]]
        )
        assert (row["n_known"], row["n_unknown"]) == (
            membership_counts[True],
            membership_counts[False],
        )
        assert_valid_topic_distribution(
            row, SERVED_TOPIC_COUNTS[row["category"]], row["n_known"]
        )
    for category_rows in group_rows(rows, "category").values():
        assert (
            term_overlap_ratio(
                (row["topic"], terms[row["post_id"]]) for row in category_rows
            )
            > 1.1
        )


def test_assign_new_posts_is_idempotent(awkward, folder):
    training = topic_modelling.TopicTraining(
        awkward.posts.filter("id > 0"), awkward.cleaner(), folder, {"World": 2}
    )
    initial_assignments = training.post_topics.read().toArrow()
    added_counts = [
        topic_modelling.assign_new_posts(
            awkward.posts, awkward.cleaner(), training.models, training.post_topics
        ).count()
        for _ in range(2)
    ]
    assert added_counts == [
        awkward.posts.filter("id < 0 AND category = 'World'").count(),
        0,
    ]
    assert_same_rows(training.post_topics.read().filter("id > 0"), initial_assignments)


def test_updated_topics_retain_at_least_five_top_terms(supplied):
    new_post_counts = Counter(
        row["category"] for row in supplied.sql("ingest_new_posts")
    )
    rows = supplied.query("update_topic_models")
    assert Counter(row["category"] for row in rows) == SERVED_TOPIC_COUNTS
    for row in rows:
        assert (
            row["n_new_posts"] == new_post_counts[row["category"]]
            and row["n_new_terms"] > 0
        )
        assert (
            row["n_shared"]
            == len(set(row["terms_before"]) & set(row["terms_after"]))
            >= 5
        )
