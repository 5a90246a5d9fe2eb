"""Test that operators that split skewed keys match their naive, single-task equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postloom.models.classifier import class_sizes
from postloom.operators import features, ranking, vocabulary
from postloom.operators.coherence import coherence
from postloom.operators.execution import repartition_small_input
from postloom.operators.joins import join_lookup, forward_asof_join
from postloom.operators.ranking import BlockedOrder, top_per_key_large_n, top_per_key
from postloom.operators.stores import exclude_existing_keys
from postloom.operators.unseen import get_latest_unseen_posts
from postloom.sources import schemas
from postloom.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    timestamp_at,
    executed_plan,
    make_df,
    settings,
)


def plain_key_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    positions = rng.sample(range(-500, 500), 400)
    values = [None, None, *range(60)]
    return make_df(
        [(rng.choice("aaabc"), position, rng.choice(values)) for position in positions],
        "key string, place bigint, value int",
    )


def test_running_min_and_max_match_naive_window(rows):
    order = BlockedOrder(["key"], F.shiftright("place", 4), ["place"])
    actual = order.min_before(
        order.max_before(rows, F.col("value"), "high"), F.col("value"), "low"
    )
    preceding_window = plain_key_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.withColumns(
        {
            "high": F.max("value").over(preceding_window),
            "low": F.min("value").over(preceding_window),
        }
    )
    assert_same_rows(actual, expected.toArrow())


@pytest.fixture(params=["in one task", "in ranges"])
def either_numbering(request, spark, monkeypatch):
    if request.param == "in ranges":
        monkeypatch.setattr(ranking, "_ROWS_FOR_ONE_TASK", 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize("n", [0, 90, 1000])
def test_row_numbers_match_naive_window(rows, n, either_numbering):
    expected = rows.withColumn("n", F.row_number().over(plain_key_window()) - 1).filter(
        F.col("n") < n
    )
    assert_same_rows(
        top_per_key_large_n(rows, ["key"], ["place"], n, "n"), expected.toArrow()
    )


def test_label_index_orders_many_classes_by_frequency_then_name(either_numbering):
    rng = random.Random(0)
    categories = ["".join(rng.choices("aZé\uff21😀", k=3)) for _ in range(500)]
    sizes = Counter(categories)
    ranked = sorted(sizes, key=lambda name: (-sizes[name], name))
    labelled_df = make_df([(name,) for name in [*categories, None]], "category string")
    expected = [(name, sizes[name], float(label)) for label, name in enumerate(ranked)]
    assert_same_rows(features.label_index(labelled_df), expected)
    assert list(class_sizes(labelled_df)) == ranked
    assert_same_rows(features.label_index(labelled_df.filter("category IS NULL")), [])


def test_top_per_key_applies_limit_before_shuffle(rows):
    plan = executed_plan(top_per_key(rows, ["key"], ["place"], 5, "rank"))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_non_broadcast_lookup_join_splits_skewed_partition(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id DIV 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            join_lookup(facts_df, lookup_df, ["key"], "left")
        )
        assert "skew=true" not in executed_plan(facts_df.join(lookup_df, "key", "left"))


def count_shuffled_rows(spark, df) -> int:
    """Execute ``df`` with automatic broadcast joins disabled and count shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_frequent_term_occurrences_are_not_shuffled(spark):
    terms_expr = "array('the', if(id < 150, 'scarce', 'common')) AS terms"
    documents = materialize(
        spark.range(5_000).selectExpr("id", "'x' AS category", terms_expr)
    )

    counts = features.count_terms(documents, "id")
    assert (
        count_shuffled_rows(
            spark, features.apply_term_idf(counts, features.compute_term_idf(documents))
        )
        < 160
    )
    rates = features.compute_unknown_term_rates(
        documents, features.compute_term_doc_freq(documents)
    )
    assert count_shuffled_rows(spark, rates) < 5_000 + 400
    top_terms = make_df(
        [("x", ["the", "common"])], "category string, top_terms array<string>"
    )
    assert count_shuffled_rows(spark, coherence(documents, top_terms)) < 100


def test_small_batch_filters_store_before_shuffle(spark):
    store = spark.range(999).selectExpr("id % 9 AS key")
    batch = make_df([(8,), (9,)], "key bigint")
    new_df = exclude_existing_keys(batch, store, "key", candidates=materialize(batch))
    semi_join_subplan = executed_plan(new_df).split("LeftSemi")[1]
    assert "Exchange" not in semi_join_subplan[: semi_join_subplan.index("Range")]
    assert_same_rows(new_df, [(9,)])


def test_only_small_inputs_are_repartitioned(spark, folder):
    def is_shuffled(n_files: int) -> bool:
        path = (folder / str(n_files)).path
        spark.range(60_000, numPartitions=n_files).selectExpr(
            "md5(string(id))"
        ).write.parquet(path)
        return "Exchange" in executed_plan(
            repartition_small_input(spark.read.parquet(path))
        )

    assert is_shuffled(1) == (spark.sparkContext.defaultParallelism > 1)
    assert not is_shuffled(8)


def test_forward_asof_join_matches_brute_force():
    rng = random.Random(0)

    def sample_key_and_time():
        return rng.choice([*"aaab", None]), rng.choice(
            [None, *(timestamp_at(s * 900) for s in range(-40, 40))]
        )

    left_rows = [sample_key_and_time() for _ in range(200)]
    events = [(*sample_key_and_time(), event_id) for event_id in range(60)]
    expected = [
        (key, time, *min(candidates))
        for key, time in set(left_rows)
        if key
        and time
        and (
            candidates := [(t, n) for k, t, n in events if k == key and t and t >= time]
        )
    ]
    actual = forward_asof_join(
        make_df(left_rows, "key string, time timestamp"),
        make_df(events, "key string, time timestamp, event int"),
    )
    assert_same_rows(actual, expected)


def test_capped_vocabulary_breaks_ties_by_term(either_numbering):
    rng = random.Random(0)
    texts = [
        ["".join(rng.choices("abc", k=4)) for _ in range(size % 5)]
        for size in range(80)
    ]
    documents = make_df(
        [(doc_id, "x", terms) for doc_id, terms in enumerate(texts)],
        "id bigint, category string, terms array<string>",
    )
    term_counts = Counter(term for terms in texts for term in terms)
    top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[:30]
    vocabulary_df = vocabulary.build_vocabulary(documents, max_size=30)
    assert_same_rows(vocabulary_df.select("term_index", "term"), enumerate(top_terms))

    expected = []
    for doc_id, terms in enumerate(texts):
        indices = [index for index, term in enumerate(top_terms) if term in terms]
        expected.append(
            (doc_id, "x", 30, indices, [terms.count(top_terms[i]) for i in indices])
        )
    assert_same_rows(vocabulary.build_count_vectors(documents, vocabulary_df), expected)


def test_finds_unseen_posts_regardless_of_user_submission_count(either_numbering):
    posts = [
        (n, f"p{n}", None, timestamp_at(-n), None, None, "World") for n in range(300)
    ]
    unseen = {"most": [7, 150, 151, 290, 297, 298], "nearly_all": [299], "all": []}
    submitted = [
        (user, f"p{n}", None, None, timestamp_at(0))
        for user in unseen
        for n in range(300)
        if n not in unseen[user]
    ]
    actual = get_latest_unseen_posts(
        make_df(submitted, schemas.USER_POSTS), make_df(posts, schemas.POSTS), 5
    )
    assert_same_rows(
        actual.select("user_name", "slot", "post_id"),
        [
            (user, slot, f"p{n}")
            for user in unseen
            for slot, n in enumerate(unseen[user][:5], start=1)
        ],
    )
