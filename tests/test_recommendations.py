from collections import Counter
from operator import itemgetter
from statistics import mean

import pytest
from postloom.plans import recommendation
from postloom.plans.topic_modelling import SERVED_TOPIC_COUNTS
from postloom.queries.recommendations import model_set
from tests.support import assert_same_rows, group_rows, collect_dicts


def get_model_category(category: str) -> str:
    return category if category in SERVED_TOPIC_COUNTS else "World"


def most_frequent(values) -> object:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def get_candidate_pools(data) -> dict[tuple, set[int]]:
    posts_by_topic = group_rows(data.query("train_topic_models"), "category", "topic")
    return {
        topic_key: {row["id"] for row in rows}
        for topic_key, rows in posts_by_topic.items()
    }


def test_profile_counts_topics_only_in_dominant_category(data):
    expected = []
    for user, posts in group_rows(
        data.query("predict_user_post_topics"), "user_name"
    ).items():
        category = most_frequent(post["label_name"] for post in posts)
        topics = [post["topic"] for post in posts if post["label_name"] == category]
        counts = [
            topics.count(topic)
            for topic in range(SERVED_TOPIC_COUNTS[get_model_category(category)])
        ]
        expected.append(
            (user, len(posts), category, len(topics), counts, most_frequent(topics))
        )
    assert_same_rows(data.result("profile_users"), expected)


def test_recommends_five_posts_per_user_from_dominant_topic(data):
    pools = get_candidate_pools(data)
    cards = {card["id"]: card for card in data.query("post_cards")}
    topic_words = {
        (r["category"], r["topic"]): r["topic_words"]
        for r in data.query("daily_topic_volume")
    }
    recommendations_by_user = group_rows(data.query("recommend_for_users"), "user_name")
    for profile in data.query("profile_users"):
        topic_key = get_model_category(profile["category"]), profile["topic"]
        rows = recommendations_by_user.pop(profile["user_name"])
        assert sorted(row["slot"] for row in rows) == [1, 2, 3, 4, 5]
        assert len({row["id"] for row in rows} & pools[topic_key]) == 5
        for row in rows:
            assert (row["category"], row["topic"], row["topic_words"]) == (
                *topic_key,
                topic_words[topic_key],
            )
            assert (
                row["n_posts"] == profile["n_posts"]
                and cards[row["id"]].items() <= row.items()
            )
    assert not recommendations_by_user


def test_audience_and_supply_match_profile_and_post_counts(data):
    audience_sizes = Counter(
        (get_model_category(row["category"]), row["topic"])
        for row in data.query("profile_users")
    )
    category_sizes = Counter(post["category"] for post in data.table("posts"))
    expected = [
        (
            *topic_key,
            len(ids),
            category_sizes[topic_key[0]],
            audience_sizes[topic_key],
            len(ids) >= 5,
        )
        for topic_key, ids in get_candidate_pools(data).items()
    ]
    assert_same_rows(
        data.result("topic_audience_and_supply").drop("topic_words"), expected
    )


def test_streaming_request_uses_only_its_own_posts_across_batches(data):
    scored_df = model_set(data).profiler.score(
        data.user_posts.dropna(subset=["user_name", "post_id"])
    )
    requests = group_rows(collect_dicts(scored_df), "user_name", "fetched_at")
    pools = get_candidate_pools(data)
    responses = data.query("stream_recommendation_requests")
    assert sorted((row["user_name"], row["fetched_at"]) for row in responses) == sorted(
        requests
    )
    for response in responses:
        post_versions = group_rows(
            requests[response["user_name"], response["fetched_at"]], "post_id"
        ).values()
        posts = [
            max(
                versions,
                key=lambda p: (p["descriptions"] is not None, p["descriptions"] or ""),
            )
            for versions in post_versions
        ]
        category = most_frequent(post["label_name"] for post in posts)
        topic = most_frequent(
            post["topic"] for post in posts if post["label_name"] == category
        )
        assert (response["n_posts"], response["category"], response["topic"]) == (
            len(posts),
            category,
            topic,
        )
        pool = pools[get_model_category(category), topic]
        assert (
            len(set(response["ids"]) & pool)
            == len(response["ids"])
            == min(5, len(pool))
        )


def test_single_user_matches_batch_and_missing_model_yields_null(awkward, folder):
    posts_df = awkward.posts.filter("category != 'Sports'")
    models = recommendation.ModelSet(
        awkward.labelled_texts, posts_df, awkward.cleaner(), folder
    )
    batch_result = recommendation.recommend(
        awkward.user_posts, awkward.linked_pages, models
    )
    profiles = group_rows(collect_dicts(batch_result["profiles"]), "category")
    recommendations_by_user = group_rows(
        collect_dicts(batch_result["recommendations"]), "user_name"
    )

    assert profiles["Sports"]
    for profile in profiles["Sports"]:
        assert profile["topic_counts"] is None and profile["topic"] is None
        assert profile["user_name"] not in recommendations_by_user
    user_name = max(recommendations_by_user)
    single_user_result = recommendation.recommend_for_user(
        user_name, awkward.user_posts, awkward.linked_pages, models
    )
    assert_same_rows(
        single_user_result["recommendations"],
        [row.values() for row in recommendations_by_user[user_name]],
    )


def test_profile_category_mostly_matches_dominant_board_category(supplied):
    predicted = {
        row["user_name"]: row["category"] for row in supplied.query("profile_users")
    }
    active_users = [
        row for row in supplied.sql("dominant_category_per_user") if row["n_top"] >= 5
    ]
    assert (
        mean(predicted[row["user_name"]] == row["category"] for row in active_users)
        > 0.65
    )


def test_backtest_holds_out_latest_submission_per_user(data):
    submissions = data.sql("latest_user_posts")
    created_at = {
        (row["user_name"], row["post_id"]): row["created_utc"] for row in submissions
    }
    get_prediction = itemgetter("post_id", "label_name", "topic")
    expected = []
    for user, posts in group_rows(
        data.query("predict_user_post_topics"), "user_name"
    ).items():
        dated_posts = [
            (created_at[user, post["post_id"]], *get_prediction(post)) for post in posts
        ]
        if len(dated_posts := sorted(post for post in dated_posts if post[0])) > 1:
            *history, (_, *held_out) = dated_posts
            category = most_frequent(post[2] for post in history)
            topic = most_frequent(post[3] for post in history if post[2] == category)
            expected.append((user, len(history), category, topic, *held_out))
    most_popular_topic = most_frequent(row[2:4] for row in expected)
    expected_with_hits = [
        (*row, row[5:] == row[2:4], row[5:] == most_popular_topic) for row in expected
    ]
    assert_same_rows(data.result("backtest_recommendations"), expected_with_hits)
