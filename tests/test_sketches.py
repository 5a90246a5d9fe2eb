"""Test that sketch estimates are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest

from postloom.operators import sketches
from tests.support import group_rows, collect_dicts


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def _count_terms_by_category(data) -> dict[str, Counter]:
    counts_by_category = defaultdict(Counter)
    for post in data.table("posts"):
        if post["category"] is not None:
            counts_by_category[post["category"]].update(
                data.terms()[post["descriptions"]]
            )
    return counts_by_category


def test_vocabulary_sizes(data):
    counts_by_category = _count_terms_by_category(data)
    counts_by_category[None] = sum(counts_by_category.values(), Counter())
    rows = data.query("approx_vocabulary_size")
    assert {row["category"]: (row["n_uses"], row["n_terms"]) for row in rows} == {
        category: (counts.total(), approx_count(len(counts)))
        for category, counts in counts_by_category.items()
    }


def test_frequent_terms(data):
    estimates = group_rows(data.query("approx_frequent_terms"), "category")
    for category, term_counts in _count_terms_by_category(data).items():
        total = term_counts.total()
        reported_terms = {row["term"] for row in estimates[category]}
        assert reported_terms >= {
            term for term, n in term_counts.items() if n >= 0.005 * total
        }
        for row in estimates[category]:
            assert row["n_total"] == total and term_counts[row["term"]] >= 0.004 * total
            assert row["n_uses"] == pytest.approx(
                term_counts[row["term"]], abs=0.001 * total
            )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    term_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    documents_df = spark.range(520_000).selectExpr(
        "'x' AS category", f"array({term_expr}) AS terms"
    )

    (estimate,) = collect_dicts(sketches.estimate_frequent_terms(documents_df))
    assert (estimate["term"], estimate["n_uses"]) == (
        "in",
        pytest.approx(2_600, abs=520),
    )
    for row in collect_dicts(sketches.estimate_vocabulary_sizes(documents_df)):
        assert row["n_terms"] == approx_count(520_000 - 2_600 - 2_000 + 2)


def test_listing_delay_quantiles(data):
    fetched_at = {
        pull["pull_id"]: pull["fetched_at"] for pull in data.table("listing_pulls")
    }
    delays = defaultdict(list)
    links = (row for row in data.sql("mapped_sightings") if row["is_link"])
    for observations in group_rows(links, "post_id").values():
        first = min(observations, key=lambda row: (row["pull_id"], row["position"]))
        delay = fetched_at[first["pull_id"]] - first["created_utc"]
        delays[first["category"]].append(delay // timedelta(seconds=1))

    rows = data.query("approx_listing_delay_quantiles")
    assert {row["category"]: row["n_posts"] for row in rows} == {
        c: len(d) for c, d in delays.items()
    }
    for row in rows:
        sorted_delays = sorted(delays[row["category"]])
        n = row["n_posts"]
        for quantile, value in [
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ]:
            first = bisect_left(sorted_delays, value) + 1
            last = bisect_right(sorted_delays, value)
            assert (
                value in sorted_delays
                and first - n / 200 - 1 <= quantile * n <= last + n / 200 + 1
            )


def test_active_users(data):
    users_by_day = defaultdict(list)
    for post in data.table("user_posts"):
        if post["user_name"] is not None and post["created_utc"] is not None:
            users_by_day[post["created_utc"].astimezone(timezone.utc).date()].append(
                post["user_name"]
            )

    expected = {}
    for day, daily_users in users_by_day.items():
        weekly_users = {
            name
            for offset in range(7)
            for name in users_by_day.get(day - timedelta(offset), [])
        }
        expected[day] = (
            len(daily_users),
            approx_count(len(set(daily_users))),
            approx_count(len(weekly_users)),
        )
    rows = data.query("approx_active_users")
    assert {
        row["day"]: (row["n_rows"], row["day_users"], row["week_users"]) for row in rows
    } == expected
