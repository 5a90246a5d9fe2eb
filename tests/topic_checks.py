"""Shared test helpers for validating topic assignments."""

from collections import Counter
from collections.abc import Iterable
from math import comb

import pytest


def assert_valid_topic_distribution(
    row: dict, n_topics: int, n_known_terms: int
) -> None:
    weights = row["weights"]
    assert len(weights) == n_topics and min(weights) >= 0
    assert sum(weights) == pytest.approx(1 if n_known_terms else 0, abs=1e-5)
    assert row["topic"] == weights.index(max(weights))


def term_overlap_ratio(topics_and_terms: Iterable[tuple[int, list[str]]]) -> float:
    """Return the ratio of mean shared terms in same-topic to cross-topic document pairs."""
    topic_sizes = Counter()
    doc_freq = Counter()
    topic_doc_freq = Counter()
    for topic, terms in topics_and_terms:
        topic_sizes[topic] += 1
        doc_freq.update(set(terms))
        topic_doc_freq.update((topic, term) for term in set(terms))

    def count_pairs(counts: Counter) -> int:
        return sum(comb(n, 2) for n in counts.values())

    same_topic_overlap = count_pairs(topic_doc_freq) / count_pairs(topic_sizes)
    cross_topic_overlap = (count_pairs(doc_freq) - count_pairs(topic_doc_freq)) / (
        comb(topic_sizes.total(), 2) - count_pairs(topic_sizes)
    )
    return same_topic_overlap / cross_topic_overlap
