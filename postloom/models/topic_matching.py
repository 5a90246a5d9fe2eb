"""Compare two topic models of the same category by the overlap of their topics' top terms."""

import numpy as np

from postloom.models.topics import TopicModel


def match_topics(left: TopicModel, right: TopicModel) -> list[tuple]:
    """Match topics one-to-one to maximize the total number of shared top terms.

    Return one ``(topic, terms, other_topic, other_terms, n_shared)`` tuple per match.
    """
    left_terms, right_terms = (
        [list(terms) for terms in m.top_terms()] for m in (left, right)
    )
    overlap = np.array(
        [[len(set(a) & set(b)) for b in right_terms] for a in left_terms]
    )
    return [
        (
            topic,
            left_terms[topic],
            matched,
            right_terms[matched],
            int(overlap[topic, matched]),
        )
        for topic, matched in enumerate(solve_linear_assignment(overlap))
    ]


def solve_linear_assignment(scores: np.ndarray) -> list[int]:
    """Assign each row of a square matrix a distinct column, maximizing the total score.

    Rows are added one at a time along the highest-scoring augmenting path to an unassigned
    column, which keeps the assignment optimal (successive shortest paths).
    """
    size = len(scores)
    row_by_column: dict[int, int] = {}
    for row in range(size):
        best = scores[row].copy()
        predecessors = np.full(size, -1)
        for _ in range(row):
            for column, assigned_row in row_by_column.items():
                path_scores = (
                    best[column] - scores[assigned_row, column] + scores[assigned_row]
                )
                predecessors[path_scores > best] = column
                best = np.maximum(best, path_scores)
        column = max(
            (c for c in range(size) if c not in row_by_column), key=best.__getitem__
        )
        while (previous := int(predecessors[column])) >= 0:
            row_by_column[column], column = row_by_column[previous], previous
        row_by_column[column] = row
    return sorted(row_by_column, key=row_by_column.__getitem__)
