import re
from hashlib import sha256

import pytest

from postloom.llm.queries import repeated_passages
from postloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    make_documents,
    collect_sorted,
    make_overlapping_texts,
    make_text,
)
from tests.support import assert_same_rows, make_df


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_dedup(
    texts: list[str | None], size: int
) -> list[tuple[list[int], list[str]]]:
    """Return the removed word positions and the remaining words for each text."""
    seen, results = set(), []
    for words in map(split, texts):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(size)
        }
        results.append(
            (
                sorted(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
        seen.update(ngrams)
    return results


def assert_matches_reference(texts: list[str | None], size: int, **options) -> None:
    rows = collect_sorted(
        remove_repeated_passages(make_documents(texts), size, **options)
    )
    for row, (removed, kept_words) in zip(
        rows, reference_dedup(texts, size), strict=True
    ):
        assert [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ] == removed
        assert not {span["start"] for span in row["spans"]} & {
            span["end"] for span in row["spans"]
        }
        assert split(row["kept_text"]) == kept_words
        assert (row["n_words"], row["n_removed"]) == (
            len(removed) + len(kept_words),
            len(removed),
        )


@pytest.mark.parametrize("size", [1, 7, 12])
def test_dedup_matches_brute_force_reference(size):
    symbols = ["a", "b", "A", "é\u00a0x", "c\n", "\td"]
    texts = make_overlapping_texts(150, symbols, seed=size, joiner=" ")
    assert_matches_reference([None, " ", *texts], size, bucket_bytes=999)


def test_minimum_duplicate_length_is_50_words_at_any_offset():
    texts = []
    for offset in range(26):
        for length in (49, 50):
            passage = make_text(length, seed=100 * offset + length)
            texts += [f"{'x ' * offset}{passage} x", f"y y y {passage} y"]
    rows = collect_sorted(remove_repeated_passages(make_documents(texts)))
    assert [row["n_removed"] for row in rows] == [0, 0, 0, 50] * 26


def test_dedup_is_exact_with_skewed_passages():
    texts = [
        f"{make_text(n % 3, n)} one two three four five {make_text(n % 2, -n)}"
        for n in range(2500)
    ]
    assert_matches_reference(texts, 4, bucket_bytes=2000)


def test_preserves_whitespace_around_remaining_words():
    texts = ["a b c d", " x\n\ny a b\tc d\n z  z\n"]
    rows = collect_sorted(remove_repeated_passages(make_documents(texts), 4))
    assert [row["kept_text"] for row in rows] == ["a b c d", " x\n\ny z  z\n"]


def test_removes_only_passages_seen_in_a_lower_doc_id():
    rows = [
        (None, "a b c d"),
        (-3, "a b c d"),
        (-3, "a b c d"),
        (7, "a b c d"),
        (7, "a b c d"),
    ]
    rows += [(1, "e f x x"), (1, "y y g h"), (2, "e f g h"), (3, "i j k l i j k l")]
    result_df = remove_repeated_passages(make_df(rows, "doc_id long, text string"), 4)
    removed_counts = [0, 0, 0, 4, 4, 0, 0, 0, 0]
    expected = [(doc_id, n) for (doc_id, _), n in zip(rows, removed_counts)]
    assert_same_rows(result_df.select("doc_id", "n_removed"), expected)


def test_sample_dedup_matches_brute_force_reference(spark, supplied):
    reference = reference_dedup(
        [document["text"] for document in supplied.table("documents")], 50
    )
    rows = collect_sorted(repeated_passages(spark, supplied.folder))
    expected = [
        (len(removed), sha256(" ".join(kept_words).encode()).hexdigest())
        for removed, kept_words in reference
    ]
    assert [(row["n_removed"], row["kept_sha256"]) for row in rows] == expected
