import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postloom.llm.prefix_free import (
    TriggerSelector,
    sort_suffixes,
    compute_suffix_ranks,
)
from postloom.llm.queries import repeated_bytes
from postloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    make_documents,
    collect_sorted,
    make_overlapping_texts,
    make_text,
)
from tests.support import assert_same_rows, make_df

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
small_alphabet_bytes = st.lists(
    st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=120
).map(bytes)


def reference_dedup(
    texts: list[str | None], size: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                removal_mask[i : i + size] = b"x" * size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_reference(texts: list[str | None], size: int, **options) -> None:
    rows = collect_sorted(remove_repeated_bytes(make_documents(texts), size, **options))
    for row, (spans, kept_bytes) in zip(
        rows, reference_dedup(texts, size), strict=True
    ):
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert (row["kept_bytes"], row["n_spans"]) == (kept_bytes, len(spans))
        assert row["n_bytes"] - row["n_removed"] == len(kept_bytes)


@deterministic_settings
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=5))
def test_suffix_ranks_match_lexicographic_order(sequences):
    suffixes = [sequence[i:] for sequence in sequences for i in range(len(sequence))]
    symbols = np.frombuffer(b"".join(sequences), np.uint8)
    lengths = list(map(len, sequences))
    ranks = compute_suffix_ranks(symbols, np.array(lengths))
    assert [suffix for _, suffix in sorted(set(zip(ranks, suffixes)))] == sorted(
        set(suffixes)
    )
    assert len(set(ranks)) == len(set(suffixes))


@deterministic_settings
@given(small_alphabet_bytes, st.integers(4, 30))
def test_prefix_free_parse_recovers_suffix_order(segment, size):
    text = segment + b"a" * size + segment + b"b" + segment
    triggers = TriggerSelector(size)
    _, boundaries = triggers.find(text, np.array([0, len(text)]))
    excerpts = [
        text[prev + 1 : boundary + size]
        for prev, boundary in zip([-1, *boundaries], boundaries)
    ]
    excerpts = [excerpt for excerpt in excerpts if len(excerpt) >= size]

    order = sort_suffixes(pa.array(excerpts), triggers)
    substrings = [
        excerpts[row][i : i + size] for row, i in zip(order.excerpts, order.positions)
    ]
    assert substrings == sorted(text[i : i + size] for i in range(len(text) - size + 1))
    assert order.equals_next.tolist() == [
        a == b for a, b in zip(substrings, [*substrings[1:], None])
    ]


@pytest.mark.parametrize(("size", "max_excerpts"), [(9, 16_384), (24, 16_384), (16, 2)])
def test_dedup_matches_brute_force_reference(size, max_excerpts):
    texts = make_overlapping_texts(
        120, ["a", "b", " ", "é", "è", "😀", "\x00"], seed=size, joiner=""
    )
    assert_matches_reference([None, *texts], size, max_excerpts=max_excerpts)


def test_removes_intra_document_cross_document_and_overlapping_200_byte_duplicates():
    short, long, intra_doc, split_text = (make_text(60, seed) for seed in range(4))
    texts = [
        f"A{short[:199]}B",
        f"C{short[:199]}D",
        f"A{long[:200]}B",
        f"C{long[:200]}D",
    ]
    texts += [
        f"{intra_doc}|{intra_doc}",
        "x" * 200,
        "y" * 201,
        "ab" * 101,
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    assert_matches_reference(texts, 200)


def test_dedup_is_exact_with_skewed_passages():
    texts = [
        f"{make_text(n % 3, n)} the very same passage {make_text(n % 4, -n)}"
        for n in range(2500)
    ]
    assert_matches_reference(texts, 20, max_excerpts=300)


def test_duplicate_row_counts_as_second_occurrence():
    rows = [(1, "abcdefgh"), (1, "abcdefgh"), (None, "ijklmnop"), (None, "ijklmnoq")]
    result_df = remove_repeated_bytes(make_df(rows, "doc_id long, text string"), 8)
    assert_same_rows(
        result_df.select("doc_id", "n_removed"), [(1, 8), (1, 8), (None, 0), (None, 0)]
    )


def test_sample_dedup_matches_brute_force_reference(spark, supplied):
    reference = reference_dedup(
        [document["text"] for document in supplied.table("documents")], 200
    )
    rows = collect_sorted(repeated_bytes(spark, supplied.folder))
    expected = [
        (len(spans), sha256(kept_bytes).hexdigest()) for spans, kept_bytes in reference
    ]
    assert [(row["n_spans"], row["kept_sha256"]) for row in rows] == expected
