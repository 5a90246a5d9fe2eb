import random
import re
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash

from postloom.llm.components import connected_components
from postloom.llm.queries import near_copy_groups
from postloom.llm.simhash import (
    SimHashConfig,
    drop_near_copies,
    group_near_copies,
    link_fingerprints,
)
from tests.llm.support import make_documents, collect_sorted, make_text, make_words
from tests.support import assert_same_rows, make_df, collect_tuples


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    votes_by_bit = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * votes.count("1") > len(hashes)] for votes in votes_by_bit),
        2,
    )


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(texts: list[str | None]) -> list[tuple[str, int]]:
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    roots = reference_connected_components(
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return [
        (f"{bits:016x}", roots.get(doc_id, doc_id))
        for doc_id, bits in enumerate(fingerprints)
    ]


def test_groups_match_all_pairs_reference():
    mutated_words = make_words(400, seed=1)
    texts = [None, "", " \n", "A b", "a  B", "É", "é", "a b c d e"]
    for position in range(0, 400, 10):
        mutated_words[position] = "changed"
        texts.append(" ".join(mutated_words))
    rows = collect_sorted(group_near_copies(make_documents(texts)))
    assert [
        (row["fingerprint"], row["component_id"]) for row in rows
    ] == reference_simhash_groups(texts)
    assert [row["component_id"] for row in rows[:7]] == [0, 0, 0, 3, 3, 5, 6]
    assert max(row["n_members"] for row in rows) > 5


def test_sample_groups_match_all_pairs_reference(spark, supplied):
    rows = collect_sorted(near_copy_groups(spark, supplied.folder))
    expected = reference_simhash_groups(
        [document["text"] for document in supplied.table("documents")]
    )
    assert [(row["fingerprint"], row["component_id"]) for row in rows] == expected


@pytest.mark.parametrize("max_bucket", [100, 16_384])
def test_splitting_oversized_buckets_preserves_connectivity(max_bucket):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        for _ in range(700)
    )
    fingerprints = {centre ^ mask for mask in flip_masks} | {
        rng.getrandbits(64) for _ in range(300)
    }
    signed = {bits: bits - (bits >> 63 << 64) for bits in fingerprints}
    similar_pairs = [
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]

    fingerprints_df = make_df(zip(signed.values()), "bits long")
    edges = collect_tuples(
        link_fingerprints(fingerprints_df, SimHashConfig(max_bucket=max_bucket))
    )
    assert reference_connected_components(edges) == reference_connected_components(
        similar_pairs
    )
    assert len(set(edges)) < len(similar_pairs) / 3


def test_connected_components_on_long_path_and_large_star_graphs():
    path = random.Random(3).sample(range(-100, 100), 60)
    edges = [
        *pairwise(path),
        *((5000, leaf) for leaf in range(1000, 3500)),
        (7000, 7000),
    ]
    actual = dict(
        collect_tuples(
            connected_components(make_df(edges + edges[:9], "a long, b long"))
        )
    )
    assert actual == reference_connected_components(edges[:-1])


def test_keeps_one_row_per_near_duplicate_group():
    a, b, c = (make_text(80, seed) for seed in range(3))
    rows = [
        (5, a),
        (2, a.upper()),
        (2, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
    ]
    input_df = make_df(rows, "doc_id long, text string")
    assert_same_rows(drop_near_copies(input_df), [(2, a.upper()), (None, b), (2, c)])
    groups_df = group_near_copies(input_df).select(
        "doc_id", "component_id", "n_members"
    )
    expected = [
        (5, 2, 4),
        (2, 2, 4),
        (2, 2, 4),
        (None, 2, 4),
        *[(None, None, 2)] * 2,
        (2, 2, 1),
    ]
    assert_same_rows(groups_df, expected)
