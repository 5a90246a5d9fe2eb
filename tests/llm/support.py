"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.support import make_df, collect_dicts

_SYLLABLES = [
    onset + vowel for onset in "bdfgklnprstvz" for vowel in ("a", "e", "i", "o", "ou")
]


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(enumerate(texts), "doc_id long, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(collect_dicts(df), key=lambda row: row[key])


def make_words(n: int, seed: int) -> list[str]:
    """Generate random words. Short ones recur, as they do in natural text."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(n)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(make_words(n_words, seed))


def make_overlapping_texts(
    n_texts: int, symbols: list[str], seed: int, joiner: str
) -> list[str]:
    """Generate texts that mix random symbols with spans copied from previously generated text."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(n_texts):
        text: list[str] = []
        for _ in range(rng.randrange(6)):
            source = rng.choice([*texts, text])
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(40)]
            text += rng.choices(symbols, k=rng.randrange(12))
        texts.append(text)
    rng.shuffle(texts)
    return [joiner.join(text) for text in texts]
