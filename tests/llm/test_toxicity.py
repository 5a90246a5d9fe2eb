# The insults and their obfuscated variants in this file are synthetic test data.
import math
import random
import re
import sys
import unicodedata
import zlib
from collections import Counter

import pytest

from postloom.llm.folding import TextNormalizer, _decode_leetspeak
from postloom.llm.queries import toxicity_scores
from postloom.llm.toxicity import (
    Lexicon,
    _count_words_and_stems,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    make_documents,
    collect_sorted,
    make_overlapping_texts,
    make_text,
)
from tests.support import executed_plan, make_df, collect_tuples

LEXICON = Lexicon(
    {"Dolt": 3.0, "rat": 2.0, "get lost": 4.0}, ("lab rat", "rat race"), 0.2
)
LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES_SCHEMA = "text string, toxic boolean"


@pytest.mark.parametrize(
    "disguise",
    [
        "DOLTS",
        "d0l7s",
        "do1t$",
        "dоltѕ",
        "ｄｏｌｔｓ",
        "do\u200blts",
        "dolts!!",
        "dolts$$$",
    ],
)
def test_obfuscated_variants_normalize_to_same_word(disguise):
    assert TextNormalizer().fold(f"«{disguise}»") == TextNormalizer().fold("dolts")


def test_normalization_preserves_numbers_and_accents():
    assert TextNormalizer().fold("Pay $455, 7007!\n  Café") == "pay 455 7007 café"


def test_normalization_matches_per_character_lookup():
    # The texts are deliberately garbled.
    rng = random.Random(1)
    normalizer = TextNormalizer()
    fragments = [
        *"aL17$@!!||  \n\x1c.?éÉİß’оΡｄ中²\u200b\u0301\u2028\ud800",
        "Word",
        "so on",
        " " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts.append(make_text(200, seed=1) + "".join(map(chr, range(0x400, 0x440))))
    for text in texts:
        decoded = re.sub(
            "[0-9@$!|]+", _decode_leetspeak, unicodedata.normalize("NFKC", text)
        )
        assert normalizer.fold(text) == " ".join(decoded.translate(normalizer).split())


def test_character_normalization_is_idempotent():
    normalizer = TextNormalizer()
    normalized = "".join(map(chr, range(sys.maxunicode + 1))).translate(normalizer)
    assert normalized.translate(normalizer) == normalized


def test_only_non_ascii_characters_are_looked_up_in_latin_text():
    normalizer = TextNormalizer()
    assert normalizer.fold("The CAFÉ’s open today") == "the café s open today"
    assert set(map(chr, normalizer)) == {"É", "’"}


def test_terms_match_whole_words_outside_exceptions():
    texts = [
        "you r4t, GET  lost!",
        "lab rat in the rat race",
        "lab rat, you rat",
        "pirate",
        None,
    ]
    rows = collect_sorted(score_toxicity(make_documents(texts), LEXICON))
    assert [row["matches"] for row in rows] == [
        ["rat", "get iost"],
        [],
        ["rat"],
        [],
        [],
    ]
    assert [row["predicted"] for row in rows] == [1, 0, 1, 0, 0]
    assert rows[0]["score"] == pytest.approx(6 / (6 + 0.2 * math.sqrt(4 + 50)))
    assert rows[-1]["score"] == 0.0


def test_density_matches_naive_search():
    texts = make_overlapping_texts(
        100, "rat lab race get lost dolt rats".split(), seed=1, joiner=" "
    )
    for row, text in zip(
        collect_sorted(score_toxicity(make_documents(texts), LEXICON)),
        texts,
        strict=True,
    ):
        padded_words = ["", *text.split(), ""]
        total = sum(
            3 * (word == "dolt")
            + 4 * ((word, next_word) == ("get", "lost"))
            + 2 * (word == "rat" and prev_word != "lab" and next_word != "race")
            for prev_word, word, next_word in zip(
                padded_words, padded_words[1:], padded_words[2:]
            )
        )
        assert row["density"] == pytest.approx(
            total / math.sqrt(max(len(padded_words) - 2, 1) + 50)
        )


def test_long_text_requires_more_matches_regardless_of_position():
    texts = [
        f"{make_text(5000, seed=2)} dolt",
        f"{make_text(5000, seed=2)}{' dolt' * 10}",
    ]
    rows = collect_sorted(score_toxicity(make_documents(texts), LEXICON))
    assert [row["predicted"] for row in rows] == [0, 1]


def test_terms_and_exceptions_are_learned(folder):
    texts = [f"{make_text(20, n)} w0rm {make_text(20, -n)}" for n in range(1, 31)]
    texts += [
        f"{make_text(20, n)} earth worm {make_text(20, -n)}" for n in range(31, 36)
    ]
    texts += [make_text(40, n) for n in range(36, 200)]
    labels = make_df(
        [(n, int(n < 30)) for n in range(len(texts))] + [(None, 1), (50, None)],
        LABELS_SCHEMA,
    )
    lexicon = learn_lexicon(make_documents(texts), labels, known=Lexicon({"Dolt": 9.0}))
    assert (lexicon.terms.keys(), lexicon.exceptions) == (
        {"worm", "doit"},
        ("earth worm",),
    )

    lexicon.save(folder / "lexicon.json")
    rows = collect_sorted(
        score_toxicity(make_documents(texts), Lexicon.load(folder / "lexicon.json"))
    )
    assert [row["predicted"] for row in rows] == [
        int(n < 30) for n in range(len(texts))
    ]


def learned_terms(toxic: list[str], clean: list[str]) -> set[str]:
    texts = [*toxic, *clean, *(make_text(40, n) for n in range(1000, 1300))]
    labels = make_df(
        [(n, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    return set(learn_lexicon(make_documents(texts), labels).terms)


def test_stem_matches_any_suffix_without_double_counting():
    lexicon = Lexicon(
        {"Snark*": 1.0, "snarky": 3.0, "snarks": 1.0, "*": 9.0}, ("snarkhunt*",)
    )
    texts = ["sn4rking snark", "snarky snarks", "unsnark snar", "snarkhunters", ""]
    rows = collect_sorted(score_toxicity(make_documents(texts), lexicon))
    assert [row["matches"] for row in rows] == [
        ["snark*"] * 2,
        ["snarky", "snarks"],
        [],
        [],
        [],
    ]
    assert rows[1]["density"] == pytest.approx(4 / math.sqrt(2 + 50))


def test_stem_is_learned_only_when_more_informative_than_single_word():
    variants = "wormy worms wormed worming wormer wormish wormest wormhead".split()
    toxic = [
        f"{make_text(20, n)} {word}"
        for n, word in enumerate([*variants, *["chump"] * 12])
    ]
    assert learned_terms(toxic, clean=["chummy", "my chum"]) == {"worm*", "chump"}


@pytest.mark.parametrize("min_toxic", [0, 30])
def test_words_and_stems_are_counted_once_per_document(min_toxic):
    vocabulary = "wor worm wormy wormhead wormheads wormheaded work wörm wörms 𐐨𐐩𐐪𐐫 𐐨𐐩𐐪𐐫𐐬 a".split()
    texts = ["", None, *make_overlapping_texts(60, vocabulary, seed=3, joiner=" ")]
    examples = [(text, n % 3 == 0) for n, text in enumerate(texts)] * 2
    doc_freq = Counter()
    for text, toxic in examples:
        words = (text or "").split()
        stems = {
            f"{word[:n]}*" for word in words for n in range(4, 9) if len(word) >= n
        }
        doc_freq.update((entry, toxic) for entry in {*words, *stems})
    expected = {
        (entry, doc_freq[entry, True], doc_freq[entry, False]) for entry, _ in doc_freq
    }
    counts = collect_tuples(
        _count_words_and_stems(make_df(examples, EXAMPLES_SCHEMA), min_toxic)
    )
    assert counts and sorted(counts) == sorted(
        row for row in expected if row[1] >= min_toxic
    )


def test_full_stem_expansion_runs_after_word_aggregation():
    plan = executed_plan(
        _count_words_and_stems(make_df([("wormy worms", True)], EXAMPLES_SCHEMA))
    )
    after_agg, _, before_agg = plan.rpartition("HashAggregate")
    assert (after_agg.count("concat("), before_agg.count("concat(")) == (5, 1)


def test_rare_words_are_filtered_early_but_count_toward_stems():
    counts = _count_words_and_stems(
        make_df([("worms", True), ("wormy", True)], EXAMPLES_SCHEMA), 2
    )
    _, between_shuffles, _ = executed_plan(counts).split("Exchange")
    assert re.search(r"Filter .*n_toxic#\w+ >= 2", between_shuffles)
    assert collect_tuples(counts) == [("worm*", 2, 0)]


def test_null_empty_and_duplicate_rows_do_not_affect_terms():
    rows = [
        (n, f"{make_text(20, n)} chump" if n < 12 else make_text(20, n))
        for n in range(200)
    ]
    labels = [(n, int(n < 12)) for n in range(200)]
    dirty_rows = [(None, "chump"), (200, None), (201, ""), (202, "?!"), *rows[:20]]
    dirty_labels = [(None, 1), (5, None), (200, 1), (201, 1), (202, 0), *labels[10:30]]
    corpus = make_df(rows + dirty_rows, "doc_id long, text string")
    lexicon = learn_lexicon(corpus, make_df(labels + dirty_labels, LABELS_SCHEMA))
    assert lexicon.terms == pytest.approx({"chump": math.log1p(12)})


def test_max_entries_ignores_redundant_entries_and_raises_when_exceeded():
    endings = ["chumpster"] * 30 + ["wormhead"] * 12 + ["my chumpster cap"] * 3
    endings += ["our chumpster"] * 3 + [""] * 300
    corpus = make_documents(
        f"{make_text(20, n)} {ending}" for n, ending in enumerate(endings)
    )
    labels = make_df([(n, int(n < 42)) for n in range(len(endings))], LABELS_SCHEMA)
    lexicon = learn_lexicon(corpus, labels, max_entries=3)
    assert (lexicon.terms.keys(), len(lexicon.exceptions)) == (
        {"chumpster", "wormhead"},
        3,
    )
    for limit, entry_type in [(1, "terms"), (2, "exceptions")]:
        with pytest.raises(ValueError, match=f"more than {limit} {entry_type}"):
            learn_lexicon(corpus, labels, max_entries=limit)


def test_near_duplicate_toxic_texts_do_not_add_spurious_terms():
    near_duplicates = [f"{make_text(400, seed=1)} chump {n}" for n in range(150)]
    distinct_texts = [f"{make_text(20, n)} chump" for n in range(2, 10)]
    assert learned_terms(near_duplicates + distinct_texts, clean=[]) == {"chump"}


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_yield_zero_scores(labels):
    corpus = make_documents(["one", None])
    lexicon = learn_lexicon(corpus, make_df(labels, LABELS_SCHEMA))
    assert [
        row["score"] for row in collect_sorted(score_toxicity(corpus, lexicon))
    ] == [0.0, 0.0]


def test_held_out_sample_meets_recall_and_precision_thresholds(spark, sample_folders):
    data_dir = str(sample_folders / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = collect_sorted(toxicity_scores(spark, data_dir).join(labels, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    outcomes = [(row["toxic"], row["predicted"]) for row in rows if row["held_out"]]
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
