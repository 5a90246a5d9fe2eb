import base64
import random
import re
from collections import Counter
from unittest import mock

import pandas as pd
import pyarrow as pa
import zstandard

from corpus_pipeline import filter_by_quality
from postloom.llm.quality import (
    QualityRules,
    _count_words,
    assess_quality,
    fit_rules,
    keep_good_documents,
)
from postloom.llm.queries import quality_verdicts
from tests.llm.support import (
    make_documents,
    collect_sorted,
    make_overlapping_texts,
    make_text,
    make_words,
)
from tests.support import apply, executed_plan, make_df, collect_tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    def tokenize(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = tokenize(text or "")
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def make_gibberish(n_words: int) -> str:
    rng = random.Random(1)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def table(n_rows: int) -> str:
    """Return tabular text in which every third word is unique, so no trigram repeats."""
    return "\n".join(
        f"measurement_number {row} within_the_expected_range" for row in range(n_rows)
    )


def test_counts_match_reference_on_edge_cases():
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a a a a",
        "é😀 <b> &\u00a0$\x0bx\n\n\n \n \nx\nx\nx\r",
    ]
    texts += make_overlapping_texts(
        40, ["a", "b", "ü#", "\n", "c\n", "d", "e"], seed=1, joiner=" "
    )
    rows = collect_sorted(assess_quality(make_documents(texts)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert (rows[0]["ratio"], rows[0]["reason"], rows[0]["kept"]) == (
        None,
        "too_short",
        False,
    )


def test_ngram_keys_are_factorized_only_to_avoid_overflow():
    def count_repeats_and_factorize_calls(texts: list[str]) -> tuple[list[int], int]:
        with mock.patch.object(pd, "factorize", wraps=pd.factorize) as factorize_spy:
            counts = _count_words(pa.array(texts))
        return counts.field("n_repeat_words").to_pylist(), factorize_spy.call_count

    assert count_repeats_and_factorize_calls(["a b c d a b c", "", "a b c"]) == (
        [6, 0, 0],
        0,
    )
    assert count_repeats_and_factorize_calls(["", " "]) == ([0, 0], 0)
    # With 2^17 distinct words, keys of equal trigrams 2^13 texts apart collide in the low 64 bits.
    texts = [" ".join(map(str, range(2**17))), *[""] * (2**13 - 1), "0 1 2 7 8 9 7 8 9"]
    assert count_repeats_and_factorize_calls(texts) == ([0] * 2**13 + [6], 1)


def test_reports_rejection_reason_for_each_rule():
    # The texts are deliberately degenerate.
    texts = {
        "too_short": make_text(49, seed=1),
        "repeated_words": " ".join(make_words(30, seed=2) * 2),
        "repetitive": table(100),
        "incompressible": make_gibberish(100),
        "repetitive_chunks": table(110) + " " + make_gibberish(150),
        "incompressible_chunks": table(70)
        + " "
        + make_text(250, seed=3)
        + " "
        + make_gibberish(190),
        None: make_text(50, seed=4),
    }
    rows = collect_sorted(assess_quality(make_documents(texts.values())))
    assert [row["reason"] for row in rows] == list(texts)
    assert [row["kept"] for row in rows] == [False] * 6 + [True]
    assert [row["base_failed"] for row in rows] == [True] * 2 + [False] * 5
    assert collect_tuples(keep_good_documents(make_documents(texts.values()))) == [
        (6, texts[None])
    ]


def test_compression_ratios_cover_entire_text():
    text = make_text(600, seed=5).encode()
    compress = zstandard.ZstdCompressor(level=3).compress
    (row,) = collect_sorted(assess_quality(make_documents([text.decode()])))
    chunks = text[:1024], text[1024:2048], text[2048:3072], text[-1024:]
    assert row["ratio"] == len(compress(text)) / len(text)
    assert row["chunk_ratios"] == [len(compress(chunk)) / 1024 for chunk in chunks]


def test_thresholds_are_interpolated_by_text_length():
    rules = QualityRules(bands=((100, 0.5, 1.0), (400, 0.25, 0.5)))
    lengths = [0, 100, 200, 400, 10**9]
    assert apply(lambda n: rules.band(n)[0], lengths, "long") == [
        0.5,
        0.5,
        0.375,
        0.25,
        0.25,
    ]
    assert apply(lambda n: rules.band(n)[1], lengths, "long") == [
        1.0,
        1.0,
        0.75,
        0.5,
        0.5,
    ]


def test_accepts_exactly_half_repeated_words_and_multibyte_text():
    half_repeated = " ".join(
        make_words(20, seed=6) + make_words(40, seed=7) + make_words(20, seed=6)
    )
    cyrillic = make_text(2000, seed=8).translate(
        {code: code + 975 for code in range(97, 123)}
    )
    rows = collect_sorted(assess_quality(make_documents([half_repeated, cyrillic])))
    assert (rows[0]["n_repeat_words"], rows[0]["base_failed"], rows[1]["kept"]) == (
        40,
        False,
        True,
    )


def test_accepts_cjk_prose_and_rejects_cjk_noise():
    # Both texts are synthetic: Zipf-distributed words of Han characters, and random characters.
    rng = random.Random(1)
    characters = [chr(code) for code in range(0x4E00, 0xA000)]

    def sample_zipf(items: list[str], n: int) -> list[str]:
        return rng.choices(items, [1 / (rank + 50) for rank in range(len(items))], k=n)

    char_iter = iter(sample_zipf(rng.sample(characters, 2500), 10_000))
    prose = " ".join(sample_zipf([first + next(char_iter) for first in char_iter], 600))
    noise = " ".join("".join(rng.choices(characters, k=6)) for _ in range(400))
    rows = collect_sorted(assess_quality(make_documents([prose, noise])))
    assert (
        rows[0]["ratio"] > apply(lambda n: QualityRules().band(n)[1], [4200], "long")[0]
    )
    assert [row["reason"] for row in rows] == [None, "incompressible"]


def test_filtering_uses_single_udf_pass_without_shuffle():
    plan = executed_plan(keep_good_documents(make_documents([make_text(60, seed=9)])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_text_is_scanned_only_in_udf_pass():
    plan = executed_plan(assess_quality(make_documents([make_text(60, seed=9)])))
    downstream_plan, _ = plan.split("ArrowEvalPython")
    assert (
        "makeValid" in plan
        and "makeValid" not in downstream_plan
        and "regexp" not in plan
    )


def test_handles_invalid_utf8_null_ids_and_duplicate_rows():
    # The bytes are deliberately corrupted.
    corrupted = (
        b"a\xff #\x00\n\x1c\n\x1c\n\x0c\n\x0c\na\xfe #\x00\n"
        + "\x85\n\x85\n𠀀中".encode()
    )
    input_df = make_df(
        [(None, corrupted), (1, corrupted), (1, corrupted)], "doc_id long, raw binary"
    )
    result_df = assess_quality(
        input_df.selectExpr("doc_id", "CAST(raw AS string) AS text")
    )
    text = corrupted.decode(errors="replace")
    ratio = len(zstandard.ZstdCompressor(level=3).compress(text.encode())) / len(
        text.encode()
    )
    assert (
        collect_tuples(result_df.select(*COUNT_COLUMNS, "ratio"))
        == [(*plain_counts(text), ratio)] * 3
    )


def test_only_kana_han_and_hangul_raise_upper_threshold():
    cjk = [0x3040, 0x9FFF, 0xAC00, 0xD7A3]
    non_cjk = [0x303F, 0xA000, 0xABFF, 0xD7A4, 0x13040]
    rules = QualityRules(min_words=1, bands=((64, 0.0, 0.0), (128, 0.0, 0.0)))
    rows = collect_sorted(
        assess_quality(make_documents(chr(code) * 200 for code in cjk + non_cjk), rules)
    )
    assert [row["reason"] for row in rows] == [None] * 4 + ["incompressible"] * 5


def test_keeps_high_quality_sample_documents(spark, supplied):
    rows = collect_sorted(quality_verdicts(spark, supplied.folder))
    expected = [
        plain_counts(document["text"]) for document in supplied.table("documents")
    ]
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == expected
    high_quality_rows = [
        rows[label["doc_id"]] for label in supplied.table("labels") if label["quality"]
    ]
    assert all(row["kept"] != row["base_failed"] for row in high_quality_rows)


def test_filter_agrees_with_quality_labels(spark, sample_folders):
    folder = str(sample_folders / "sf0.1")
    corpus_df, labels_df = (
        spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels")
    )
    quality_df = quality_verdicts(spark, folder)
    lengths_df = corpus_df.selectExpr("doc_id", "octet_length(text) AS n_bytes")
    rows = collect_sorted(
        quality_df.where("NOT base_failed")
        .join(labels_df, "doc_id")
        .join(lengths_df, "doc_id")
    )
    long_low_quality_kept = [
        row["kept"] for row in rows if not row["quality"] and row["n_bytes"] >= 2048
    ]
    assert sum(long_low_quality_kept) < 0.05 * len(long_low_quality_kept)
    assert all(row["kept"] for row in rows if row["quality"])
    filtered_df = filter_by_quality(spark, corpus_df, folder).select("doc_id")
    assert collect_sorted(filtered_df) == collect_sorted(
        quality_df.where("kept").select("doc_id")
    )


def test_fitted_thresholds_are_robust_to_duplicates():
    # The low-quality text is synthetic: words with symbols appended.
    low_quality = " ".join(
        word + "#*$%"[n % 4] * 3 for n, word in enumerate(make_words(450, seed=1))
    )
    high_quality = [make_text(500 + 5 * n, seed=n) for n in range(60)]
    corpus_df = make_documents(
        [
            low_quality,
            *high_quality,
            *[f"{make_text(600, seed=2)} {make_gibberish(6)}"] * 300,
        ]
    )
    rows = collect_sorted(assess_quality(corpus_df, fit_rules(corpus_df)))
    assert [row["reason"] for row in rows] == ["repetitive"] + [None] * 360


def test_fit_rules_returns_defaults_with_too_few_texts():
    for texts in ([], [None, "", make_text(500, seed=1)]):
        assert fit_rules(make_documents(texts)) == QualityRules()
