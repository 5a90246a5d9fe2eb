import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.functions.arrays import tally
from postloom.functions.constants import build_lookup
from postloom.operators.cleaning import TextCleaner
from postloom.sources import dictionaries
from tests.support import apply, assert_same_rows, executed_plan, make_df


@pytest.fixture(scope="module")
def all_of_unicode() -> list[str]:
    chars = "".join(
        chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF
    )
    return [chars[start : start + 4096] for start in range(0, len(chars), 4096)]


@pytest.mark.skipif(
    not unicodedata.unidata_version.startswith("15."), reason="needs Unicode 15"
)
def test_strip_digits_removes_exactly_unicode_digits(all_of_unicode):
    expected = [
        "".join(char for char in chunk if not char.isdigit())
        for chunk in all_of_unicode
    ]
    assert apply(text.strip_digits, all_of_unicode) == expected


def test_split_words_splits_on_unicode_whitespace(all_of_unicode):
    assert apply(text.split_words, all_of_unicode) == [
        chunk.split() for chunk in all_of_unicode
    ]


def test_tokenize_extracts_ascii_words_after_lowercasing(all_of_unicode):
    expected = [re.findall(r"\w+", chunk.lower(), re.ASCII) for chunk in all_of_unicode]
    assert apply(text.tokenize, all_of_unicode) == expected


@pytest.mark.parametrize("seed", range(12))
def test_replace_in_order_matches_sequential_str_replace(seed):
    rng = random.Random(seed)
    alphabet = "ab:)-^]\\é😀🏻"
    name_alphabet = rng.sample(alphabet, rng.randrange(1, len(alphabet) + 1))

    def make_random_string(chars, min_length, max_length):
        return "".join(rng.choices(chars, k=rng.randint(min_length, max_length)))

    replacements = [
        (make_random_string(alphabet, 1, 3), make_random_string(name_alphabet, 0, 2))
        for _ in range(25)
    ]
    texts = [make_random_string(alphabet + "xy ", 0, 12) for _ in range(400)]
    expected = texts
    for symbol, name in replacements:
        expected = [value.replace(symbol, name) for value in expected]
    assert (
        apply(lambda value: text.replace_in_order(value, replacements), texts)
        == expected
    )


def test_cleaning_steps_apply_in_order(awkward):
    cases = {
        None: (None, [], []),
        " \t": ("", [], []),
        "y1r b4 govt.": (
            "peryear b govt.",
            ["peryear", "b", "govt"],
            ["peryear", "b", "govt"],
        ),
        "GOVT nil The": ("govt  The", ["govt", "the"], ["govt"]),
        "ok😀 8)": ("ok1st_grin )", ["ok1st_grin"], ["ok1st_grin"]),
        "b:)": ("section_2appy_face", ["section_2appy_face"], ["section_2appy_face"]),
        "Was flies set": ("Was flies set", ["be", "fly", "sat"], ["fly", "sat"]),
    }
    cleaned_df = awkward.cleaner().clean(
        make_df([(raw,) for raw in cases], "descriptions string")
    )
    assert_same_rows(cleaned_df, [(raw, *expected) for raw, expected in cases.items()])


def test_long_text_is_cleaned_without_truncation(awkward):
    long_text_df = make_df([("ran :) " * 50_000 + "last",)], "descriptions string")
    assert awkward.cleaner().clean(long_text_df).head().terms == [
        "run",
        "happy_face",
    ] * 50_000 + ["last"]


def test_dictionaries_over_inline_limit_fall_back_to_equivalent_join(awkward):
    joined_df = TextCleaner(awkward, max_inline_entries=2).clean(awkward.posts)
    assert "Join" in executed_plan(joined_df)
    assert_same_rows(joined_df, awkward.cleaner().clean(awkward.posts).toArrow())


def test_cleaning_runs_once_on_pruned_scan_without_shuffle_or_python_udf(awkward):
    cleaned_df = awkward.cleaner().clean(awkward.posts).filter("category = 'World'")
    plan = executed_plan(cleaned_df.select(F.explode("terms")))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(category,World)" in plan
    assert "ReadSchema: struct<descriptions:string,category:string>" in plan
    assert plan.count("regexp_replace(") == 1


def test_lookup_matches_only_exact_keys():
    entries = {f"k{n}é": str(n) for n in range(500)} | {"": "empty", 'a"\\\n': "odd"}
    keys = [*entries, "k1", "K1é", None]
    assert apply(build_lookup(entries), keys) == [entries.get(key) for key in keys]
    assert apply(build_lookup({}), ["a"]) == [None]


def test_tally_counts_array_elements_per_row():
    rng = random.Random(0)
    arrays = [rng.choices("abcd", k=size) for size in range(12)]
    expected = [
        [{"item": k, "n": n} for k, n in sorted(Counter(row).items())] for row in arrays
    ]
    assert apply(tally, [*arrays, None], "array<string>") == [*expected, None]


def test_dictionaries_load_from_text_file_and_mllib(spark, awkward, folder, tmp_path):
    (tmp_path / "acronyms.txt").write_bytes(b"FX\tfix\r\nFX\t\tforeign exchange\r\n")
    source = dictionaries.Dictionaries(
        dictionaries.read_abbreviation_file(folder / "acronyms.txt"),
        awkward.symbol_names,
        awkward.verb_forms,
        dictionaries.load_english_stop_words(spark),
    )
    cleaned_row = (
        TextCleaner(source)
        .clean(make_df([("We'll do FX",)], "descriptions string"))
        .head()
    )
    assert (cleaned_row.clean_text, cleaned_row.terms) == (
        "We'll do foreignexchange",
        ["ll", "foreignexchange"],
    )
