# The questions in this file are synthetic test data.
from postloom.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_leaks,
    template,
)
from postloom.llm.queries import benchmark_leaks
from tests.llm.support import make_documents, collect_sorted, make_text
from tests.support import apply, make_df

QUESTION_TEMPLATE = (
    "{a} rides {x} {u} to the market with a basket of plums. On the way back {b} meets {c}, who "
    "has walked {y} {v} along the river. How much further than {d} has {e} come by the evening?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format(
    a="Mira", b="Mira", c="Tom", d="Tom", e="Mira", x=12, y=5, u="km", v="km"
)


def items(*texts: str | None):
    return make_df(enumerate(texts), "item_id long, text string")


def collect_leaks(texts, benchmark, **rules) -> list[list[tuple[int, bool]]]:
    rows = collect_sorted(
        find_leaks(make_documents(texts), benchmark, ContaminationRules(**rules))
    )
    assert all(row["contaminated"] == bool(row["leaks"]) for row in rows)
    return [
        [(leak["item_id"], leak["reparameterised"]) for leak in row["leaks"]]
        for row in rows
    ]


def test_replaces_numbers_names_and_units_with_placeholders():
    (tokens,) = apply(template, ["Then Zoë paid $1,250.50 for TWO kg of rice."])
    assert (
        " ".join(tokens)
        == "then <name> paid <unit> <number> for <number> <unit> of rice"
    )


def test_detects_copies_and_consistent_reparameterisations():
    def make_variant(names: str, **values) -> str:
        defaults = {"x": "7.5", "y": "three", "u": "miles", "v": "miles"}
        return QUESTION_TEMPLATE.format(
            **dict(zip("abcde", names.split(","))), **defaults | values
        )

    cases = {
        f"{make_text(300, seed=1)} {BENCHMARK_QUESTION} {make_text(300, seed=2)}": [
            (0, False)
        ],
        BENCHMARK_QUESTION.upper(): [(0, False)],
        BENCHMARK_QUESTION.title(): [(0, False)],
        BENCHMARK_QUESTION.lower().replace(" ", "\n").replace(".", ""): [(0, False)],
        " ".join(BENCHMARK_QUESTION.split()[10:23]): [(0, False)],
        " ".join(BENCHMARK_QUESTION.split()[10:22]): [],
        make_variant("Olu,Olu,Ines,Ines,Olu"): [(0, True)],
        make_variant("Tom,Tom,Mira,Mira,Tom", x=4, y=4): [(0, True)],
        make_variant("Olu,Olu,Mary Ann,Mary Ann,Olu", x="twenty-five"): [(0, True)],
        make_variant("Olu,Ines,Paul,Ravi,Sven"): [],
        make_variant("Olu,Olu,Olu,Olu,Olu"): [],
        make_variant("Olu,Olu,Ines,Ines,Olu", v="hours"): [],
        make_text(500, seed=3): [],
    }
    assert collect_leaks(cases, items(BENCHMARK_QUESTION)) == list(cases.values())
    clean_texts = [text for text, leaks in cases.items() if not leaks]
    clean_rows = collect_sorted(
        drop_contaminated(make_documents(cases), items(BENCHMARK_QUESTION))
    )
    assert [row["text"] for row in clean_rows] == clean_texts


def test_short_and_mostly_numeric_items():
    series = "2 3 5 7 11 13 17 19 23 29"
    short_question = "Which river flows through Orbeth?"
    benchmark = items(None, "", "too short", series, short_question, short_question)
    texts = [
        f"so {series} ends",
        "1 2 3 4 5 6 7 8 9 10",
        "Which river flows through Velma today?",
    ]
    actual = collect_leaks([*texts, "too short", "", None], benchmark)
    assert actual == [[(3, False)], [], [(4, True)], [], [], []]


def test_detects_reparameterised_questions_with_many_placeholders():
    speed_question = "{} drives {} km in {} hours and {} {} in {} {}. What is his average speed?".format
    price_question = "{} buys {} kg for ${}, {} kg for ${} and {} kg for ${}. How much does he pay?".format
    benchmark = items(
        speed_question("Tom", 120, 2, 90, "km", 3, "hours"),
        price_question("Tom", 3, 5, 2, 4, 6, 9),
    )
    speed_variant = speed_question("Ana", 150, 4, 60, "km", 5, "hours")
    cases = {
        speed_variant: [(0, 1.0)],
        f"{make_text(40, seed=1)} {price_question('Ana', 7, 8, 1, 2, 4, 12)} {make_text(40, seed=2)}": [
            (1, 1.0)
        ],
        speed_variant.removeprefix("Ana drives "): [(0, 16 / 18)],
        speed_variant.removesuffix(" speed?"): [(0, 17 / 18)],
        speed_variant.replace("and", "then"): [(0, 17 / 18)],
        speed_question("Ana", 150, 4, 60, "kg", 5, "dollars"): [],
        f"{make_text(20, seed=3)} in 5 hours. What is his average speed?": [],
    }
    actual = [
        row["leaks"]
        for row in collect_sorted(find_leaks(make_documents(cases), benchmark))
    ]
    assert [
        [(leak["item_id"], leak["coverage"]) for leak in leaks] for leaks in actual
    ] == [*cases.values()]
    assert all(leak["reparameterised"] for leaks in actual for leak in leaks)


def test_partially_matching_number_series_is_not_a_leak():
    series, other_series = (
        " ".join(map(str, [*range(8), *range(n, n + 8)])) for n in (20, 50)
    )
    assert collect_leaks([series, other_series], items(series)) == [[(0, False)], []]


def test_benchmark_split_across_broadcasts_finds_same_leaks():
    questions = [make_text(30, seed) for seed in range(4)]
    texts = [f"{questions[0]} {questions[3]}", questions[2], make_text(30, seed=9)]
    expected = [[(0, False), (3, False)], [(2, False)], []]
    assert collect_leaks(texts, items(*questions), windows_per_broadcast=40) == expected


def test_empty_benchmark_finds_no_leaks():
    assert collect_leaks([BENCHMARK_QUESTION], items()) == [[]]


def test_sample_leaks_match_substring_search(spark, supplied):
    benchmark = supplied.table("benchmark")
    rows = collect_sorted(benchmark_leaks(spark, supplied.folder))
    for row, document in zip(rows, supplied.table("documents"), strict=True):
        text = " ".join(document["text"].split())
        expected_ids = [
            item["item_id"]
            for item in benchmark
            if " ".join(item["text"].split()) in text
        ]
        assert [leak["item_id"] for leak in row["leaks"]] == expected_ids
    assert any(row["contaminated"] for row in rows)
