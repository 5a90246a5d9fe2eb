"""A small dataset covering the edge cases that each table's schema allows.

All of it is synthetic, including the malformed JSON, CSV and HTML. Each table is skewed so that
one hot key holds about a third of the rows.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from postloom.sources import schemas
from tests.support import START, make_arrow_table, timestamp_at

CATEGORIES = ["Business", "Sci/Tech", "Sports", "World"]
INVALID_CATEGORIES = [
    None,
    "",
    " ",
    "world",
    "World ",
    "Business ",
    "a/b=%20",
    "007",
    "é",
]
THEMES = {
    "Business": ["bank loan rate", "oil barrel cargo", "shop brand sale"],
    "Sci/Tech": ["chip phone screen", "orbit rocket moon", "gene cell virus"],
    "Sports": ["goal keeper derby", "lap tyre rally", "serve racket set"],
    "World": ["vote ballot party", "flood quake storm", "court jury trial"],
}
EDGE_CASE_WORDS = [
    *(
        "The",
        "of",
        "don't",
        "e-mail",
        "Café",
        "İSTANBUL",
        "\N{KELVIN SIGN}elvin",
        "试验",
        "mp3s",
    ),
    *(
        "x²",
        "①",
        "½",
        "Ⅳ",
        "٣",
        "govt",
        "govt.",
        "GOVT",
        "b4",
        "nil",
        "yr",
        "y1r",
        "a_b",
    ),
    *("ran", "lies", "flies", "hoping", "hopes", "was", "axes", "ing", "s", "y", "ies"),
    *(
        ":)",
        ":))",
        "b:)",
        ">:(",
        "ok:D",
        "8)",
        "😀",
        "😀😀",
        "👏🏻",
        "👏",
        "☎",
        "§",
        "'",
        '"',
        "\\",
    ),
]
SPACES = [" "] * 12 + ["  ", "\t", "\n", "\xa0", "\x1c", "\x85", "\N{EM SPACE}", ""]
SECONDS_PER_DAY = 86_400


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, default, *alternatives, share=0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def key(self, prefix: str, n_keys: int) -> str:
        return prefix + str(
            self.sometimes(self.random.randrange(n_keys), 0, share=1 / 3)
        )

    def category(self) -> str | None:
        return self.sometimes(self.random.choice(CATEGORIES), *INVALID_CATEGORIES)

    def text(self, category: str | None) -> str | None:
        theme = self.random.choice(THEMES.get(category, ["misc"])).split()
        words = self.random.choices(theme, k=4) + self.random.choices(
            EDGE_CASE_WORDS, k=3
        )
        words += (
            [f"all{CATEGORIES.index(category) * 'x'}"] if category in CATEGORIES else []
        )
        self.random.shuffle(words)
        text = "".join(word + self.random.choice(SPACES) for word in words)
        return self.sometimes(text, None, "", " \t", "?!", "the of", share=0.08)

    def time(self):
        timestamp = timestamp_at(
            self.random.randrange(-6, 6) * SECONDS_PER_DAY / 2
            + self.random.choice([0, 0.5, 3599, 3600])
        )
        return self.sometimes(
            timestamp,
            timestamp_at(0),
            timestamp_at(-START.timestamp() - 0.25),
            share=0.2,
        )

    def labelled_texts(self):
        for i in range(700):
            category = self.category()
            yield i * 3 - 50, category, self.text(category)

    def posts(self):
        for i in range(600):
            category = self.sometimes(
                self.category(), "__HIVE_DEFAULT_PARTITION__", share=0.01
            )
            yield (
                self.random.choice([-1, 1, 2**40]) * (i + 1),
                self.sometimes(self.key("p", 400), None, "", "P1", share=0.06),
                self.text(category),
                self.sometimes(self.time(), None),
                self.sometimes(self.key("https://news.example/", 60), None, ""),
                self.sometimes(f"https://forum.example/{i}", None, "", " "),
                category,
            )

    def user_posts(self):
        for _ in range(900):
            row = (
                self.sometimes(self.key("user", 40), None, "", "USER1"),
                self.sometimes(self.key("p", 500), None, ""),
                self.text(self.category()),
                self.sometimes(self.time(), None),
                timestamp_at(self.random.randrange(4) * SECONDS_PER_DAY),
            )
            yield from [row] * self.sometimes(1, 2)

    def boards(self):
        for i in range(7):
            yield f"b{i}", CATEGORIES[i % 4], f"https://forum.example/b{i}/"
        yield "b7", "c" * 21, "x"
        yield "b8", "", "y" * 97
        yield "never_pulled", "Local", ""

    def ingest_marks(self):
        for _ in range(25):
            yield self.key("b", 5), self.sometimes(
                timestamp_at(self.random.randrange(-20, 20) / 2), None
            )
        yield from [
            ("b5", None),
            ("B1", timestamp_at(10**6)),
            ("b6", timestamp_at(-400 * SECONDS_PER_DAY)),
        ]

    def child(self, offset_seconds: int):
        created = (
            START.timestamp()
            + offset_seconds
            + self.random.randrange(-12, 3)
            + self.sometimes(0, 0.75)
        )
        post = {
            "id": self.sometimes(
                self.key("p", 900), None, "", "elevenchars", "😀" * 10
            ),
            "title": self.sometimes(
                self.text("World"), "é" * 1000, "e" * 1001, share=0.03
            ),
            "selftext": self.sometimes("", None, " ", "words"),
            "created_utc": self.sometimes(
                created, None, str(created), True, [1], 1e30, -0.5, "NaN"
            ),
            "url": self.sometimes(self.key("https://news.example/", 60), None),
            "score": {"id": "nested", "list": [1, {"data": 2}]},
        }
        post.pop(self.sometimes("none", *post), None)
        return self.sometimes(
            {"data": post}, None, 5, "x", [], {}, {"data": 3}, share=0.02
        )

    def listing_pulls(self):
        for i in range(150):
            n_children = self.sometimes(self.random.randrange(8), 99, 100, 101)
            children = [self.child(i * 3) for _ in range(n_children)]
            body = json.dumps({"data": {"children": children}}, ensure_ascii=i % 2 == 0)
            malformed = [
                None,
                "",
                "null",
                "[]",
                "7",
                body[:-1],
                body + "x",
                body + body,
                body + "}",
            ]
            malformed += [
                f"[{body}]",
                "{'data': {'children': []}}",
                '{"data": 1}',
                '{"data": {}}',
            ]
            malformed += [
                f'{{"data": {{"children": {value}}}}}'
                for value in ("{}", '"[]"', "null")
            ]
            row = (
                i * 9_000 - 200_000,
                self.key("b", 11),
                timestamp_at(i * 3 + 0.5),
                self.sometimes(200, None, 503),
                self.sometimes(
                    self.sometimes(body, f" {body}\n"), *malformed, share=0.25
                ),
            )
            yield from [row] * self.sometimes(1, 2, 3)

    def user_pulls(self):
        yield from self.listing_pulls()
        child_json = json.dumps({"data": {"id": "in a string"}})
        children = [
            child_json,
            {"data": child_json},
            {"data": {"id": "real", "title": "é" * 9000}},
        ]
        yield 10**7, "user0", timestamp_at(0), 200, json.dumps(
            {"data": {"children": children}}
        )

    def corpus_lines(self):
        file_names = [
            "train.csv",
            "Train.csv",
            "a b+c%20.csv",
            "sub/dir=1.csv",
            "_hidden",
            "é:*.csv",
            "",
        ]
        edge_case_lines = [
            *(
                "",
                " \t",
                "\xa0",
                ",",
                "World",
                'World,""',
                '"",x',
                "category,description",
            ),
            *(
                'World,"cut off',
                'World,"cut off\\"',
                'World,a"b',
                'World,"a"b',
                'World, "a"',
            ),
            *(
                'World,"a""b"',
                'World,a,"b',
                "World,a,b,c",
                'World,"a\\\\"',
                'World,"a\\b\\"c"',
            ),
            *(
                "World,a\\\\b",
                " World , a ",
                "#World,a\rb",
                '"World","a,b"',
                "ElevenChars,a",
            ),
            *(
                "World," + "é" * 1000,
                "World," + "e" * 1001,
                'World,"' + '\\"' * 1000 + '"',
            ),
        ]
        for name in file_names:
            lines = ["", "  "][: len(name) % 3] + [
                self.sometimes("category,description", '"cut')
            ]
            for _ in range(150 if name == file_names[0] else 40):
                category = self.random.choice(CATEGORIES)
                text = (self.text(category) or "").replace("\n", " ")
                escaped = text.replace("\\", "\\\\").replace('"', '\\"')
                lines.append(
                    self.sometimes(
                        f'{category},"{escaped}"', *edge_case_lines, share=0.4
                    )
                )
            yield from ((name, i * 2 + 1, line) for i, line in enumerate(lines))
        yield from [
            ("blank.csv", 1, ""),
            ("header_only.csv", 1, "category,description"),
        ]

    def linked_pages(self):
        for i in range(300):
            image_url = f"https://img.example/{i}.png"
            page = (
                f"<!-- <img src='http://no.example/a.jpg'> --><p><IMG SRC={image_url} >"
            )
            html = self.sometimes(page, None, "", "text", page[:-1], share=0.4)
            yield 1000 - i, self.key("https://news.example/", 60), self.time(), html


_STATIC_TABLES = {
    "abbreviation_lines": list(
        enumerate(
            [
                "govt\tgovern",
                "govt\t\t\tgovernment, state",
                "b4\tbefore",
                "nil\t",
                "y r\t\t\t\tper year",
            ]
            + [
                "",
                "no tab",
                "\torphan",
                "GOVT\tgovt\tnote",
                "of\t\t\t\t\tlost",
                "x\t,y",
            ]
        )
    ),
    "symbol_names": [
        (1, "emoji", "👏", ":clapping: hands,"),
        (2, "emoticon", ":)", "Happy  face"),
        (3, "emoji", "👏🏻", ":light_clap:"),
        (4, "emoticon", ":))", "Very happy"),
        (5, "emoticon", "b:", "bee"),
        (6, "emoticon", "bH", "§"),
        (7, "emoji", "§", "section 2"),
        (8, "emoji", "😀", ":1st_grin:"),
        (9, "sticker", ">:(", "ignored"),
        (10, "emoticon", "", "ignored"),
        (11, "emoticon", "8)", "cool"),
        (12, "emoji", "☎", ":"),
        (13, "emoticon", "\\", "$1 \\"),
        (14, "emoji", "grin1", "twice"),
    ],
    "verb_forms": [
        *(
            (verb, verb)
            for verb in (
                "run",
                "lie",
                "fly",
                "hop",
                "hope",
                "be",
                "ax",
                "axe",
                "y",
                "e",
            )
        ),
        *[
            ("ran", "run"),
            ("ran", "run"),
            ("was", "be"),
            ("hopes", "wish"),
            ("set", "sit"),
        ],
        *[("set", "sat"), ("set", "seat")],
    ],
    "stop_words": [
        ("the",),
        ("The",),
        ("OF",),
        ("of",),
        ("be",),
        ("don't",),
        (" a",),
        ("",),
    ],
    "embeddings": list(
        enumerate(
            [
                None,
                [],
                [None],
                [float("nan")],
                [0.0, 0.0],
                [-0.0, 0.0],
                [-2.0, -1.0, -1.0],
            ]
            + [
                [None, float("nan"), 1.0, 1.0],
                [1.0, float("inf")],
                [float("nan"), float("-inf")],
            ]
        )
    ),
}
_GENERATED_TABLES = (
    *("labelled_texts", "posts", "user_posts", "boards", "ingest_marks"),
    *("listing_pulls", "corpus_lines", "linked_pages", "user_pulls"),
)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    generator = _DataGenerator(seed)
    tables = _STATIC_TABLES | {
        name: getattr(generator, name)() for name in _GENERATED_TABLES
    }
    for name, generated in tables.items():
        rows = list(generated)
        generator.random.shuffle(rows)
        _write(folder, name, rows)


def write_empty_tables(folder: Path) -> None:
    for name in (*_STATIC_TABLES, *_GENERATED_TABLES):
        _write(folder, name, [])


def _write(folder: Path, name: str, rows: list) -> None:
    pq.write_table(
        make_arrow_table(rows, getattr(schemas, name.upper())),
        folder / f"{name}.parquet",
    )
