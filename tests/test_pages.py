"""Tests for extracting image links and joining them to posts. The malformed pages are synthetic."""

import random
from collections import defaultdict
from datetime import timedelta, timezone

from postloom.functions.html import first_image_link, unescape
from tests import html_scanner
from tests.support import apply, assert_same_rows

A = "https://img.example/a.jpg"
B = "http://img.example/b.png"


def test_links_are_extracted_only_from_attributes_a_browser_would_parse():
    cases = {
        None: None,
        f"see {A}": None,
        f'<img src="{A}"': None,
        f'<img src="{A}><img src={B}>': None,
        f"<IMG SRC={A} WIDTH=3>": A,
        f"<a title='a > b' href\n=\n'{A}' src='{B}'>": A,
        f'<a class="{A}" REL="{A}" data-x="{B}">': B,
        f'<a src="x" SRC="{A}"><a src="{B}">': B,
        f'<a src=" {A}" x="{A}.html" y="{A.upper()}" z="/a.jpg" w="{A}\n">': None,
        f"<img src={A}/><img src={B} />": B,
        f'</a href="{A}"><?pi x="{A}"><b x="{B}">': B,
        f'<!-- <img src="{A}"> --><!--><img src="{B}">': B,
        f'<!-- <img src="{A}">': None,
        f'<title><img src="{A}"></titles></TITLE ><img src="{B}">': B,
        f'<script src="{A}">x</script>': A,
        f'<script><!--<script></script><img src="{A}">--></script><img src="{B}">': B,
        f'a < b <img src="{A}?w=1&amp;h=2&copy=3">': f"{A}?w=1&h=2&copy=3",
        '<img src="http&colon;&#47;&#x2F;x/&eacute;&#46;gif">': "http://x/é.gif",
    }
    assert dict(zip(cases, apply(first_image_link, cases))) == cases
    assert {page: html_scanner.first_image_link(page) for page in cases} == cases


def test_invalid_numeric_entities_decode_to_replacement_character():
    cases = {
        "&#0;&#xD800;&#x110000;&#99999999999999999999;": "\N{REPLACEMENT CHARACTER}"
        * 4,
        "&#128;&#129;&#x1F600;&#0000000065&#xFEFF;": "€\x81😀A\N{ZERO WIDTH NO-BREAK SPACE}",
        "&#;&#x;&nosuch;&ampx;&amp &amp;amp;": "&#;&#x;&nosuch;&ampx;& &amp;",
    }
    assert apply(unescape, cases) == list(cases.values())


def test_extraction_matches_reference_scanner_on_random_markup():
    rng = random.Random(0)
    fragments = [
        *"<<>>>/=\"'  \n-!?x",
        "<a ",
        "<a ",
        "</a ",
        "<!--",
        "-->",
        "--!>",
        " src=",
        " Class=",
    ]
    fragments += [
        "<script>",
        "</script>",
        "<SCRIPT ",
        "<style>",
        "</style ",
        "<textarea/>",
        "&amp;",
        "&lt",
    ]

    def sample_fragment() -> str:
        link = f"http://x/{rng.randrange(100)}.gif"
        return rng.choice(
            [*fragments, link, f'"{link}"', f" href={link}", f"<b x='{link}'>"]
        )

    pages = [
        "".join(sample_fragment() for _ in range(rng.randrange(30)))
        for _ in range(20_000)
    ]
    expected = [html_scanner.first_image_link(page) for page in pages]
    assert sum(link is not None for link in expected) > 3_000
    assert apply(first_image_link, pages) == expected


def test_very_long_pages_are_fully_parsed():
    fillers = ["<p a=1>", "x < ", "<!--" + "-x" * 9 + "-->", "</p>"]
    pages = [filler * 100_000 + f"<img src={A}>" for filler in fillers]
    pages += [
        f"<script>{'<a' * 300_000}</script><img src={A}>",
        f"<a {'x=1 ' * 20_000} src={A}>",
    ]
    assert apply(first_image_link, pages) == [A] * len(pages)


def test_first_image_link(data):
    expected = [
        (page["fetch_id"], page["url"], html_scanner.first_image_link(page["html"]))
        for page in data.table("linked_pages")
    ]
    assert_same_rows(data.result("first_image_link"), expected)


def _fetches_by_url(data) -> dict[str, list[tuple]]:
    fetches = defaultdict(list)
    for page in data.table("linked_pages"):
        if page["html"] is not None:
            image = html_scanner.first_image_link(page["html"])
            fetches[page["url"]].append((page["fetched_at"], page["fetch_id"], image))
    return fetches


def test_post_card_uses_image_from_latest_successful_fetch(data):
    fetches = _fetches_by_url(data)
    expected = []
    for post in data.table("posts"):
        created_at = post["created_utc"]
        formatted_time = (
            created_at and f"{created_at.astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}"
        )
        image = max(fetches[post["source_url"]], default=[None])[-1]
        expected.append(
            (
                post["id"],
                post["descriptions"],
                formatted_time,
                post["source_url"],
                post["post_url"],
                image,
            )
        )
    assert_same_rows(data.result("post_cards"), expected)


def test_stream_joins_each_post_to_first_fetch_within_one_day(data):
    fetches = _fetches_by_url(data)
    expected = []
    for post in data.table("posts"):
        created_at = post["created_utc"]
        fetches_in_window = [
            fetch
            for fetch in fetches[post["source_url"]]
            if created_at and created_at <= fetch[0] <= created_at + timedelta(days=1)
        ]
        if fetches_in_window:
            fetched_at, fetch_id, image = min(fetches_in_window)
            expected.append((post["id"], fetch_id, fetched_at, image))
    assert_same_rows(data.result("stream_match_pages_to_posts"), expected)
