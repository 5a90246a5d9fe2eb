# The pages in this file are synthetic, and some are deliberately malformed.
import html
import re

from postloom.llm.html_extraction import LineBlockConfig, extract_main_text
from postloom.llm.queries import page_texts
from tests.llm.support import collect_sorted, make_text
from tests.support import executed_plan, make_df

BLOCKS = [
    "The headline",
    make_text(60, seed=1),
    "Short.",
    make_text(45, seed=2),
    "The end.",
]
ARTICLE = "\n\n".join(BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(4, n)}</a>' for n in range(5))
    + "</ul>"
)
ASIDE = f"<h3>About us</h3><p>{make_text(25, seed=3)}</p>"
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{make_text(70, n)}</p></div>" for n in range(4, 9)
)


def extract_texts(pages: list[str | None], **options) -> list[str]:
    pages_df = make_df(enumerate(pages), "page_id long, html string")
    rows = collect_sorted(
        extract_main_text(pages_df, LineBlockConfig(**options)), "page_id"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


def test_extracts_article_from_various_layouts():
    first = "".join(PARAGRAPHS[:2])
    second = "".join(PARAGRAPHS[2:])
    pages = {
        "named parts": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>
            {HEADLINE}</header>{first}<div class="ad-slot">{make_text(30, 9)}</div><section>{second}
            </section><form><label>Mail</label></form></article><section id="comments">{COMMENTS}
            </section></main><aside>{ASIDE}</aside><footer>{make_text(30, 10)}</footer>""",
        "no names at all": f"""<div>{make_text(25, 11)}<button>OK</button></div><div>{LINKS}</div><div>
            <div>{HEADLINE}{BODY}</div><div>{ASIDE}{LINKS}</div></div><div>{COMMENTS}</div>
            <div>{make_text(20, 12)}</div>""",
        "a table": f"<table><tr><td>{ASIDE}<td>{HEADLINE}{BODY}<tr><td>{make_text(20, 13)}</table>",
        "flat": f"<p>Welcome</p>{LINKS}{HEADLINE}{BODY}{LINKS}<p>All rights reserved</p>",
        "links inside": f"<div>{HEADLINE}{first}{LINKS}{second}</div><div>{ASIDE}</div>",
        "in two parts": f"""<div><div class="x1">{HEADLINE}{first}</div><div><img src=a></div>
            <div class="x1">{second}</div><div class="x2">{ASIDE}</div></div>""",
        "headline apart": f"<div>{ASIDE}</div><div>{HEADLINE}<div>{BODY}</div></div>",
        "a div per block": f"{LINKS}<div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>Imprint",
        "notices alongside": f"""<div><p>{make_text(25, 14)}</div>{HEADLINE}{first}<p class="x7ad3f">
            {BLOCKS[3]}{PARAGRAPHS[3]}<div><b>Reader</b> {make_text(30, 15)}</div><div>Imprint</div>""",
        "chapters": f"""<main>{HEADLINE}<section>{first}</section><section>{second}</section></main>
            <section>{ASIDE}</section>""",
        "line breaks": f"{LINKS}<div>{'<br> <br/>'.join(BLOCKS)}</div>",
        "in a form": f'<body class="sidebar"><form><nav>{ASIDE}</nav>{HEADLINE}{BODY}</form>',
        "unclosed tags": f"<nav>{LINKS}<main><h1>{'<p><b>'.join(BLOCKS)}",
    }
    assert dict(zip(pages, extract_texts(list(pages.values())))) == dict.fromkeys(
        pages, ARTICLE
    )


def test_extracts_full_article_split_across_divs_with_different_classes():
    layouts = [
        "<main>{intro}{body}</main><div><p>{other}<p>Imprint</div>",
        "<main><div>{intro}</div><div><div>{body}</div></div><div>{comments}</div></main>",
        "<div>{intro}{body}<div>{aside}</div><div><p>{other}<p>Imprint</div></div>",
        '<div>{intro}<div class="promo"><p>{other}<p>Buy</div>{body}</div>',
    ]
    boilerplate = {
        "other": make_text(20, seed=20),
        "aside": ASIDE,
        "comments": COMMENTS,
    }
    cases = {}
    for n_words in (55, 200):
        lead = make_text(32, seed=21)
        first = make_text(n_words, seed=22)
        second = make_text(n_words, seed=23)
        intro = f"<div class=intro>{HEADLINE}<p>{lead}</p></div>"
        body = f"<div class=body><p>{first}</p><p>{second}</p></div>"
        pages = (
            layout.format(intro=intro, body=body, **boilerplate) for layout in layouts
        )
        cases |= dict.fromkeys(pages, "\n\n".join([BLOCKS[0], lead, first, second]))
    assert extract_texts(list(cases)) == list(cases.values())


def test_window_controls_how_many_link_lines_end_the_article():
    page = f"{HEADLINE}{BODY}{LINKS}<p>Imprint</p>"
    assert extract_texts([page], window=5) == [ARTICLE]
    assert extract_texts([page], window=6) == [f"{ARTICLE}\n\nImprint"]


def test_handles_markup_entities_and_whitespace():
    cases = {
        None: "",
        "": "",
        "no tags, 1 < 2": "no tags, 1 < 2",
        "<p> a\n\t b<br>c&nbsp;d <i>e</i>f &lt;p&gt; &#x1F600;&amp;amp;": "a b c d ef <p> 😀&amp;",
        '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z': "z",
        '<p>a <span hidden>b</span><span style="display: none">c</span><a href=x>d</a> e': "a d e",
        '<p class="ad">buy<p>kept<style>p {}': "kept",
        "<p>cut off <a hre": "cut off",
        f"<nav>{ASIDE}</nav>{LINKS}": "",
    }
    assert extract_texts(list(cases)) == list(cases.values())


def test_long_and_deeply_nested_pages_are_not_truncated():
    pages = [
        "<p>a few words</p>" * 20_000,
        "<div><b>" * 20_000 + "deep" + "</i>" * 20_000,
    ]
    expected = ["\n\n".join(["a few words"] * 20_000), "deep", ""]
    assert extract_texts([*pages, '<a x="' * 20_000]) == expected


def test_extraction_uses_single_udf_pass_without_shuffle():
    plan = executed_plan(extract_main_text(make_df([(BODY,)], "html string")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_page_text_matches_article_element(spark, supplied):
    rows = collect_sorted(page_texts(spark, supplied.folder), "page_id")
    for row, page in zip(rows, supplied.table("pages"), strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        assert (row["url"], row["text"]) == (
            page["url"],
            "\n\n".join(filter(None, blocks)),
        )
