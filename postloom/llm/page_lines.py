"""Strip HTML markup, producing one line per text block and blank lines between containers.

Line-block extraction was designed for hand-written HTML, whose markup leaves empty lines between
page sections. Modern pages are often minified to a single line, so this module rebuilds the lines.
A *container* (the ``box`` field) is an ``article``, or another layout element with several blocks.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LAYOUT_TAGS = {"article", "main", "section", "div", "td", "center", "form", "body"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BLOCK_TAGS = (HEADING_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS).union(
    "p pre blockquote address ul ol li dl dt dd table caption tr th".split(),
    "figure figcaption details summary fieldset hr".split(),
)
CONTROL_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "template",
    "object",
    "video",
    "audio",
    "canvas",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each start tag to the open elements that it closes implicitly.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header
    masthead footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice alert banner popup modal dialog ad ads advert adverts
    advertisement advertising sponsor sponsored promo newsletter subscribe signup login search
    share sharing social byline meta tags comment comments reply replies discussion""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(?P<ends>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NON_ROLE_PATTERN = re.compile(
    r"""\b(?:has|with|no|tag|category)[-_]\S+  # states and subjects
    | (?:article|entry|post|story)[-_]*header
    | \b[a-z]*\d[a-z\d]+  # generated names""",
    re.I | re.X,
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_MAX_LINK_DENSITY = 0.7
_MIN_WRAPPED_LENGTH = 200


class Line(NamedTuple):
    """A text block with its tag, container and length excluding links (0 if it is mostly links).

    A paragraph that is the only block in a ``div`` is tagged ``div``. ``family`` holds the element
    numbers of the container and its parent.
    """

    text: str = ""
    length: int = 0
    tag: str = ""
    box: str | None = None
    family: tuple[int, ...] = ()
    in_main: bool = False


def extract_page_lines(page: str, n_blank: int) -> list[Line]:
    """Return the visible, non-boilerplate blocks, with ``n_blank`` lines between containers."""
    stripper = _MarkupStripper()
    position = 0
    for markup in _MARKUP.finditer(page):
        stripper.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["ends"]:
            stripper.end(markup["tag"].lower())
        elif markup["tag"]:
            stripper.start(markup["tag"].lower(), markup["attributes"])
    stripper.add_text(page[position:])
    lines: list[Line] = []
    for line in stripper.finish():
        lines += [Line()] * (n_blank if lines and lines[-1].box != line.box else 0) + [
            line
        ]
    return lines


@dataclass
class _Element:
    number: int
    tag: str
    block: str
    box: str
    first_line: int
    is_furniture: bool
    is_muted: bool


class _MarkupStripper:
    def __init__(self):
        self._open = [_Element(0, "", "", "", 0, False, False)]
        self._n_open: Counter[str] = Counter({"": 1})
        self._n_started = 0
        self._parent_of_headline = -1
        self._pieces: list[str] = []
        self._n_linked = 0
        self._after_break = False
        self._lines: list[Line] = []
        self._unboxed: list[int] = []
        self._furniture: list[tuple[_Element, int, bool]] = []

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_muted:
            self._pieces.append(text := html.unescape(text))
            self._n_linked += len("".join(text.split())) if self._n_open["a"] else 0
            self._after_break &= text.isspace()

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        if tag in BLOCK_TAGS:
            for implied_tag in ["p", *HEADING_TAGS, *IMPLIED_END_TAGS.get(tag, ())]:
                if self._open[-1].block == implied_tag:
                    self.end(implied_tag)
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and raw_attrs.endswith(('"/', " /"))
        ):
            return
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "a":
            self.end("a")
            if "href" not in attrs:
                return
        parent = self._open[-1]
        is_boilerplate = self._is_furniture(tag, attrs)
        # Siblings with the same class share a container, as do the sections under a headline.
        self._n_started += 1
        class_name = attrs.get("class", "")
        is_headline_section = (
            tag == "section" and parent.number == self._parent_of_headline
        )
        shares_container = is_headline_section or (class_name and tag != "article")
        container_key = (
            f"{tag} {parent.number} {class_name}"
            if shares_container
            else f"{tag} {self._n_started}"
        )
        if tag == "h1":
            self._parent_of_headline = self._open[
                -2 if parent.tag == "header" else -1
            ].number
        self._open.append(
            _Element(
                number=self._n_started,
                tag=tag,
                block=tag if tag in BLOCK_TAGS else parent.block,
                box=container_key,
                first_line=len(self._lines),
                is_furniture=is_boilerplate and tag in BLOCK_TAGS,
                is_muted=parent.is_muted or (is_boilerplate and tag not in BLOCK_TAGS),
            )
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or not tag:
            self._end_line()
        while self._n_open[tag]:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                self._end_line()
            self._open.pop()
            self._n_open[element.tag] -= 1
            self._close(element)
            if element.tag == tag:
                break

    def finish(self) -> list[Line]:
        """Return the non-boilerplate lines. A wrapper of the whole article is never boilerplate."""
        self.end("")
        cum_lengths, cum_headlines, cum_main_lines = (
            [0, *accumulate(values)]
            for values in (
                (line.length for line in self._lines),
                (line.tag == "h1" for line in self._lines),
                (line.in_main for line in self._lines),
            )
        )
        depth_changes = [0] * (len(self._lines) + 1)
        for element, end, is_inside_main in self._furniture:
            start = element.first_line
            contains_main = (
                cum_main_lines[end] > cum_main_lines[start] and not is_inside_main
            )
            contains_most_text = cum_lengths[end] - cum_lengths[start] > max(
                cum_lengths[-1] / 2, _MIN_WRAPPED_LENGTH
            )
            may_wrap_article = (
                cum_headlines[end] > cum_headlines[start] or element.tag == "form"
            )
            if not (contains_main or (contains_most_text and may_wrap_article)):
                depth_changes[start] += 1
                depth_changes[end] -= 1
        return [
            line
            for line, depth in zip(self._lines, accumulate(depth_changes))
            if not depth
        ]

    def _is_furniture(self, tag: str, attrs: dict[str, str]) -> bool:
        if (
            tag in CONTROL_TAGS
            or "hidden" in attrs
            or _INVISIBLE.search(attrs.get("style", ""))
        ):
            return tag not in ("html", "body")
        label_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        labels = set(
            map(str.lower, _NAME_PART.findall(_NON_ROLE_PATTERN.sub("", label_text)))
        )
        if tag in ("html", "body", "main", "a", *HEADING_TAGS) or self._n_open["pre"]:
            labels = set()
        labels = labels & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
        is_in_content = self._n_open["article"] or self._n_open["main"]
        return bool(labels - {"header"} if is_in_content else labels)

    def _end_line(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            is_mostly_links = self._n_linked > _MAX_LINK_DENSITY * (
                len(text) - len(words) + 1
            )
            self._unboxed.append(len(self._lines))
            in_main = self._n_open["main"] > 0
            length = 0 if is_mostly_links else len(text) - self._n_linked
            self._lines.append(
                Line(text, length, self._open[-1].block, "", in_main=in_main)
            )
        self._pieces, self._n_linked, self._after_break = [], 0, False

    def _close(self, element: _Element) -> None:
        if element.is_furniture:
            self._furniture.append(
                (element, len(self._lines), self._n_open["main"] > 0)
            )
        n_lines = len(self._lines) - element.first_line
        if element.tag == "div" and n_lines == 1 and self._lines[-1].tag == "p":
            self._lines[-1] = self._lines[-1]._replace(tag="div")
        is_layout = (
            element.tag in LAYOUT_TAGS and n_lines > 1 and not self._n_open["article"]
        )
        if is_layout or element.tag == "article":
            ancestor_ids = element.number, self._open[-1].number
            while self._unboxed and self._unboxed[-1] >= element.first_line:
                line_index = self._unboxed.pop()
                self._lines[line_index] = self._lines[line_index]._replace(
                    box=element.box, family=ancestor_ids
                )
