"""A slow, character-by-character HTML scanner used as a reference for the library's regexes."""

import re
from collections.abc import Iterator
from html.entities import html5

_SPACE = "\t\n\f\r "


def first_image_link(html: str | None) -> str | None:
    for attributes in _start_tags((html or "").replace("\r", "\n")):
        for name, raw in attributes.items():
            value = re.sub(
                r"&(#\d+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)",
                _decode_char_reference,
                raw,
            )
            is_image = re.fullmatch(r"https?://\S+\.(jpg|jpeg|png|gif)(\?.*)?", value)
            if is_image and name not in ("class", "rel"):
                return value
    return None


def _decode_char_reference(escape: re.Match) -> str:
    if not escape[1].startswith("#"):
        return html5.get(escape[1], escape[0])
    digits = escape[1].strip("#;").lower()
    return chr(int(digits[1:], 16) if digits.startswith("x") else int(digits))


def _start_tags(html: str) -> Iterator[dict[str, str]]:
    pos = 0
    try:
        while True:
            pos = html.index("<", pos) + 1
            is_end_tag = html[pos] == "/"
            first_char = html[pos + is_end_tag]
            if first_char.isascii() and first_char.isalpha():
                tag_name, pos = _read_until(html, pos + is_end_tag, _SPACE + "/>")
                attributes, pos = _read_attributes(html, pos)
                if not is_end_tag:
                    yield attributes
                    pos = _skip_content(html, pos, tag_name.lower())
            elif html.startswith("!--", pos):
                ends = (html.find("-->", pos + 1), html.find("--!>", pos + 3))
                pos = min(end for end in ends if end >= 0)
            elif html[pos] in "!?/":
                pos = html.index(">", pos)
    except (IndexError, ValueError):
        return


def _read_until(
    html: str, start: int, delimiters: str, at_least: int = 0
) -> tuple[str, int]:
    pos = start + at_least
    while html[pos] not in delimiters:
        pos += 1
    return html[start:pos], pos


def _skip(html: str, pos: int, chars: str) -> int:
    while html[pos] in chars:
        pos += 1
    return pos


def _read_attributes(html: str, pos: int) -> tuple[dict[str, str], int]:
    attributes: dict[str, str] = {}
    while html[pos := _skip(html, pos, _SPACE + "/")] != ">":
        name, pos = _read_until(html, pos, _SPACE + "/>=", at_least=1)
        value = ""
        if html[pos := _skip(html, pos, _SPACE)] == "=":
            pos = _skip(html, pos + 1, _SPACE)
            if html[pos] in "\"'":
                value, pos = _read_until(html, pos + 1, html[pos])
                pos += 1
            else:
                value, pos = _read_until(html, pos, _SPACE + ">")
        attributes.setdefault(name.lower(), value)
    return attributes, pos + 1


def _skip_content(html: str, pos: int, tag_name: str) -> int:
    def is_tag(prefix: str) -> bool:
        end = pos + len(prefix + tag_name)
        return html[pos:end].lower() == prefix + tag_name and html[end] in _SPACE + "/>"

    if tag_name not in ("script", "style", "title", "textarea"):
        return pos
    depth = 0
    while html[pos] != "<" or not is_tag("</") or depth == 2:
        if tag_name == "script" and depth == 0 and html.startswith("<!--", pos):
            depth = 1
        elif html.startswith("-->", pos):
            depth = 0
        elif depth == 1 and is_tag("<"):
            depth = 2
        elif depth == 2 and is_tag("</"):
            depth = 1
        pos += 1
    return pos
