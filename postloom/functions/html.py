"""Extract the first image URL from stored HTML, following browser parsing rules.

The patterns use possessive quantifiers, so parsing runs in linear time and long pages cannot
overflow the stack.
"""

from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.functions.constants import build_lookup
from postloom.functions.text import WHITE_SPACE

# Patterns for absolute image URLs, and the attributes that hold token lists rather than URLs.
IMAGE_EXTENSION_PATTERN = r"\.(?:jpg|jpeg|png|gif)"
IMAGE_URL_PATTERN = (
    rf"\Ahttps?://[^{WHITE_SPACE}]+{IMAGE_EXTENSION_PATTERN}(?:\?[^\r\n]*)?\z"
)
MULTI_VALUED_ATTRIBUTES = ("class", "rel")

_SPACE = r"\t\n\f\r "
_TAG_NAME_BOUNDARY = rf"(?=[{_SPACE}/>])"
_TAG_NAME = rf"[a-zA-Z][^{_SPACE}/>]*+"
_ATTRIBUTE_NAME = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"{_ATTRIBUTE_NAME}(?:{_EQUALS}{_VALUE}|(?!{_EQUALS}))"
_REST_OF_TAG = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+>"

# After "<!--" in a script, a nested "<script" consumes the next "</script".
_SCRIPT_START = rf"<(?i:script){_TAG_NAME_BOUNDARY}"
_SCRIPT_END = rf"</(?i:script){_TAG_NAME_BOUNDARY}"
_ESCAPED_SCRIPT_CHAR = rf"(?!-->|{_SCRIPT_END})."
_ESCAPED_SCRIPT = rf"<!(?=--)(?:{_SCRIPT_START}(?:{_ESCAPED_SCRIPT_CHAR})*+(?:{_SCRIPT_END})?+|{_ESCAPED_SCRIPT_CHAR})*+"
_SCRIPT = (
    rf"{_SCRIPT_START}{_REST_OF_TAG}(?:[^<]++|{_ESCAPED_SCRIPT}|(?!{_SCRIPT_END})<)*+"
)
_TEXT_ELEMENT = "|".join(
    rf"<(?i:{name}){_TAG_NAME_BOUNDARY}{_REST_OF_TAG}(?:[^<]++|<(?!/(?i:{name}){_TAG_NAME_BOUNDARY}))*+"
    for name in ("style", "title", "textarea")
)

_TEXT = r"[^<]++|<(?![a-zA-Z/!?])"
_END_TAG = rf"</{_TAG_NAME}{_REST_OF_TAG}"
_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)"
_DECLARATION = r"<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"

# Both patterns are anchored to the end of the previous match, so a truncated tag stops the search.
_NEXT_START_TAG = (
    rf"(?s)\G(?:{_TEXT}|{_END_TAG}|{_COMMENT}|{_DECLARATION})*+"
    rf"({_SCRIPT}|{_TEXT_ELEMENT}|<{_TAG_NAME}{_REST_OF_TAG})"
)
_NEXT_ATTRIBUTE = rf"\G(?:\A<{_TAG_NAME})?+[{_SPACE}/]*+({_ATTRIBUTE})"

_CHAR_REF_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++(?:;|(?!=))|&|[^&]++"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def first_image_link(html: Column) -> Column:
    """Return the first attribute value that is an absolute image URL, or null if there is none.

    URLs in comments, scripts, styles, titles, text areas and plain text are ignored.
    """
    tags = F.regexp_extract_all(html, F.lit(_NEXT_START_TAG), 1)
    return _first_non_null_result(
        tags,
        lambda tag: F.when(
            tag.rlike(f"{IMAGE_EXTENSION_PATTERN}|&"), _extract_image_url(tag)
        ),
    )


def unescape(value: Column) -> Column:
    """Decode an attribute value's named (``&amp;``) and numeric (``&#38;``) character references."""
    lookup_entity = build_lookup({f"&{name}": text for name, text in html5.items()})
    decoded_parts = F.transform(
        F.regexp_extract_all(value, F.lit(_CHAR_REF_OR_TEXT), 0),
        lambda part: F.when(
            part.startswith("&#"), _decode_numeric_char_ref(part)
        ).otherwise(F.coalesce(lookup_entity(part), part)),
    )
    return F.array_join(decoded_parts, "")


def _first_non_null_result(items: Column, func: Callable[[Column], Column]) -> Column:
    """Return the first non-null ``func(item)``, without evaluating ``func`` on later items."""
    null_string = F.lit(None).cast("string")
    return F.aggregate(
        items, null_string, lambda acc, item: F.coalesce(acc, func(item))
    )


def _extract_image_url(tag: Column) -> Column:
    def parse_url(attribute: Column) -> Column:
        value = F.regexp_extract(
            attribute, rf"""(?s)\A{_ATTRIBUTE_NAME}{_EQUALS}(["']?+)(.*)\1\z""", 2
        )
        return let(
            unescape(value), lambda text: F.when(text.rlike(IMAGE_URL_PATTERN), text)
        )

    attributes = F.regexp_extract_all(tag, F.lit(_NEXT_ATTRIBUTE), 1)
    return _first_non_null_result(let(attributes, _get_link_attributes), parse_url)


def _get_link_attributes(attributes: Column) -> Column:
    """Return attributes that can hold a URL, keeping the first of each name as browsers do."""
    attr_names = F.transform(
        attributes, lambda a: F.lower(F.regexp_extract(a, _ATTRIBUTE_NAME, 0))
    )
    return let(
        attr_names,
        lambda names: F.filter(
            attributes,
            lambda _, i: ~names[i].isin(*MULTI_VALUED_ATTRIBUTES)
            & (F.array_position(names, names[i]) == i + 1),
        ),
    )


def _decode_numeric_char_ref(char_ref: Column) -> Column:
    # Browsers interpret code points 128 to 159 as Windows-1252.
    lookup_cp1252 = build_lookup(
        {
            str(n): bytes([n]).decode("cp1252", "ignore") or chr(n)
            for n in range(128, 160)
        }
    )
    decimal = F.regexp_extract(char_ref, r"^&#0*+(\d{1,7});?$", 1)
    hexadecimal = F.regexp_extract(char_ref, r"^&#[xX]0*+(\p{XDigit}{1,6});?$", 1)

    def to_char(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
        decoded = F.coalesce(
            lookup_cp1252(code_point.cast("string")), F.decode(utf32, "UTF-32")
        )
        return F.when(is_valid, decoded).otherwise(_REPLACEMENT_CHARACTER)

    return let(
        F.coalesce(
            decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
        ),
        to_char,
    )
