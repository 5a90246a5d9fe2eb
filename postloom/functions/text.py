"""Text-cleaning expressions that operate on a single string column."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.functions.arrays import let
from postloom.functions.constants import nested_literal, build_lookup

# Unicode White_Space and the separators U+001C to U+001F, for use inside a character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c\x1d\x1e\x1f"

# Characters whose Numeric_Type in Unicode 15 is Decimal or Digit: the decimal digits, three
# scripts unsupported by Java 17, and the superscript, subscript, circled and parenthesized forms.
_DIGITS = (
    r"\p{Nd}"
    r"\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"
    r"\xB2\xB3\xB9\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
    r"\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}\x{24F5}-\x{24FD}\x{24FF}"
    r"\x{2776}-\x{277E}\x{2780}-\x{2788}\x{278A}-\x{2792}"
    r"\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}"
)

# Java checks character class ranges one by one, so a lookahead rejects most ASCII first.
_DIGIT = rf"(?![:-~ ,.])[{_DIGITS}]"
_WORD = rf"[^{WHITE_SPACE}]+"
_NON_ASCII = r"\P{ASCII}"


def strip_digits(text: Column) -> Column:
    """Remove digits in any script, preserving fractions and Roman numerals."""
    return F.regexp_replace(text, _DIGIT, "")


def split_words(text: Column) -> Column:
    """Split text on whitespace into non-empty words. Null input returns null."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~text.rlike(_WORD)


def tokenize(text: Column) -> Column:
    """Lowercase the text and extract runs of ASCII letters, digits and ``_``.

    Null input returns an empty array.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\w+"), 0)


def replace_in_order(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply literal ``(symbol, name)`` replacements sequentially, each to the previous result.

    A single regex is not enough, because one replacement can create a match for a later symbol.
    Candidates are pruned instead: most symbols contain a *marker*, a character that no replacement
    introduces, and can only match if the original text contains that marker.
    """
    if not replacements:
        return text
    replacement_chars = {char for _, name in replacements for char in name}
    indices_by_marker: dict[str, list[int]] = {}
    unmarked: list[int] = []
    for index, (symbol, _) in enumerate(replacements):
        markers = sorted(set(symbol) - replacement_chars)
        if markers:
            least_used_marker = min(
                markers, key=lambda char: len(indices_by_marker.get(char, ()))
            )
            indices_by_marker.setdefault(least_used_marker, []).append(index)
        else:
            unmarked.append(index)

    pairs = nested_literal(replacements, "array<array<string>>")
    marker_pattern = F.lit(_build_char_class(indices_by_marker))

    def replace_all(original: Column) -> Column:
        marked = F.transform(
            F.array_distinct(F.regexp_extract_all(original, marker_pattern, 0)),
            build_lookup(indices_by_marker, "array<int>"),
        )
        indices = F.concat(
            nested_literal(unmarked, "array<int>"), F.flatten(F.array_compact(marked))
        )
        return F.aggregate(
            F.sort_array(indices),
            original,
            lambda acc, i: F.replace(acc, pairs[i][0], pairs[i][1]),
        )

    prefilter_pattern = _build_symbol_pattern(symbol for symbol, _ in replacements)
    return let(
        text, lambda t: F.when(t.rlike(prefilter_pattern), replace_all(t)).otherwise(t)
    )


def _build_char_class(chars: Iterable[str]) -> str:
    return f"[{_NON_ASCII}{_escape(filter(str.isascii, chars))}]"


def _build_symbol_pattern(symbols: Iterable[str]) -> str:
    """Build a regex that matches any of the ASCII symbols or any non-ASCII character.

    A lookahead checks one character class per position before any alternative is tried.
    """
    suffixes_by_char: dict[str, list[str]] = {}
    for symbol in filter(str.isascii, symbols):
        suffixes_by_char.setdefault(symbol[0], []).append(_escape(symbol[1:]))
    branches = [
        f"{_escape(first)}(?:{'|'.join(rest)})"
        for first, rest in suffixes_by_char.items()
    ]
    return f"(?={_build_char_class(suffixes_by_char)})(?:{'|'.join([_NON_ASCII, *branches])})"


def _escape(chars: Iterable[str]) -> str:
    return "".join(f"\\x{ord(char):02x}" for char in chars)
