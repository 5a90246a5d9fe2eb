"""Normalize homoglyphs and leetspeak so that obfuscated words match their plain forms."""

import re
import unicodedata

# Cyrillic, Greek and small-capital homoglyphs for each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьβΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıɪӏʟ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}

# Maps leetspeak digits and symbols to the letters they represent within a word.
LEETSPEAK_TABLE = str.maketrans("01345789@$!|", "oieastbgasii")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(
    r"""
    [0-9@$!|] (?<![0-9@$!|].)  # The first sign of a run. A search skips quickly to a leading set.
    (?! (?<=[!|]) [!|]* \s )   # A run of only "!" and "|" before white space spells nothing.
    [0-9@$!|]*
    """,
    re.VERBOSE,
)
_ASCII = bytes(range(128))

# Above either threshold, a per-character lookup with str.translate is faster.
_MAX_BYTES_PER_CHARACTER = 1.25
_MAX_REPLACEMENTS = 32


class TextNormalizer(dict):
    """Text normalizer that caches the normalized form of each character."""

    def fold(self, text: str) -> str:
        """Normalize text to lowercase words separated by single spaces.

        Homoglyphs and leetspeak are mapped to Latin letters, and invisible characters are removed.
        "l" is mapped to "i" because "1" can represent either. Accents are preserved because they
        distinguish ordinary words.
        """
        decoded = _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, unicodedata.normalize("NFKC", text)
        )
        # Split only on double spaces to avoid allocating a string for every word.
        segments = map(str.strip, self._translate(decoded).split("  "))
        return " ".join(filter(None, segments))

    def _translate(self, text: str) -> str:
        """Compute ``text.translate(self)`` with a fast path for mostly ASCII text.

        A single non-ASCII character makes ``str.translate`` many times slower, so mostly ASCII
        text is translated as UTF-8 bytes and the remaining characters are replaced afterward.
        Replacement order does not matter because character normalization is idempotent.
        """
        encoded = text.encode(errors="replace")
        if len(encoded) > _MAX_BYTES_PER_CHARACTER * len(text):
            return text.translate(self)
        non_ascii_chars = set(encoded.translate(None, delete=_ASCII).decode())
        chars_to_replace = [char for char in non_ascii_chars if self[ord(char)] != char]
        if len(chars_to_replace) > _MAX_REPLACEMENTS:
            return text.translate(self)
        normalized = encoded.translate(_ASCII_NORMALIZATION_TABLE).decode()
        for char in chars_to_replace:
            normalized = normalized.replace(char, self[ord(char)])
        return normalized

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        if char.isalnum():
            lower = char.lower()[0]
            normalized = _HOMOGLYPH_TO_LATIN.get(
                char, _HOMOGLYPH_TO_LATIN.get(lower, lower)
            ).replace("l", "i")
        else:
            normalized = (
                "" if unicodedata.category(char) in ("Cf", "Mn", "Mc", "Me") else " "
            )
        self[code_point] = normalized
        return normalized


_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    _ASCII, _ASCII.decode().translate(TextNormalizer()).encode()
)


def _decode_leetspeak(match: re.Match) -> str:
    """Decode leetspeak symbols adjacent to a letter, excluding punctuation and plain numbers."""
    symbols, text = match[0], match.string
    follows_letter = text[match.start() - 1 : match.start()].isalpha()
    precedes_letter = text[match.end() : match.end() + 1].isalpha()
    if follows_letter and precedes_letter:
        return symbols.translate(LEETSPEAK_TABLE)
    trimmed = symbols.rstrip("!|") if follows_letter else symbols.lstrip("!|")
    is_part_of_word = (follows_letter or precedes_letter) and (
        len(trimmed) < 3 or trimmed.isdigit()
    )
    return trimmed.translate(LEETSPEAK_TABLE) if is_part_of_word else symbols
