"""Normalize obfuscated text for word list matching: homoglyphs, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata

# Map Cyrillic, Greek and small-capital homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕЅІЈКМНОРСТУХавсԁеһіјкӏмнорԛѕтԝху"
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχϲ"
    "ᴀʙᴄᴅᴇɢɡʜɪıᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ",
    "ABESIJKMHOPCTYXabcdehijklmhopqstwxy"
    "ABEZHIKMNOPTYXabenikvoptuxc"
    "abcdegghiijklmnoprstuvwyz",
)
# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans(
    "0134578@$!",
    "oieastbasi",
)

_NON_LATIN_RUN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ][^\x00-\x7f]*")
# Normalizing a long run of combining marks takes quadratic time, so a joiner is inserted after every 30 (UAX #15).
_STACKED_ACCENTS = re.compile(r"[^\x00-\u02ff][\W\uff9e\uff9f]{29}")
_LEETSPEAK_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
_ASCII_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def normalize_text(text: str) -> str:
    """Normalize ``text`` to deobfuscated lowercase words separated by single spaces.

    Accented letters are preserved because they distinguish words in many languages. Numbers are preserved too:
    digits and symbols are decoded as leetspeak only when adjacent to a letter.
    """
    if not text.isascii():
        text = _STACKED_ACCENTS.sub("\\g<0>\N{COMBINING GRAPHEME JOINER}", text)
        text = _NON_LATIN_RUN.sub(
            _replace_homoglyphs, unicodedata.normalize("NFC", text)
        )
    text = _LEETSPEAK_RUN.sub(_decode_leetspeak, text.lower())
    return b" ".join(text.encode().translate(_ASCII_SEPARATORS).split()).decode()


class _LazyTranslationTable(dict):
    """Lazily built table that drops invisible characters and combining accents, and maps punctuation to spaces."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or "\u0300" <= character <= "\u036f":
            return self.setdefault(code_point, "")
        return self.setdefault(code_point, character if category[0] in "LMN" else " ")


_NORMALIZATION_TABLE = _LazyTranslationTable()


def _replace_homoglyphs(run: re.Match) -> str:
    """Replace homoglyphs in the matched non-Latin run with Latin letters and normalize the result."""
    return unicodedata.normalize("NFKC", run[0].translate(_HOMOGLYPHS)).translate(
        _NORMALIZATION_TABLE
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols to letters. At a word boundary, ``@``, ``!`` and ``$$$`` are punctuation."""
    symbols, (start, end) = run[0].replace("$$$", " "), run.span()
    follows_letter = run.string[start - 1 : start].isalpha()
    precedes_letter = run.string[end : end + 1].isalpha()
    if follows_letter and precedes_letter:
        return symbols.translate(_LEETSPEAK_TABLE)
    if follows_letter:
        return symbols.rstrip("@!").translate(_LEETSPEAK_TABLE)
    return (
        symbols.lstrip("@!").translate(_LEETSPEAK_TABLE) if precedes_letter else symbols
    )
