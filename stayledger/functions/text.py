"""Normalise and tokenise free text."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end of the Latin, Greek and Cyrillic blocks of Unicode.
_FOLDED_CODE_POINTS = 0x530


def _fold_letter(letter: str) -> str:
    lowercase = letter.lower()[0]
    base = unicodedata.normalize("NFD", lowercase)[0]
    return base if base.isascii() else lowercase


_LETTER_FOLD_MAP = {
    letter: _fold_letter(letter)
    for letter in map(chr, range(_FOLDED_CODE_POINTS))
    if letter.isalpha() and letter != _fold_letter(letter)
}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(text: Column) -> Column:
    """Lowercase text and strip Latin accents, whether precomposed or combining."""
    folded = F.translate(
        text, "".join(_LETTER_FOLD_MAP), "".join(_LETTER_FOLD_MAP.values())
    )
    return F.regexp_replace(folded, r"(?<=[a-z])\p{M}+", "")


def words(text: Column) -> Column:
    """Tokenise text into normalised words and numbers, in order. Null yields an empty array."""
    pattern = r"[\p{L}\p{M}]+|\p{N}+"
    return F.regexp_extract_all(fold(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def spelling_key(text: Column) -> Column:
    """Build a match key that normalises case, accents, spacing and punctuation."""
    return F.array_join(words(text), " ")
