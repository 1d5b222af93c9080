"""Code point arrays and lookup tables for vectorized character classification and case folding."""

import sys
import unicodedata
from functools import cache

import numpy as np

OTHER, LETTER, DIGIT = range(3)

_CATEGORY_TO_CLASS = {"L": LETTER, "M": LETTER, "N": DIGIT}


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of code points for indexing the lookup tables."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)


@cache
def character_classes() -> np.ndarray:
    """Return each code point's class. Combining marks count as letters, all numerals as digits."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (_CATEGORY_TO_CLASS.get(name[0], OTHER) for name in categories), np.uint8
    )


@cache
def folded_case() -> np.ndarray:
    """Return the case-folding table indexed by code point. Non-letters map to themselves."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(character_classes() == LETTER)
    folded[letters] = [ord(chr(letter).casefold()[0]) for letter in letters.tolist()]
    return folded
