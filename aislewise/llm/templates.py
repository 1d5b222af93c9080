"""Normalize text to a template with typed placeholders for numbers, names and units."""

from dataclasses import dataclass
from functools import cache

import numpy as np

from aislewise.llm.characters import DIGIT, character_classes, code_points, folded_case
from aislewise.llm.hashing import odd_multipliers, hash_words

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure, and sentence-initial words that are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    metre metres kilometre kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees percent degree degrees
""".split()
FUNCTION_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on or she since so solve suppose that the
    their then there these they this to was we what when where which while who why with you
""".split()

_WORD_TO_KIND = {
    **dict.fromkeys(FUNCTION_WORDS, WORD),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(UNIT_WORDS, UNIT),
}
_PLACEHOLDER_HASHES = hash_words(["<word>", "<number>", "<name>", "<unit>"])
_NUMBER_SEPARATORS = code_points(".,:/")
_PLACES = 64


@dataclass(frozen=True)
class Words:
    """Offsets and case-insensitive hashes of the letter runs and digit runs in a text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    is_numeral: np.ndarray
    is_capitalised: np.ndarray

    @classmethod
    def of(cls, text: str) -> "Words":
        """Tokenize and hash text with vectorized operations, allocating no per-word strings."""
        text = f" {text} ".replace("ß", "ss")
        codes = code_points(text)
        classes = character_classes()[codes]
        folded = folded_case()[codes]
        between_digits = (
            np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
        )
        classes[
            between_digits[
                (codes[between_digits, None] == _NUMBER_SEPARATORS).any(axis=1)
            ]
        ] = DIGIT
        bounds = np.concatenate(
            ([0], np.flatnonzero(classes[1:] != classes[:-1]) + 1, [len(text)])
        )
        run_offsets = np.arange(len(text)) - bounds[:-1].repeat(
            bounds[1:] - bounds[:-1]
        )
        weighted = (
            odd_multipliers("place", _PLACES)[run_offsets & (_PLACES - 1)] * folded
        )
        word_runs = np.flatnonzero(classes[bounds[:-1]])
        starts = bounds[word_runs]
        ends = bounds[word_runs + 1]
        sums = np.add.reduceat(weighted, bounds[:-1])[word_runs]
        is_upper = folded != codes
        is_capitalised = is_upper[starts] & (~is_upper[ends - 1] | (ends - starts == 1))
        return cls(
            text,
            starts,
            ends,
            sums ^ (sums >> 29),
            classes[starts] == DIGIT,
            is_capitalised,
        )

    def spelled(self, start_index: int, stop_index: int) -> str:
        """Return a range of words, case-folded and joined with single spaces."""
        spans = zip(
            self.starts[start_index:stop_index], self.ends[start_index:stop_index]
        )
        return " ".join(self.text[start:end] for start, end in spans).casefold()

    def gap_before(self, index: int) -> str:
        """Return the separator between a word and the previous word."""
        return self.text[self.ends[index - 1] : self.starts[index]]


@dataclass(frozen=True)
class TokenView:
    """A tokenized text in which each token is a word or a slot spanning one or more words.

    ``starts`` holds the index of each token's first word, followed by the total word count.
    """

    words: Words
    hashes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray

    def slots(self, position: int, width: int) -> list[tuple[int, int, str]]:
        """Return the position, kind and value of each slot in a token window."""
        return [
            (
                index,
                kind,
                self.words.spelled(self.starts[index], self.starts[index + 1]),
            )
            for index, kind in enumerate(
                self.kinds[position : position + width].tolist(), position
            )
            if kind != WORD
        ]


def build_canonical_views(text: str) -> tuple[TokenView, TokenView]:
    """Return the plain-word and template views of a text, both ignoring case and punctuation.

    A name is a capitalised word that is not a function word. Name detection is case-sensitive, so
    the plain-word view is needed to match copies with different casing. Adjacent words of the same
    kind, such as ``Mary Ann`` or ``twenty-five``, are merged into one slot.
    """
    words, (lookup_hashes, lookup_kinds) = Words.of(text), _build_word_kind_lookup()
    indices = lookup_hashes[:-1].searchsorted(words.hashes)
    fallback_kinds = words.is_numeral * NUMBER + words.is_capitalised * NAME
    kinds = np.where(
        lookup_hashes[indices] == words.hashes, lookup_kinds[indices], fallback_kinds
    )

    merge_candidates = (
        np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)) + 1
    )
    is_start = np.ones(len(kinds) + 1, bool)
    is_start[merge_candidates] = [
        words.gap_before(index) not in (" ", "-") for index in merge_candidates
    ]
    starts = np.flatnonzero(is_start)
    masked_hashes = np.where(kinds == WORD, words.hashes, _PLACEHOLDER_HASHES[kinds])
    return (
        TokenView(words, words.hashes, np.zeros_like(kinds), np.arange(len(is_start))),
        TokenView(words, masked_hashes[starts[:-1]], kinds[starts[:-1]], starts),
    )


@cache
def _build_word_kind_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the known words and their corresponding kinds."""
    hashes = Words.of(" ".join(_WORD_TO_KIND)).hashes
    order = hashes.argsort()
    return hashes[order], np.array(list(_WORD_TO_KIND.values()))[order]
