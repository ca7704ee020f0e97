"""Text templates: case-folded words with typed placeholders for numbers, units and names."""

import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

from hourbook.llm.arrays import SliceHashes, lengths_to_offsets, find_runs_from_mask

WORD, NUMBER, UNIT, NAME = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
"""
# Units of currency, percentage, length, mass, volume, time, speed and temperature.
UNITS = """
    $ € £ ¥ ₹ dollar dollars euro euros cent cents yen rupee rupees % percent
    mm cm m km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    metre metres kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit
"""
# English words that often start a sentence and should not be tagged as names when capitalized.
SENTENCE_STARTERS = """
    a an the this that these those each every all some there it he she they we you his her their
    if when while after before then and but so in on at for from to of with by
    how what which who why where is are was were do does did find calculate compute solve suppose
"""

_BLANK = 0
_LETTER = 1
_DIGIT = 2
_SIGN = 3
_CAPITAL = 4
# Kana and ideographs, which are written without spaces. Code points beyond the lookup tables are
# clipped to the last range.
_CJK_RANGES = (range(0x3040, 0xA000), range(0x20000, 0x20001))


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of a batch of texts: words, digit runs and symbols, excluding punctuation.

    ``values`` holds the hash of each case-folded token and ``kinds`` its type. ``close`` is true
    if at most one character separates the token from the previous one.
    """

    values: np.ndarray
    kinds: np.ndarray
    close: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        """Tokenize texts and tag tokens from the lexicon; other capitalized words become names."""
        tokens = _split(texts)
        lexicon, kinds = _build_lexicon()
        hash_prefixes = (tokens.values >> 48).view(np.int64)
        candidates = np.isin(
            hash_prefixes, (lexicon >> 48).view(np.int64), kind="table"
        ).nonzero()[0]
        entries = lexicon.searchsorted(tokens.values[candidates]) % len(lexicon)
        in_lexicon = lexicon[entries] == tokens.values[candidates]
        tokens.kinds[candidates[in_lexicon]] = kinds[entries[in_lexicon]]
        return tokens

    def template(self, max_kind: int) -> Self:
        """Turn non-word tokens with a kind up to ``max_kind`` into placeholders.

        Multi-token numbers and names, such as ``1,250`` and ``Mary Ann``, get one placeholder each.
        """
        kinds = self.kinds * (self.kinds <= max_kind)
        is_continuation = self.close & ((kinds == NUMBER) | (kinds == NAME))
        is_continuation[1:] &= kinds[1:] == kinds[:-1]
        if not is_continuation.any():
            return Tokens(self.values, kinds, self.close, self.offsets)
        starts, _ = find_runs_from_mask(~is_continuation)
        values = np.add.reduceat(self.values, starts)
        return Tokens(
            values, kinds[starts], self.close[starts], starts.searchsorted(self.offsets)
        )

    def window_hashes(self) -> SliceHashes:
        """Return hashes of token sequences, with placeholders hashed by kind only."""
        return SliceHashes(np.where(self.kinds == WORD, self.values, self.kinds))


def _split(texts: list[str]) -> Tokens:
    normalized = [
        f"  {unicodedata.normalize('NFKC', text).replace('ß', 'ss')}" for text in texts
    ]
    code_points = np.frombuffer(
        "".join([*normalized, " "]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    classes, casefold_deltas = (
        table.take(code_points, mode="clip") for table in _build_character_tables()
    )
    base_classes = classes & _SIGN
    bounds = (
        (base_classes[1:] != base_classes[:-1]) | (base_classes[1:] == _SIGN)
    ).nonzero()[0] + 1
    non_blank = (base_classes[bounds[:-1]] != _BLANK).nonzero()[0]
    starts = bounds[non_blank]
    ends = bounds[non_blank + 1]
    start_classes = classes[starts]
    is_name = (start_classes == _LETTER | _CAPITAL) & (classes[starts + 1] == _LETTER)
    is_adjacent = np.zeros(len(starts), bool)
    is_adjacent[1:] = starts[1:] - ends[:-1] <= 1
    return Tokens(
        SliceHashes((code_points + casefold_deltas).view(np.uint64)).between(
            starts, ends
        ),
        is_name * np.uint8(NAME) + (start_classes == _DIGIT) * np.uint8(NUMBER),
        is_adjacent,
        starts.searchsorted(
            lengths_to_offsets(np.array([len(text) for text in normalized], np.int64))
        ),
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class and to case-folding delta."""
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "Sc": _SIGN}
    classes, casefold_deltas = [], []
    for character in map(chr, range(_CJK_RANGES[-1].stop)):
        category = unicodedata.category(character)
        base_class = by_category.get(category) or by_category.get(category[0], _BLANK)
        classes.append(base_class | _CAPITAL * (category == "Lu"))
        casefold_deltas.append(ord(character.casefold()[0]) - ord(character))
    classes = np.array(classes, np.uint8)
    for code_points in (*_CJK_RANGES, list(map(ord, "%°+=×÷"))):
        classes[code_points] = _SIGN
    return classes, np.array(casefold_deltas, np.int32)


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their token kinds."""
    tokens = _split([NUMBER_WORDS, UNITS, SENTENCE_STARTERS])
    kinds = np.array([NUMBER, UNIT, WORD], np.uint8).repeat(np.diff(tokens.offsets))
    order = tokens.values.argsort()
    return tokens.values[order], kinds[order]
