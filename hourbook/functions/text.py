"""Tokenization and normalization of subjects and descriptions."""

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName

_MARKUP_PATTERN = r"</?[A-Za-z!][^<>]*>|&#?\w+;"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}]*"
_ACCENT_PATTERN = r"[\u0300-\u036F]"
# Latin, Greek and Cyrillic letters that decompose into a base letter and combining accents.
_ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(0xC0, 0x500), *range(0x1E00, 0x1F00)))
    if letter.isalpha() and normalize("NFD", letter) != letter
)


def words(*texts: ColumnOrName) -> Column:
    """Strip HTML and extract all distinct lowercase words. Null text yields no words."""
    plain_text = F.regexp_replace(F.concat_ws(" ", *texts), _MARKUP_PATTERN, " ")
    return F.array_distinct(
        F.regexp_extract_all(F.lower(plain_text), F.lit(_WORD_PATTERN), 0)
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents so that composed and decomposed Unicode forms of a word compare equal."""
    base_letters = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS)
    return F.regexp_replace(
        F.translate(text, _ACCENTED_LETTERS, base_letters), _ACCENT_PATTERN, ""
    )
