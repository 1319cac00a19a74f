"""Text normalization."""

from string import ascii_lowercase, ascii_uppercase
from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

# Accented Latin letters and their ASCII equivalents.
_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if normalize("NFD", c)[0].isascii()
)
_UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in _ACCENTED)

_WORD = r"[\p{L}\p{M}]++"
_NUMBER = r"\p{N}++(?:[./]\p{N}++)*+"


def plain_label(text: Column | str) -> Column:
    """Normalize a status or column name by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def normalize_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words and numbers, removing accents and punctuation."""
    normalized = translate(lower(text), _ACCENTED, _UNACCENTED)
    normalized = regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", "")
    return regexp_extract_all(normalized, lit(f"{_WORD}|{_NUMBER}"), 0)


def classify_typo(left: Column, right: Column) -> Column:
    """Classify a single-edit difference as ``dropped``, ``changed`` or ``swapped``; otherwise null.

    Unlike Spark's Levenshtein distance, this runs in linear time even for very long strings.
    """

    def classify_edit(pos: Column) -> Column:
        def suffixes_match(left_offset: int, right_offset: int) -> Column:
            return substr(left, pos + left_offset) == substr(right, pos + right_offset)

        is_transposed = substring(left, pos, 2) == reverse(substring(right, pos, 2))
        return (
            when(suffixes_match(1, 0) | suffixes_match(0, 1), "dropped")
            .when(suffixes_match(1, 1), "changed")
            .when(suffixes_match(2, 2) & is_transposed, "swapped")
        )

    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(char_matches, False)
    is_candidate = (F.abs(length(left) - length(right)) <= 1) & (left != right)
    return when(is_candidate, transform(array(first_mismatch), classify_edit)[0])
