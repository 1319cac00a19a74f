"""Detect license notices in text with approximate string matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly. A single Aho-Corasick pass finds the seeds of all notices. Fuzzy matching with the ``regex``
library then computes the edit distance only around those hits. No shuffle is required.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise, product
from string import ascii_letters, digits

import regex
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    length,
    size,
    transform,
    zeroifnull,
)

from ordermill.llm.frames import read_corpus, with_struct_fields
from ordermill.llm.tasks import apply_row_udf, utf8

# Four common license names, mapped to their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The base notices plus other license names and distinctive phrases.
NOTICES = BASE_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
CHARS_PER_EDIT = 10

_FINDINGS_SCHEMA = """n_words bigint, notices array<struct<
    word bigint, start bigint, end bigint, phrase string, label string, edits int>>"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = CHARS_PER_EDIT,
) -> DataFrame:
    """Add the license notices found in each row's full text. ``notices`` maps phrases to labels.

    Texts and phrases are normalized to words separated by single spaces. A word is a run of letters
    and digits; all non-ASCII characters count as letters, and only A-Z are lowercased. A match spans
    whole words and allows one edit per ``chars_per_edit`` characters of the phrase. Exact matches
    are always reported; fuzzy matches only if they do not overlap a better match. Added columns:

    - ``n_words``: the word count, or 0 for null text.
    - ``notices``: each match's first ``word`` index, character offsets ``start`` and ``end``
      (exclusive) in the original text (all zero-based), ``phrase``, ``label`` and ``edits``.
    - ``licenses``: the distinct labels, sorted.
    - ``score``: the highest similarity (1 - edits / phrase length), or 0 if nothing matches.

    See :mod:`ordermill.llm` for the handling of null IDs, duplicate rows, long texts, empty tables
    and extra columns.
    """
    finder = _NoticeFinder(notices, chars_per_edit)
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    return with_struct_fields(
        docs, apply_row_udf(finder.find, _FINDINGS_SCHEMA, utf8())
    ).withColumns(
        {
            "licenses": _distinct_labels(col("notices")),
            "score": zeroifnull(array_max(similarities)),
        }
    )


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's exact matches of the four base licenses and list all its labels."""
    scanned = scan_licenses(read_corpus(spark, folder))
    return scanned.withColumn(
        "base", F.filter("notices", _is_exact_base_notice)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(_distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        "score",
    )


def _is_exact_base_notice(notice: Column) -> Column:
    return (notice["edits"] == 0) & notice["phrase"].isin(*BASE_NOTICES)


def _distinct_labels(notices: Column) -> Column:
    return array_sort(array_distinct(notices["label"]))


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _NoticeFinder:
    """Match license notices using exact seed lookups followed by fuzzy regex patterns."""

    def __init__(self, notices: Mapping[str, str], chars_per_edit: int) -> None:
        self.labels = {
            b" ".join(_split_words(phrase.encode())).decode(): label
            for phrase, label in notices.items()
        }
        if chars_per_edit < 2 or not (self.labels and all(self.labels)):
            raise ValueError(
                "notices need words, and at least two characters for each edit"
            )
        self.patterns, seed_index = {}, defaultdict(list)
        for phrase in self.labels:
            n_seeds = len(phrase) // chars_per_edit + 1
            self.patterns[phrase] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((phrase, end))
        self.seeds = Automaton()
        for seed, phrase_offsets in seed_index.items():
            self.seeds.add_word(seed, phrase_offsets)
        self.seeds.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches, sorted by position."""
        words = _split_words(text)
        matches = []
        covered_words = defaultdict(set)
        spans = None
        for edits, first, end, phrase in sorted(self._matches(b" ".join(words))):
            if edits == 0 or covered_words[phrase].isdisjoint(range(first, end)):
                covered_words[phrase].update(range(first, end))
                spans = spans or [
                    word.span() for word in _WORD.finditer(_decode_utf8(text))
                ]
                char_span = spans[first][0], spans[end - 1][1]
                matches.append((first, *char_span, phrase, self.labels[phrase], edits))
        return len(words), sorted(matches)

    def _matches(self, normalized_text: bytes) -> Iterator[tuple[int, int, int, str]]:
        """Yield (edits, first word, end word, phrase) for each span within a phrase's edit limit."""
        text = _decode_utf8(normalized_text)
        expected_starts = {
            (phrase, last + 1 - seed_end)
            for last, phrase_offsets in self.seeds.iter(text)
            for phrase, seed_end in phrase_offsets
        }
        if not expected_starts:
            return
        word_starts = [0, *accumulate(len(word) + 1 for word in text.split(" "))]

        def find_words_near(offset: int, max_edits: int) -> range:
            return range(
                bisect_left(word_starts, offset - max_edits),
                bisect_right(word_starts, offset + max_edits),
            )

        candidates = set()
        for phrase, start in expected_starts:
            max_edits = len(self.patterns[phrase]) - 1
            ends = find_words_near(start + len(phrase) + 1, max_edits)
            candidates.update(
                product(find_words_near(start, max_edits), ends, [phrase])
            )
        for first, end, phrase in candidates:
            span_text = text[word_starts[first] : max(word_starts[end] - 1, 0)]
            edit_limits = (
                i
                for i, pattern in enumerate(self.patterns[phrase])
                if pattern.fullmatch(span_text)
            )
            if (edits := next(edit_limits, None)) is not None:
                yield edits, first, end, phrase


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
