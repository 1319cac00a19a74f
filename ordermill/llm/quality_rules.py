"""Remove boilerplate lines repeated within a host and reject documents that lose too much content.

A single pass computes text metrics and line hashes. The hashes are counted by the composite key
(host, line), so even a host with a third of all documents does not cause partition skew.
"""

from collections import Counter
from dataclasses import dataclass
from string import digits, punctuation, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from ordermill.llm.frames import join_results, document_key, read_corpus
from ordermill.llm.tasks import apply_row_udf, utf8
from ordermill.operators.joins import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from ordermill.storage import materialize

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACE_AND_TRAILING_BYTES = whitespace.encode() + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(digits.encode(), b"0" * len(digits))
_IGNORED_IN_LINES = (punctuation + whitespace.replace("\n", "")).encode()


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for boilerplate detection and document rejection.

    A line is removed if it appears in more than ``line_documents`` documents from one host. On small
    hosts, it is also removed if it appears in over ``line_share`` of them and at least ``line_floor``.

    A document fails the base checks if it has fewer than ``min_words`` or over ``repeat_percent`` of
    its words are in repeated n-grams. It is ``depleted`` if boilerplate removal leaves fewer than
    ``min_words`` or removes over ``removed_percent`` of its words.
    """

    line_documents: int = 10
    line_share: float = 0.5
    line_floor: int = 3
    min_words: int = 20
    repeat_percent: int = 30
    removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add text metrics, boilerplate-free text and quality flags to each row.

    Words are split on ASCII whitespace and lines on line feeds. Added columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in
      8-grams that occur more than once in the text). All are computed on the original text.
    - ``removed_lines`` (zero-based line numbers), ``removed_words`` and ``clean_text``.
    - ``base_failed``, ``depleted`` and ``kept`` (true if neither is). See :class:`QualityLimits`.

    Line comparison ignores case, whitespace and ASCII punctuation, and treats all digits as equal.
    Lines that are empty after normalization, such as a closing brace, are always kept. Null hosts
    are grouped as one host. Null text has no words, fails the checks and has a null ``clean_text``.

    See :mod:`ordermill.llm` for the handling of null IDs, duplicate rows, long texts, empty tables
    and extra columns.
    """
    join_key = document_key(host=xxhash64(host))
    fields = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    schema = f"{fields}, lines array<struct<number int, line bigint, words int>>"
    metrics = docs.select(
        join_key.alias("document"),
        apply_row_udf(_compute_text_metrics, schema, utf8()).alias("all"),
    )
    metrics = metrics.dropDuplicates(["document"]).select("document", "all.*")
    metrics = materialize(metrics, "measures")

    boilerplate = materialize_and_broadcast_if_small(
        _find_boilerplate_lines(metrics, limits), "boilerplate"
    )
    removals = (
        metrics.select("document", "document.host", inline("lines"))
        .join(boilerplate, ["host", "line"], "left_semi")
        .groupBy("document")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )
    n_words = col("n_words")
    n_removed = zeroifnull("removed_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > limits.removed_percent * n_words
    depleted = (n_removed > 0) & (
        exceeds_removal_limit | (n_words - n_removed < limits.min_words)
    )
    results = metrics.drop("lines").join(removals, "document", "left")
    results = results.withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "removed_words": n_removed,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )
    return join_results(docs, join_key, results).withColumn(
        "clean_text", _strip_boilerplate_lines()
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and quality flags, using its source as the host."""
    return apply_quality_rules(read_corpus(spark, folder)).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        col("removed_words").alias("n_removed_words"),
    )


def _find_boilerplate_lines(metrics: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the (``host``, ``line``) pairs whose document frequency exceeds a threshold."""
    host_counts = metrics.groupBy("document.host").agg(count("*").alias("documents"))
    doc_freq = col("count")
    exceeds_count = doc_freq > limits.line_documents
    exceeds_fraction = (doc_freq >= limits.line_floor) & (
        doc_freq > limits.line_share * col("documents")
    )
    return (
        metrics.select(
            "document.host", explode(array_distinct("lines.line")).alias("line")
        )
        .groupBy("host", "line")
        .count()
        .filter(exceeds_count | (doc_freq >= limits.line_floor))
        .join(prepare_for_skew_join(host_counts, "host"), "host")
        .filter(exceeds_count | exceeds_fraction)
        .select("host", "line")
    )


def _strip_boilerplate_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def _compute_text_metrics(text: bytes) -> tuple:
    """Compute ``METRIC_COLUMNS``, plus (number, hash, word count) per non-empty normalized line."""
    words, lines = text.split(), text.split(b"\n")
    non_blank_lines = [line for line in lines if line.strip()]
    casefolded = text.decode(errors="replace").casefold().encode()
    normalized_lines = casefolded.translate(_DIGITS_TO_ZERO, _IGNORED_IN_LINES).split(
        b"\n"
    )
    return (
        len(words),
        len(text.translate(None, _SPACE_AND_TRAILING_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_words(words),
        [
            (
                line_number,
                xxh64_intdigest(normalized_line) - 2**63,
                len(lines[line_number].split()),
            )
            for line_number, normalized_line in enumerate(normalized_lines)
            if normalized_line
        ],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_repeated = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_repeated += start + REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + REPEAT_WINDOW
    return n_repeated
