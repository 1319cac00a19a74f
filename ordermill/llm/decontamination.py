"""Benchmark decontamination of training documents by winnowing (Schleimer et al., SIGMOD 2003).

The smallest of every ``w`` consecutive k-gram hashes is kept as a fingerprint. Two texts that share
``w + k - 1`` words therefore share a fingerprint, at the same offset within those words. The two
sides are joined on fingerprint, and each hit is extended to full benchmark windows, which are
compared word for word. No window is missed, and hash collisions cause no false positives.

Only built-in Spark functions are used. Full texts are never shuffled: only hits are, plus the few
words around each fingerprint if the benchmark is too large to broadcast. A template shared by many
items is searched for once, and a matching document is joined to those items once, not per word.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ordermill.llm.frames import join_results, document_key, read_corpus
from ordermill.operators.joins import (
    materialize_and_broadcast_if_small,
    prepare_for_skew_join,
)
from ordermill.storage import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Matches a run of non-alphanumeric ASCII. Listing the characters individually lets Java's regex
# engine use a bit set, which is several times faster than character ranges.
_SEPARATORS = (
    f"[{''.join(rf'\x{code:02X}' for code in range(128) if not chr(code).isalnum())}]+"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text``.

    Words are runs of letters and digits; non-ASCII characters count as letters and only A to Z are
    lowercased. A window is ``window_words`` consecutive words of an item, or all words of a shorter
    item. A document word is a hit if it falls inside any occurrence of a window. Added columns:

    - ``n_words`` and ``n_hit``: the document's word count and hit count.
    - ``hit_spans``: runs of consecutive hits, from word ``start`` to word ``end`` (exclusive).
    - ``item_ids``: the distinct ids of items with a matching window, in ascending order.
    - ``contaminated``: whether the document has any hits.

    Null or empty text has no words, on either side. Duplicate items count once, and an item with a
    null id produces hits but is not listed. Duplicate document rows are all returned.

    See :mod:`ordermill.llm` for the handling of null ids, duplicate rows, long texts, empty tables
    and extra columns.
    """
    with_counts = docs.withColumn(
        "n_words", size(_split_words(col("text"))).cast("bigint")
    )
    marked = join_results(
        with_counts,
        document_key(),
        _find_contamination_hits(docs, benchmark, window_words, gram_words),
    )
    return marked.withColumns(
        {
            "n_hit": zeroifnull("n_hit"),
            "hit_spans": coalesce("hit_spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": isnotnull("n_hit"),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving columns unchanged."""
    matches = _search_passages(
        docs,
        _distinct_passages(_benchmark_windows(benchmark, window_words)),
        window_words,
        gram_words,
    )
    contaminated = materialize_and_broadcast_if_small(
        matches.select("document").distinct(), "contaminated"
    )
    return join_results(docs, document_key(), contaminated, "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return contamination counts for each document, with a digest of the matched item ids."""
    docs = read_corpus(spark, folder)
    marked = mark_contamination(docs, read_corpus(spark, folder, "benchmark"))
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _find_contamination_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``n_hit``, ``hit_spans`` and ``item_ids`` for each contaminated ``document``."""
    windows = _benchmark_windows(benchmark, window_words)
    passages = _distinct_passages(windows)
    matches = materialize(
        _search_passages(docs, passages, window_words, gram_words), "occurrences"
    )
    item_lookup = windows.join(
        prepare_for_skew_join(passages, "passage"), "passage"
    ).select("holders", "item_id")
    matched_items = (
        matches.select("document", "holders")
        .distinct()
        .join(item_lookup.distinct(), "holders")
    )

    hit_positions = sequence("start", col("start") + col("length") - 1)
    per_document = (
        matches.select("document", explode(hit_positions).alias("word"))
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            sort_array(collect_set("word")).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    n_hit = size("hit").cast("bigint").alias("n_hit")
    return materialize_and_broadcast_if_small(
        per_document.select("document", n_hit, spans.alias("hit_spans"), "item_ids"),
        "hits",
    )


def _lowercase_words() -> Column:
    return _split_words(translate("text", ascii_uppercase, ascii_lowercase))


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows, as a ``passage`` of ``length`` words."""
    items = benchmark.select("item_id", _lowercase_words().alias("words")).filter(
        size("words") > 0
    )
    length = least(size("words"), lit(window_words))
    start_positions = sequence(lit(1), size("words") - length + 1)
    exploded = items.withColumn("first", explode(start_positions))
    passage = array_join(F.slice("words", "first", length), " ")
    return exploded.select(
        "item_id", passage.alias("passage"), length.alias("length")
    ).distinct()


def _distinct_passages(windows: DataFrame) -> DataFrame:
    """Deduplicate windows and add ``holders``, a 64-bit hash of each window's set of item ids."""
    item_set_hash = bit_xor(xxhash64("item_id")).alias("holders")
    return windows.groupBy("passage", "length").agg(item_set_hash)


def _search_passages(
    docs: DataFrame, passages: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``document``, ``start``, ``length`` and ``holders`` for every passage occurrence."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    texts = docs.select(
        document_key().alias("document"), _lowercase_words().alias("words")
    )
    windows = materialize(passages, "windows")

    # Short items need denser fingerprints. Search them separately to keep the main pass sparse.
    is_short = col("length") < window_words
    passes = [(windows.filter(~is_short), window_words)]
    if min_length := windows.filter(is_short).agg(F.min("length")).first()[0]:
        passes.append((windows.filter(is_short), min_length))
    matches = [
        _find_occurrences(texts, subset, span, min(gram_words, span))
        for subset, span in passes
    ]
    return reduce(DataFrame.unionByName, matches).drop("passage")


def _find_occurrences(
    texts: DataFrame, windows: DataFrame, span: int, gram_words: int
) -> DataFrame:
    """Find exact matches of ``windows`` in ``texts``. Each window needs at least ``span`` words."""
    prefixes = windows.select(
        "length", F.slice(split("passage", " "), 1, span).alias("words")
    )
    anchors = (
        winnow(prefixes, span, gram_words)
        .select("fingerprint", "length", "at")
        .distinct()
    )
    anchors = materialize_and_broadcast_if_small(
        anchors.withColumnRenamed("at", "offset"), "anchors"
    )

    max_offset = span - gram_words
    max_length = windows.agg(F.max("length")).first()[0] or span
    context_start = greatest(col("at") - max_offset, lit(0))
    seeds = winnow(texts, span, gram_words).select(
        "document",
        "fingerprint",
        "at",
        F.slice("words", context_start + 1, max_offset + max_length).alias("near"),
    )

    start = col("at") - col("offset")
    extended = when(start >= 0, F.slice("near", start - context_start + 1, "length"))
    candidates = seeds.join(anchors, "fingerprint").select(
        "document",
        start.alias("start"),
        "length",
        concat_ws(" ", extended).alias("passage"),
    )
    return candidates.join(
        materialize_and_broadcast_if_small(windows, "passages"), ["passage", "length"]
    )


def winnow(texts: DataFrame, span: int, gram_words: int) -> DataFrame:
    """Return one row per ``fingerprint`` of ``words``, with its zero-based word offset in ``at``.

    A k-gram is the leftmost minimum of some ``span``-word window if enough consecutive neighbours
    have a greater hash (or an equal one, on the right). Most k-grams fail at the first neighbour,
    so this check is far cheaper than computing the minimum of every window.
    """
    num_neighbours = span - gram_words
    current_hash = col("fingerprint")

    def gram_hash(word: Column, position: Column) -> Column:
        next_words = (get("words", position + step) for step in range(1, gram_words))
        return when(position + gram_words <= size("words"), xxhash64(word, *next_words))

    def count_consecutive(
        direction: int, predicate: Callable[[Column], Column]
    ) -> Column:
        count = lit(num_neighbours)
        for distance in range(num_neighbours, 0, -1):
            other = get("grams", col("at") + direction * distance)
            count = when(predicate(other), count).otherwise(distance - 1)
        return count

    # With a plain explode, Spark would add a filter that recomputes all the hashes.
    grams = texts.withColumn("grams", transform("words", gram_hash)).select(
        "*", posexplode_outer("grams").alias("at", "fingerprint")
    )
    run_length = count_consecutive(
        -1, lambda other: current_hash < other
    ) + count_consecutive(1, lambda other: current_hash <= other)
    return grams.filter(current_hash.isNotNull() & (run_length >= num_neighbours)).drop(
        "grams"
    )
