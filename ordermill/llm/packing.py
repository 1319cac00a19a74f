"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split only if they exceed the context window. Spark builds a histogram of piece
lengths, a packing plan is fitted to it (:mod:`ordermill.llm.packing_plan`), and each piece is
assigned a position in the plan by its rank among pieces of the same length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.frames import read_corpus
from ordermill.llm.packing_plan import MAX_PACKING_DEPTH, Layout, plan_layouts
from ordermill.llm.tokenization import TOKEN_ID, Vocabulary, token_ids, word_vocabulary
from ordermill.operators.ordered import with_running_aggregates
from ordermill.session import INITIAL_PARTITIONS, MAX_PARTITIONS, SHUFFLE_PARTITIONS
from ordermill.storage import materialize, materialize_bucketed

CONTEXT_WINDOW = 2048
# Maximum pieces per block. A block holds consecutive pieces from one task, which are stored
# together and receive their placements in a single row.
BLOCK_PIECES = 2**13

_PLACEMENT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each row and split it into window-sized pieces plus a remainder.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` (see :func:`token_ids`) and ``ids_crc32``; other columns are dropped. Null or empty text
    yields one piece containing only the end token. Duplicate rows and null IDs are retained.
    """
    if window < 1:
        raise ValueError("the window must hold a token")
    ids = token_ids(docs.sparkSession, vocabulary)
    bytes_per_token = TOKEN_ID.itemsize
    n_tokens = (octet_length("ids") / bytes_per_token).cast("bigint")
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn("doc_tokens", n_tokens)
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(window))
    piece_tokens = substring(
        "ids", col("start") * bytes_per_token + 1, window * bytes_per_token
    )
    return encoded.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        least(col("doc_tokens") - col("start"), lit(window)).alias("length"),
        crc32(piece_tokens).alias("ids_crc32"),
        "doc_tokens",
        piece_tokens.alias("ids"),
    )


def place_pieces(
    pieces: DataFrame, window: int = CONTEXT_WINDOW, max_depth: int = MAX_PACKING_DEPTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and contiguous.

    Requires ``doc_id``, ``start`` and a ``length`` between 1 and ``window``. Pieces of equal length
    are assigned in ``doc_id``, ``start`` order, so the result is independent of partitioning.
    All columns are shuffled, so drop the token IDs first, as :func:`packed_pieces` does.
    """
    piece_struct = struct("*").alias("piece")
    pieces = pieces.drop("sequence_id", "offset").select(
        "length", "doc_id", "start", piece_struct
    )
    pieces = materialize(pieces, "pieces")
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {window} tokens")
    placements = _build_placements(
        pieces.sparkSession, plan_layouts(histogram, window, max_depth)
    )

    order_by = ["doc_id", "start", xxhash64(to_json("piece"))]
    ranked = with_running_aggregates(
        pieces, ["length"], order_by, count=(F.sum, lit(1))
    )
    rank = col("count") - 1
    rank_in_run = rank - col("first_rank")
    return (
        ranked.join(broadcast(placements), "length")
        .filter((rank_in_run >= 0) & (rank < col("end_rank")))
        .withColumn("nth", rank_in_run)
        .select(
            "piece.*",
            expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            expr("first_offset + nth % per_sequence * length").alias("offset"),
        )
    )


def packed_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return the pieces from :func:`tokenize_into_pieces` with their sequence IDs and offsets.

    Token IDs are materialized while the plan is computed. They are larger than the text, so they
    are never shuffled; the placements are shuffled to the bucket holding their block instead. Long
    texts are not truncated, and empty input returns no pieces.
    """
    pieces = _materialize_in_blocks(tokenize_into_pieces(docs, vocabulary, window))
    assigned = place_pieces(pieces.drop("ids", "block"), window)
    sorted_placements = sort_array(
        collect_list(struct("piece_id", "sequence_id", "offset"))
    )
    block_placements = assigned.groupBy(_block_id()).agg(
        sorted_placements.alias("places")
    )
    placement = col("places")[(col("piece_id") % BLOCK_PIECES).cast("int")]
    return (
        pieces.join(block_placements.hint("shuffle_hash"), "block")
        .withColumns(
            {"sequence_id": placement["sequence_id"], "offset": placement["offset"]}
        )
        .drop("block", "piece_id", "places")
    )


def build_training_sequences(
    packed: DataFrame, window: int = CONTEXT_WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate :func:`packed_pieces` into rows of ``sequence_id``, padded ``ids`` and ``pieces``.

    ``pieces`` lists each piece's ``offset``, ``doc_id``, ``start`` and ``length``, so a trainer can
    build masks that prevent cross-document attention.
    """
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("parts")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(TOKEN_ID.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, window * TOKEN_ID.itemsize, padding).alias("ids"),
        transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def packing_manifest(
    docs: DataFrame, vocabulary: Vocabulary, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return :func:`packed_pieces` without the token IDs, which avoids materializing them."""
    return place_pieces(
        tokenize_into_pieces(docs, vocabulary, window).drop("ids"), window
    )


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus's packing manifest for 2,048-token sequences."""
    return packing_manifest(read_corpus(spark, folder), word_vocabulary())


def _block_id() -> Column:
    return expr(f"piece_id div {BLOCK_PIECES}").alias("block")


def _materialize_in_blocks(pieces: DataFrame) -> DataFrame:
    """Materialize pieces bucketed by ``block``, with consecutive ``piece_id`` values in each block.

    Each task's IDs start at a multiple of 2**33, so the block size must be a power of two.
    """
    conf = pieces.sparkSession.conf
    n_partitions = max(
        int(conf.get(key) or 0) for key in (SHUFFLE_PARTITIONS, INITIAL_PARTITIONS)
    )
    indexed = pieces.withColumn("piece_id", monotonically_increasing_id()).select(
        "*", _block_id()
    )
    return materialize_bucketed(
        indexed, "block", min(n_partitions, MAX_PARTITIONS), "tokens"
    )


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table of each run's piece length, rank range and first sequence and offset."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for _, runs, repeats in layouts:
        offset = 0
        for length, per_sequence in runs:
            end_rank = next_rank[length] + per_sequence * repeats
            placement = (
                length,
                next_rank[length],
                end_rank,
                per_sequence,
                sequence_id,
                offset,
            )
            placements.append(dict(zip(_PLACEMENT_COLUMNS, placement)))
            next_rank[length] = end_rank
            offset += length * per_sequence
        sequence_id += repeats
    schema = pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    return spark.createDataFrame(pa.Table.from_pylist(placements, schema))
