"""Find the first occurrence of every seed in a corpus that has about as many seeds as words.

One row per seed would be many times larger than the texts, so seeds are shuffled as packed arrays.
Documents are stored in blocks. Each block hash-partitions its distinct seeds into buckets, and each
bucket responds with the first occurrence of those shared by several documents. Even a seed in every
document is thus sent only once per block, and a task holds one block or one bucket at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ordermill.llm.tasks import flat_map_rows, map_partition_rows
from ordermill.llm.word_hashes import WORD_HASH, word_hashes
from ordermill.session import SHUFFLE_PARTITIONS
from ordermill.storage import (
    MaterializedParts,
    configured,
    materialize,
    scratch_scope,
    new_scratch_path,
)

BLOCK_WORDS = 2**19
BUCKET_SEEDS = 2**19
# Requests and responses are shuffled in up to this many passes, to limit peak disk usage.
MAX_PASSES = 4

# Per-document overhead, in words, counted towards the block size.
_DOCUMENT_OVERHEAD_WORDS = 32
# An odd multiplier keeps seeds distinct, and evenly spreads those selected as minimum hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, text_hashes array<bigint>, lengths array<int>, words binary"
)
_MESSAGE_SCHEMA = (
    "bucket bigint, block bigint, seeds binary, holder_ids binary, places binary"
)
_REQUEST_DTYPES = np.uint64, np.int64, np.int32
# A response identifies its seeds with a bitmap over the seeds in the request.
_RESPONSE_DTYPES = np.uint8, np.int64, np.int32

# Maps a text's word hashes to its seeds and their positions, in ascending position order.
Seeder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _FirstOccurrences:
    """Sorted distinct ``seeds``, each with its smallest document id and first position there.

    ``numbers`` maps each occurrence to its seed index. ``is_shared`` flags multi-document seeds.
    """

    def __init__(
        self, seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        self.seeds, self.numbers = np.unique(seeds, return_inverse=True)
        self.holder_ids = self._least(self.numbers, doc_ids)
        is_first = doc_ids == self.holder_ids[self.numbers]
        self.places = self._least(self.numbers[is_first], positions[is_first])
        self.is_shared = np.zeros(len(self.seeds), bool)
        self.is_shared[self.numbers[~is_first]] = True

    def bounds(self, buckets: int) -> np.ndarray:
        """Return each bucket's start offset in ``seeds``, followed by the final end offset."""
        return np.searchsorted(_bucket_of(self.seeds, buckets), np.arange(buckets + 1))

    def _least(self, seed_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        min_values = np.full(len(self.seeds), np.iinfo(values.dtype).max, values.dtype)
        np.minimum.at(min_values, seed_indices, values)
        return min_values


def map_shared_seeds(
    texts: DataFrame,
    seeder: Seeder,
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``function`` over the rows that share a seed with another ``doc_id``.

    ``texts`` has ``doc_id``, ``text_hash`` and a binary ``text``. The function gets the first two,
    the word hashes, and three arrays over the shared seeds: their ascending positions, the smallest
    ``doc_id`` containing each, and its first position in that document. The result is materialized
    and all intermediate data is deleted.
    """
    spark = texts.sparkSession
    path = new_scratch_path(spark, "shared-seeds")
    with scratch_scope(spark), configured(spark, _ZSTD_CONF):
        for chunk in _map_in_chunks(texts, seeder, function, schema):
            chunk.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _map_in_chunks(
    texts: DataFrame,
    seeder: Seeder,
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> Iterator[DataFrame]:
    """Yield the output of :func:`map_shared_seeds`, one chunk of blocks at a time.

    A chunk's blocks are freed when the next is requested, so write each chunk before advancing.
    """
    blocks = map_partition_rows(
        texts.select("doc_id", "text_hash", "text"), _build_blocks, _BLOCK_SCHEMA
    )
    size = (length("words") / WORD_HASH.itemsize).cast("bigint").alias("size")
    blocks_with_ids = blocks.select(
        monotonically_increasing_id().alias("block"), "*", size
    )
    partition_key = pmod(xxhash64("block"), MAX_PASSES)
    stored = MaterializedParts(blocks_with_ids, partition_key, "blocks")
    blocks, (total_words,) = (
        stored.rows.drop("size", "part"),
        stored.rows.agg(F.sum("size")).first(),
    )

    min_buckets = (total_words or 0) // BUCKET_SEEDS + 1
    passes = min(min_buckets, MAX_PASSES)
    buckets = max(
        min_buckets, passes * int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )

    def compute_responses(pass_no: int) -> DataFrame:
        requests = flat_map_rows(
            blocks,
            partial(_build_seed_requests, seeder, buckets, passes, pass_no),
            _MESSAGE_SCHEMA,
        )
        by_bucket = requests.repartition("bucket").sortWithinPartitions("bucket")
        return materialize(
            map_partition_rows(by_bucket, _resolve_seed_requests, _MESSAGE_SCHEMA),
            "answers",
        )

    responses = reduce(DataFrame.union, map(compute_responses, range(passes)))
    response = struct("bucket", "seeds", "holder_ids", "places")
    apply_responses = partial(_apply_seed_responses, seeder, buckets, function)
    for pass_no in range(passes):
        partition_ids = range(pass_no, MAX_PASSES, passes)
        by_block = (
            responses.filter(partition_key.isin(*partition_ids))
            .groupBy("block")
            .agg(collect_list(response))
        )
        joined = stored.rows.filter(col("part").isin(*partition_ids)).join(
            by_block, "block", "left"
        )
        yield flat_map_rows(
            joined.drop("block", "size", "part"), apply_responses, schema
        )
        for partition_id in partition_ids:
            stored.free(partition_id)


def _build_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    def pack_block() -> tuple:
        doc_ids, text_hashes, words = zip(*buffer)
        return doc_ids, text_hashes, list(map(len, words)), b"".join(words)

    buffer, size = [], 0
    for doc_id, text_hash, text in rows:
        buffer.append((doc_id, text_hash, words := word_hashes(text)))
        size += len(words) + _DOCUMENT_OVERHEAD_WORDS
        if size >= BLOCK_WORDS:
            yield pack_block()
            buffer, size = [], 0
    if buffer:
        yield pack_block()


def _unpack_word_hashes(lengths: list[int], words: bytes) -> list[np.ndarray]:
    return np.split(np.frombuffer(words, WORD_HASH), np.cumsum(lengths)[:-1])


def _seed_occurrences(
    seeder: Seeder, doc_ids: list[int], texts: list[np.ndarray]
) -> tuple[list[int], tuple[np.ndarray, ...]]:
    """Return the seed count per text, and the hash, document id and position of every seed."""
    seeds, positions = zip(*map(seeder, texts))
    counts = list(map(len, seeds))
    seed_hashes = np.concatenate(seeds).view(np.uint64) * _HASH_MULTIPLIER
    return counts, (
        seed_hashes,
        np.repeat(doc_ids, counts),
        np.concatenate(positions, dtype=np.int32),
    )


def _bucket_of(seeds: np.ndarray, buckets: int) -> np.ndarray:
    return ((seeds >> 32) * buckets >> 32).view(np.int64)


def _build_seed_requests(
    seeder: Seeder,
    buckets: int,
    passes: int,
    pass_no: int,
    block: int,
    *members: list | bytes,
) -> Iterator[tuple]:
    """Yield a block's distinct seeds and local first occurrences for each bucket in this pass."""
    doc_ids, _, lengths, words = members
    _, occurrences = _seed_occurrences(
        seeder, doc_ids, _unpack_word_hashes(lengths, words)
    )
    pass_indices = np.flatnonzero(
        _bucket_of(occurrences[0], buckets) % passes == pass_no
    )
    first_seen = _FirstOccurrences(*(values[pass_indices] for values in occurrences))
    arrays = first_seen.seeds, first_seen.holder_ids, first_seen.places
    for bucket, (start, end) in enumerate(
        pairwise(first_seen.bounds(buckets).tolist())
    ):
        if start < end:
            yield bucket, block, *(values[start:end].tobytes() for values in arrays)


def _resolve_seed_requests(questions: Iterator[tuple]) -> Iterator[tuple]:
    """Yield first occurrences of each request's seeds that another block has under another id."""
    for bucket, group in groupby(questions, itemgetter(0)):
        _, blocks, *arrays = zip(*group)
        first_seen = _FirstOccurrences(
            *map(np.frombuffer, map(b"".join, arrays), _REQUEST_DTYPES)
        )
        starts = np.cumsum([0, *map(len, arrays[0])]) // first_seen.seeds.itemsize
        shared_indices = np.flatnonzero(
            is_shared := first_seen.is_shared[first_seen.numbers]
        )
        bounds = np.searchsorted(shared_indices, starts)
        seed_indices = first_seen.numbers[shared_indices]
        arrays = first_seen.holder_ids[seed_indices], first_seen.places[seed_indices]
        for block, request_range, (start, end) in zip(
            blocks, pairwise(starts), pairwise(bounds.tolist())
        ):
            if start < end:
                bitmap = np.packbits(is_shared[slice(*request_range)]).tobytes()
                yield bucket, block, bitmap, *(
                    values[start:end].tobytes() for values in arrays
                )


def _apply_seed_responses(
    seeder: Seeder,
    buckets: int,
    function: Callable[..., Iterable[tuple]],
    *block: list | bytes,
) -> Iterator[tuple]:
    """Update local first occurrences, then apply ``function`` to documents with shared seeds."""
    doc_ids, text_hashes, lengths, words, responses = block
    texts = _unpack_word_hashes(lengths, words)
    counts, occurrences = _seed_occurrences(seeder, doc_ids, texts)
    first_seen = _FirstOccurrences(*occurrences)
    positions = occurrences[2]
    if responses:
        bucket_ids, *arrays = zip(*(response.values() for response in responses))
        bitmap, *first_locations = map(
            np.frombuffer, map(b"".join, arrays), _RESPONSE_DTYPES
        )
        set_bits = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        starts = 8 * np.cumsum([0, *map(len, arrays[0])])
        shifts = first_seen.bounds(buckets).take(bucket_ids) - starts[:-1]
        seed_indices = set_bits + np.repeat(
            shifts, np.diff(np.searchsorted(set_bits, starts))
        )
        first_seen.holder_ids[seed_indices], first_seen.places[seed_indices] = (
            first_locations
        )
        first_seen.is_shared[seed_indices] = True
    shared_indices = np.flatnonzero(first_seen.is_shared[first_seen.numbers])
    by_document = np.split(
        shared_indices, np.searchsorted(shared_indices, np.cumsum(counts)[:-1])
    )
    for *document, occurrence_indices in zip(doc_ids, text_hashes, texts, by_document):
        if len(seed_indices := first_seen.numbers[occurrence_indices]):
            first_locations = (
                first_seen.holder_ids[seed_indices],
                first_seen.places[seed_indices],
            )
            yield from function(
                *document, positions[occurrence_indices], *first_locations
            )
