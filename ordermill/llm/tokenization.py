"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from ordermill.llm.tasks import apply_batch_udf

TOKEN_ID = np.dtype("<u4")

# A worker clears its word cache once it exceeds this size (about a million words).
MEMO_BYTES = 32 * 2**20
_WORDS_PER_CALL = 2000
_ENCODED_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})

_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,;:!?](?<=[a-z].)")
# UTF-8 lead bytes of the combining accents that can attach to an ASCII letter.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")
_PROBE_TEXT = "Two  Words,\nand\tMORE. (It's 42!) "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    ``by_word`` declares that the tokenizer ignores case and whitespace and never merges a letter
    with following punctuation. A worker can then encode each distinct word once and cache the
    result, which is many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercase word BPE vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=1, by_word=True)


def token_ids(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Encode ``text`` as packed little-endian uint32 token ids, followed by the end-of-document id.

    Null text yields only that id. The tokenizer is broadcast, so executors do not need the file.
    """
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = [_PROBE_TEXT.encode()]
    by_word = vocabulary.by_word
    if by_word and _encode_by_word(tokenizer, [], probe) != _encode_whole(
        tokenizer, probe
    ):
        raise ValueError(f"{vocabulary.path} cannot be applied word by word")
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, []))
    end_token = np.array(vocabulary.end_id, TOKEN_ID).tobytes()

    def encode(texts: list[bytes]) -> list[bytes]:
        worker_tokenizer, cache = broadcast_state.value
        encoded = (
            _encode_by_word(worker_tokenizer, cache, texts)
            if by_word
            else _encode_whole(worker_tokenizer, texts)
        )
        return [ids + end_token for ids in encoded]

    text = make_valid_utf8(coalesce("text", lit("")))
    return apply_batch_udf(encode, "binary", text.cast("binary"))


def _encode_whole(tokenizer: Tokenizer, texts: list[bytes]) -> list[bytes]:
    encodings = (
        tokenizer.encode(text.decode(), add_special_tokens=False) for text in texts
    )
    return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


def _encode_by_word(
    tokenizer: Tokenizer, cache: list, texts: list[bytes]
) -> list[bytes]:
    """Return the same ids as :func:`_encode_whole` by concatenating cached per-word encodings."""
    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    protected_sequences = [*_ACCENT_LEAD_BYTES, *map(bytes.lower, special_tokens)]
    normalized = pa.array(
        [_normalize_text(text, protected_sequences) for text in texts], pa.string()
    )
    words = pc.ascii_split_whitespace(normalized)
    dict_encoded = words.flatten().dictionary_encode()
    ids_per_word = _encode_words_cached(tokenizer, cache, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
    ).to_pylist()


def _encode_words_cached(
    tokenizer: Tokenizer, cache: list[pa.RecordBatch], words: pa.Array
) -> pa.Array:
    """Look up the token ids of distinct words, encoding and caching any cache misses."""
    if sum(batch.nbytes for batch in cache) > MEMO_BYTES:
        cache.clear()
    lookup = pa.Table.from_batches(cache, _ENCODED_SCHEMA)
    lookup = lookup.filter(pc.is_in(lookup["word"], words))
    misses = words.filter(pc.invert(pc.is_in(words, lookup["word"])))
    if len(misses):
        chunks = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        cache.append(
            pa.concat_batches([_encode_words(tokenizer, chunk) for chunk in chunks])
        )
        lookup = pa.concat_tables([lookup, pa.table(cache[-1])])
    return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.RecordBatch:
    encoding = tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = (
        np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        * TOKEN_ID.itemsize
    )
    buffers = map(
        pa.py_buffer, (offsets.astype(np.int32), np.array(encoding.ids, TOKEN_ID))
    )
    ids = pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
    return pa.record_batch([words, ids], schema=_ENCODED_SCHEMA)


def _normalize_text(text: bytes, protected_sequences: list[bytes]) -> bytes:
    """Lowercase ASCII letters and split trailing punctuation from words.

    The text is returned unchanged if that could alter a combining accent or special token.
    """
    lowered = text.lower()
    if any(sequence in lowered for sequence in protected_sequences):
        return text
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", lowered)
