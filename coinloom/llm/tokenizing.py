"""Encode text with a pretrained tokenizer in the JSON format of the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinloom.functions import ColumnOrName
from coinloom.llm.batches import map_texts, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 800_000
_MAX_CACHED_WORD_LENGTH = 24
_WORDS_PER_CALL = 500
_SEPARATOR = "\x01"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PROBE_TEXT = (
    " It's  a Text,\twith 12\n\nKINDS of\r\nspacing. Stops: one; É!? (x_y) z_ . "
)


def token_ids(
    spark: SparkSession, text: ColumnOrName, tokenizer_path: str | None = None
) -> Column:
    """Return token IDs packed as ``TOKEN_TYPE`` bytes, adding no special tokens; empty for null.

    ``tokenizer_path`` is a file on the driver, which is loaded and broadcast to the executors. It
    defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    # Python workers reuse broadcast values, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((Tokenizer.from_file(str(path)), {}))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return map(Encoder(*broadcast_state.value).encode, batches)

    return map_texts(spark, encode_batches, text, "binary")


def token_count(ids: ColumnOrName) -> Column:
    """Return the number of tokens in the binary output of ``token_ids``."""
    return (F.octet_length(ids) / TOKEN_TYPE.itemsize).cast("bigint")


class Encoder:
    """Encodes batches of texts.

    A tokenizer that ignores whitespace and case gives a word the same IDs in any context. Each
    word is then encoded once and cached, which is several times faster. Other tokenizers, detected
    with a probe text, fall back to encoding full texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, word_cache: dict[str, bytes] | None = None
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = {} if word_cache is None else word_cache
        self._divider = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text as bytes."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.distinct)
        ).dictionary_encode()
        ids = self._ids_of_words(
            parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        stem_ids, suffix_ids = (
            ids.take(indices) for indices in np.split(parts.indices.to_numpy(), 2)
        )
        per_word = pc.binary_join_element_wise(stem_ids, suffix_ids, b"").take(
            words.codes
        )
        per_text = pa.ListArray.from_arrays(words.bounds.astype(np.int32), per_word)
        return pc.binary_join(per_text, b"")

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE).tobytes()

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        ids = pa.array(list(map(self._known.get, words)), pa.binary())
        cache_misses = ids.is_null()
        new_words = [words[index] for index in np.flatnonzero(cache_misses).tolist()]
        new_ids = list(self._encode_words(new_words))
        # Frequent words appear early, so a full cache needs no eviction.
        free_slots = _WORD_CACHE_SIZE - len(self._known)
        new_entries = zip(new_words, new_ids, strict=True)
        self._known.update(
            islice(
                (
                    entry
                    for entry in new_entries
                    if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
                ),
                free_slots,
            )
        )
        return pc.replace_with_mask(ids, cache_misses, pa.array(new_ids, pa.binary()))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches and split on the separator ID, or one by one if it is ambiguous."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._ids(f" {_SEPARATOR} ".join(batch))
            separator_positions = np.flatnonzero(
                np.isin(np.frombuffer(ids, TOKEN_TYPE), self._divider)
            )
            if len(self._divider) == 1 and len(separator_positions) == len(batch) - 1:
                byte_width = TOKEN_TYPE.itemsize
                bounds = pairwise(
                    [
                        -byte_width,
                        *(separator_positions * byte_width).tolist(),
                        len(ids),
                    ]
                )
                yield from [ids[left + byte_width : right] for left, right in bounds]
            else:
                yield from map(self._ids, batch)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split plain words into a lowercase stem and trailing punctuation, leaving others unchanged.

    For example, ``Word`` and ``word?!`` have the same stem.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    combined_length = pc.add(pc.binary_length(stems), pc.binary_length(suffixes))
    is_plain = pc.equal(combined_length, pc.binary_length(words))
    return [
        pc.if_else(is_plain, pc.utf8_lower(stems), words),
        pc.if_else(is_plain, suffixes, ""),
    ]
