"""Size-bounded Arrow batching and whitespace tokenization for Python text UDFs."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coinloom.functions import ColumnOrName

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def map_texts(
    spark: SparkSession,
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    text: ColumnOrName,
    kind: str,
) -> Column:
    """Apply ``function`` to a task's ``chunks`` to get one value of SQL type ``kind`` per text.

    Spark's default Arrow batches of text use hundreds of megabytes of executor off-heap memory, so
    this sets the batch size unless the session already configures it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES * 7 // 8)

    @F.arrow_udf(kind)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(chunks(batches))
        pa.default_memory_pool().release_unused()

    return process_batches(F.make_valid_utf8(text))


def chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts in order, about ``CHUNK_BYTES`` at a time. Nulls become empty strings."""
    for texts in batches:
        end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices, len(texts)]):
            yield texts[start:stop].fill_null("")


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and encode, so expensive work can run once per distinct word."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand segment offsets into the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
