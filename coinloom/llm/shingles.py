"""Convert text to a set of word shingles (n-grams), each represented by a 64-bit hash."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from xxhash import xxh3_64_intdigest

from coinloom.functions import ColumnOrName
from coinloom.llm.batches import map_texts, split_words

_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def shingle_set(spark: SparkSession, text: ColumnOrName, width: int) -> Column:
    """Return the sorted, distinct hashes of all ``width``-word shingles, after ASCII lowercasing.

    Text with fewer words yields a single shingle. Text that is null or has no words yields none.
    """

    def shingle_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(_iter_shingle_sets(texts, width), pa.list_(pa.int64()))
            for texts in batches
        )

    return map_texts(spark, shingle_batches, text, "array<bigint>")


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    shingle_hashes = word_hashes
    for offset in range(1, width):
        shingle_hashes = _mix_bits(shingle_hashes[:-1]) + word_hashes[offset:]

    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(
                shingle_hashes[start : stop - width + 1].view(np.int64)
            )
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            fallback_hashes = (
                [xxh3_64_intdigest(word_hashes[start:stop].tobytes())]
                if stop > start
                else []
            )
            yield np.array(fallback_hashes, np.uint64).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that a shingle's hash depends on word order."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values
