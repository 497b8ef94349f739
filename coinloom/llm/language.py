"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary: a text sample that the compressor can
reference. The language whose dictionary compresses best is predicted (Benedetto et al., 2002).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinloom.llm.batches import map_texts
from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.sampling import SampleLimits, sample_per_label

UNDETERMINED = "und"
DICTIONARY_SAMPLE = SampleLimits(texts=2_000, characters=250_000)
MIN_MARGIN = 0.02

# Compress passage by passage, or a long text would match itself rather than the dictionary.
_PASSAGE_LENGTH = 1_000
# Zstandard stores very short inputs uncompressed. Padding them makes it try the dictionary.
_PADDING = bytes(64)
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_LAZY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 18,
    "search_log": 2,
    "min_match": 5,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


def train_dictionaries(
    examples: DataFrame, limits: SampleLimits = DICTIONARY_SAMPLE, seed: int = 0
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from passages sampled across its texts, up to ``limits``.

    Rows with no language or no letters are ignored, and passages are deduplicated.
    """
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_LENGTH}}}"), 0)
    labelled_df = examples.select(
        F.col("lang").alias("label"), F.explode(passages).alias("text")
    )
    sample = sample_per_label(
        labelled_df.filter(F.col("text").rlike(r"\p{L}")), limits, seed
    )
    passages_by_language = defaultdict(list)
    for language, passage in zip(
        sample["label"].to_pylist(), _normalize_texts(sample["text"]), strict=True
    ):
        passages_by_language[language].append(passage)
    return {
        language: b" ".join(texts) for language, texts in passages_by_language.items()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, its ``margin``, and a ``rejected`` flag for margins below ``min_margin``.

    The margin, from 0 to 1, is the fraction of bytes the best dictionary saves over the runner-up
    or over no dictionary, whichever compresses better. It is low for mixed and unknown languages.
    Ties have a margin of 0 and are broken by compressing the padded text, then by language name.
    Texts that are null or have no letters are labelled ``und`` and rejected, as are all texts if
    there are no dictionaries. Uses only the text column and requires no shuffle.
    """
    spark = documents.sparkSession
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_CompressionClassifier(broadcast_dictionaries.value).judge, batches)

    margin = F.col("guess.margin")
    return unwrap_columns(
        wrap_columns(
            documents,
            guess=map_texts(spark, predict, "text", "language string, margin double"),
        ),
        lang_pred=F.col("guess.language"),
        margin=margin,
        rejected=(margin < min_margin) | (F.col("guess.language") == UNDETERMINED),
    )


class _CompressionClassifier:
    """Per-task language classifier with one compressor per language and a no-dictionary baseline."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._rivals = {
            name: _build_compressor(content) for name, content in dictionaries.items()
        }
        self._unaided = _build_compressor(b"")

    def judge(self, texts: pa.Array) -> pa.Array:
        with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
        result_type = pa.struct({"language": pa.string(), "margin": pa.float64()})
        return pa.array(map(self._winner, _normalize_texts(with_letters)), result_type)

    def _winner(self, text: bytes) -> tuple[str, float]:
        if not text or not self._rivals:
            return UNDETERMINED, 0.0
        passages = [
            text[start : start + _PASSAGE_LENGTH]
            for start in range(0, len(text), _PASSAGE_LENGTH)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(map(len, map(compressor.compress, passages)))

        sizes = {
            name: compressed_size(compressor)
            for name, compressor in self._rivals.items()
        }
        best_size, *other_sizes = sorted(sizes.values())
        candidates = [name for name in sorted(sizes) if sizes[name] == best_size]
        language = candidates[0]
        if len(candidates) > 1:
            language = min(
                candidates,
                key=lambda name: len(self._rivals[name].compress(text + _PADDING)),
            )
        next_best_size = min([compressed_size(self._unaided), *other_sizes])
        return language, max(0.0, 1 - best_size / next_best_size)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Reduce texts to lowercase words, as case, digits and symbols carry little language signal."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM ][^\pL\pM]*", " "
    )
    return normalised.cast(pa.binary()).to_pylist()
