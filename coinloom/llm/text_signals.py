"""Per-document text quality signals: word count, symbol count, duplicate lines and n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.expressions import WORD_PATTERN, let, empty_if_null, total, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3


def with_text_signals(
    documents: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Add text quality counts without a shuffle. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by any word trigram that occurs more than once.

    ``base_failed`` flags texts with too few words or too high a proportion of repeated words.
    """
    text = empty_if_null("text")
    tokenized = wrap_columns(documents, text=text, words=words(text))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
    }
    with_signals = unwrap_columns(
        tokenized, **{name: count.cast("bigint") for name, count in signals.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    return with_signals.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words in repeated n-grams, sorting by hash so that duplicates are adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_words = (all_words[start + offset] for offset in range(NGRAM_SIZE))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    starts = F.sequence(F.lit(0), F.size(all_words) - NGRAM_SIZE)
    repeated_starts = let(
        F.sort_array(F.transform(starts, hash_ngram)), _find_repeated_ngram_starts
    )
    return F.when(F.size(all_words) < NGRAM_SIZE, 0).otherwise(
        let(repeated_starts, _count_covered_words)
    )


def _find_repeated_ngram_starts(phrases: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            F.get(phrases, index + offset)["hash"] for offset in (-1, 1)
        )
        return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

    return F.sort_array(F.filter(phrases, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(NGRAM_SIZE)
        ),
    )
    return total(new_word_counts)
