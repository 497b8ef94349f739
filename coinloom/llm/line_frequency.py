"""Boilerplate removal: drop lines that appear in many documents from the same host.

Lines are counted by hash to avoid shuffling text. All counts use aggregations, so partial
aggregation within each task limits skew from frequent lines and large hosts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.llm.carrying import carried, unwrap_columns, wrap_columns
from coinloom.llm.expressions import WORD_PATTERN, let, empty_if_null, total
from coinloom.operators.joins import lookup_join, salted_lookup_join
from coinloom.sources.workspace import materialize

_DOCUMENT_KEY = ["doc_id", "digest"]
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class LineLimits(NamedTuple):
    """Thresholds for detecting boilerplate lines and depleted documents.

    A line is boilerplate if it appears in more than ``min_documents`` of its host's documents and
    also exceeds either ``max_share`` of them or ``max_documents``. A document is depleted if it
    loses more than ``max_loss`` of its characters or keeps fewer than ``min_characters``.
    """

    max_share: float = 0.01
    min_documents: int = 3
    max_documents: int = 100
    max_loss: float = 0.5
    min_characters: int = 100


def remove_frequent_lines(
    documents: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines``, ``removed_chars`` and ``depleted``.

    Case, whitespace and numbers are normalised before lines are compared. Blank lines and lines
    exactly at the threshold are kept. Rows with the same id, host and text count as one document,
    and each receives the result. Documents with a null host are grouped as one host. A null or
    empty text gives an empty ``clean_text`` and is depleted.
    """
    text = empty_if_null("text")
    key_cols = {"doc_id": F.col("doc_id"), "digest": F.xxhash64(host_col, text)}
    lines = materialize(
        _hash_lines(
            wrap_columns(documents, **key_cols, host=F.col(host_col), text=text)
        )
    )
    frequent_lines = materialize(_find_frequent_lines(lines, limits))
    removals = (
        lookup_join(lines, frequent_lines, ["host", "line"], "semi", nulls_match=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("position", "characters")).alias("removed"))
    )

    keyed_df = wrap_columns(documents, **key_cols, characters=F.length(text))
    joined_df = salted_lookup_join(keyed_df, removals, _DOCUMENT_KEY, nulls_match=True)
    removed = F.coalesce("removed", F.array())
    removed_chars = total(removed["characters"])
    return unwrap_columns(
        joined_df,
        clean_text=_remove_lines(empty_if_null(carried("text")), removed["position"]),
        removed_lines=F.size(removed).cast("bigint"),
        removed_chars=removed_chars,
        depleted=(removed_chars > limits.max_loss * F.col("characters"))
        | (F.col("characters") - removed_chars < limits.min_characters),
    )


def _hash_lines(documents: DataFrame) -> DataFrame:
    lines = documents.select(
        *_DOCUMENT_KEY,
        "host",
        F.posexplode(F.split("text", "\n")).alias("position", "content"),
    )
    trimmed = F.trim(F.regexp_replace("content", _IRREGULAR_WHITESPACE, " "))
    normalised = F.lower(F.regexp_replace(trimmed, "[0-9]+", "0"))
    return lines.filter(F.col("content").rlike(WORD_PATTERN)).select(
        *_DOCUMENT_KEY,
        "host",
        "position",
        F.length("content").alias("characters"),
        F.xxhash64(normalised).alias("line"),
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    document_count = F.count_distinct(F.struct(*_DOCUMENT_KEY))
    host_counts = materialize(
        lines.groupBy("host").agg(document_count.alias("host_documents"))
    )
    line_counts = lines.groupBy("host", "line").agg(document_count.alias("documents"))
    candidates = line_counts.filter(F.col("documents") > limits.min_documents)
    threshold = F.least(
        limits.max_share * F.col("host_documents"), F.lit(limits.max_documents)
    )
    joined_df = lookup_join(candidates, host_counts, "host", "inner", nulls_match=True)
    return joined_df.filter(F.col("documents") > threshold).select("host", "line")


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)
