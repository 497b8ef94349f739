"""Corpus token counts and truncation statistics for any context limit.

The corpus is tokenized once and aggregated to one row per distinct length. A corpus of n tokens
has at most about sqrt(2n) distinct lengths, and their suffix sums give every statistic exactly.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.llm.tokenizing import token_count, token_ids
from coinloom.operators.ordering import accumulate, sum_after
from coinloom.sources.workspace import materialize


def length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per ``length`` in tokens, with the number of ``documents`` of that length.

    - ``longer_documents`` and ``longer_tokens`` are the suffix sums over all greater lengths;
    - ``truncated_tokens`` is the corpus size if every text is truncated to this length;
    - ``quantile`` is the fraction of documents that fit this length without truncation;
    - ``total_documents`` and ``total_tokens`` are the same in every row.

    Null and empty texts have length 0. Rows are not deduplicated. Only ``text`` is read.
    """
    ids = token_ids(documents.sparkSession, "text", tokenizer_path)
    lengths = documents.select(token_count(ids).alias("length"))
    counts = materialize(lengths.groupBy("length").agg(F.count("*").alias("documents")))
    tokens = F.col("length") * F.col("documents")
    n_rows, *totals = counts.agg(
        F.count("*"), F.sum("documents"), F.sum(tokens)
    ).first()
    total_documents, total_tokens = (F.lit(total).cast("bigint") for total in totals)

    suffix_sums = accumulate(
        counts,
        [],
        ["length"],
        largest_group=n_rows,
        longer_documents=sum_after("documents"),
        longer_tokens=sum_after(tokens),
    )
    dropped_tokens = F.col("longer_tokens") - F.col("length") * F.col(
        "longer_documents"
    )
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens - dropped_tokens,
            "quantile": (total_documents - F.col("longer_documents")) / total_documents,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``cut_documents`` counts the documents over the limit, and ``truncated_tokens`` is the corpus
    size after truncation. Both are derived from the suffix sums at the first length above the
    limit, and are 0 for an empty corpus.
    """
    suffix_documents = F.col("longer_documents") + F.col("documents")
    suffix_tokens = F.col("longer_tokens") + F.col("length") * F.col("documents")

    def compute_totals(limit: int) -> Column:
        documents, tokens = (
            zero_if_null(F.max(F.when(F.col("length") > limit, suffix_sum)))
            for suffix_sum in (suffix_documents, suffix_tokens)
        )
        retained_tokens = (
            zero_if_null(F.max("total_tokens")) - tokens + limit * documents
        )
        return F.struct(
            F.lit(limit).cast("bigint").alias("context_limit"),
            documents.alias("cut_documents"),
            retained_tokens.alias("truncated_tokens"),
        )

    return _aggregate_to_rows(histogram, [compute_totals(limit) for limit in limits])


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the minimum ``length`` covering each ``share`` of documents; null for an empty corpus."""
    cumulative_documents = F.col("total_documents") - F.col("longer_documents")

    def compute_quantile(quantile: float) -> Column:
        reaches_quantile = cumulative_documents >= F.lit(
            Decimal(str(quantile))
        ) * F.col("total_documents")
        length = F.min(F.when(reaches_quantile, F.col("length")))
        return F.struct(F.lit(float(quantile)).alias("share"), length.alias("length"))

    return _aggregate_to_rows(
        histogram, [compute_quantile(quantile) for quantile in quantiles]
    )


def _aggregate_to_rows(histogram: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    return histogram.agg(F.array(*agg_exprs).alias("answers")).select(
        F.inline("answers")
    )
