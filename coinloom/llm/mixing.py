"""Source mixing by target weight, with support for documents that belong to multiple sources.

Document sizes are aggregated by membership pattern, and a network flow over those totals allocates
an amount to each pattern. Each allocation splits into full passes and a remainder, which is filled
by sampling documents in seeded hash order. Computing the sample never shuffles the text.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.quotas import Source, compute_capped_targets, allocate_tokens
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_before
from coinloom.sources.tables import literal_table
from coinloom.sources.workspace import materialize

MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_BUCKET_DOCUMENTS = 256


class Mixture(NamedTuple):
    """Mixing result: ``documents`` with a ``copies`` column, and a ``sources`` summary.

    Each summary row has the ``source``, its ``source_size``, ``target`` and ``routed`` size.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column,
    sources: Column,
    identity: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> Mixture:
    """Compute each document's number of copies in a mix of ``share`` times the corpus size.

    ``sources`` is the array of a document's sources, and ``identity`` is its sampling key.
    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    sorted by code point, nulls last. A source without a weight gets no allocation. Each copy counts
    towards one of the document's sources, chosen to minimise repetition.

    Documents are sampled whole and at most ``max_repeats`` times, so a pattern deviates from its
    allocation by at most half a document. Documents with no sources, or a null or non-positive
    size, get no copies. Rows with the same identity are sampled together. The result is independent
    of partitioning. Raises ``ValueError`` for more than ``MAX_PATTERNS`` membership patterns.
    """
    spark = documents.sparkSession
    keyed_df = wrap_columns(
        documents,
        pattern=F.to_json(
            F.sort_array(F.array_distinct(F.coalesce(sources, F.array())))
        ),
        size=F.greatest(size, F.lit(0)).cast("bigint"),
        draw=F.xxhash64(F.lit(seed), identity),
    )
    candidates = materialize(keyed_df.select("pattern", "size", "draw"))
    totals = _collect_pattern_totals(candidates)
    supply = {tuple(json.loads(pattern)): amount for pattern, amount, _ in totals}

    sizes = Counter()
    for pattern, amount in supply.items():
        sizes.update(dict.fromkeys(pattern, amount))
    names = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, share * sum(supply.values()), max_repeats
    )
    flows = allocate_tokens(
        supply, {name: round(targets[name]) for name in names}, max_repeats
    )

    allocations = Counter()
    for flow in flows.values():
        allocations.update(flow)
    plan = [
        (
            key,
            *divmod(allocations[pattern], amount or 1),
            1 + n_rows // _BUCKET_DOCUMENTS,
        )
        for (key, amount, n_rows), pattern in zip(totals, supply, strict=True)
    ]
    report = [(name, sizes[name], targets[name], flows[name].total()) for name in names]
    return Mixture(
        _with_copies(keyed_df, candidates, plan),
        literal_table(
            spark, report, "source string, source_size long, target double, routed long"
        ),
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_df = documents.filter(F.col("copies") > 0)
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _collect_pattern_totals(candidates: DataFrame) -> list[tuple[str, int, int]]:
    totals = (
        candidates.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_PATTERNS + 1)
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"More than {MAX_PATTERNS} combinations of sources; use coarser sources."
        )
    return sorted(map(tuple, totals))


def _with_copies(
    keyed_df: DataFrame, candidates: DataFrame, plan: Sequence[tuple]
) -> DataFrame:
    """Add ``copies``, filling each pattern's remainder from small hash buckets in bucket order."""
    schema = "pattern string, passes int, remainder long, buckets long"
    plan_df = literal_table(candidates.sparkSession, plan, schema)
    bucket = F.pmod("draw", F.col("buckets"))
    bucketed_df = lookup_join(
        candidates.filter("size > 0"), plan_df, "pattern", "inner"
    ).withColumn("bucket", bucket)

    running_totals = accumulate(
        bucketed_df.groupBy(*plan_df.columns, "bucket").agg(
            F.sum("size").alias("size")
        ),
        ["pattern"],
        ["bucket"],
        largest_group=max((n_buckets for *_, n_buckets in plan), default=0),
        before=sum_before("size"),
    ).withColumn("gap", F.col("remainder") - F.col("before"))
    partial_buckets = running_totals.filter("gap >= 0 AND gap < size")
    bucket_gaps = materialize(partial_buckets.select("pattern", "bucket", "gap"))
    cutoffs = _sample_partial_buckets(
        lookup_join(bucketed_df, bucket_gaps, ["pattern", "bucket"], "inner")
    )

    has_extra_copy = (bucket < F.col("bucket")) | (
        (bucket == F.col("bucket")) & F.array_contains("chosen", F.col("draw"))
    )
    copies = F.when(
        F.col("size") > 0, F.col("passes") + has_extra_copy.cast("int")
    ).otherwise(0)
    return unwrap_columns(
        lookup_join(keyed_df, materialize(cutoffs), "pattern"), copies=copies
    )


def _sample_partial_buckets(bucket_rows: DataFrame) -> DataFrame:
    """Return the sampling hashes ``chosen`` from each partially sampled bucket.

    Greedily select all that fit in hash order, then the smallest skipped one if it lowers the error.
    """
    keys = ["pattern", "passes", "buckets", "bucket", "gap"]
    candidates = bucket_rows.groupBy(*keys, "draw").agg(F.sum("size").alias("size"))
    sorted_candidates = F.sort_array(F.collect_list(F.struct("draw", "size"))).alias(
        "lots"
    )

    def make_state(gap: Column, chosen: Column, min_skipped: Column) -> Column:
        return F.struct(
            gap.alias("gap"), chosen.alias("chosen"), min_skipped.alias("spare")
        )

    def merge(acc: Column, item: Column) -> Column:
        gap = acc["gap"]
        chosen = acc["chosen"]
        min_skipped = acc["spare"]
        selected = make_state(
            gap - item["size"], F.array_append(chosen, item["draw"]), min_skipped
        )
        skipped = make_state(
            gap, chosen, F.least(min_skipped, F.array(item["size"], item["draw"]))
        )
        return F.when(item["size"] <= gap, selected).otherwise(skipped)

    def finish(acc: Column) -> Column:
        with_overshoot = F.array_append(acc["chosen"], acc["spare"][1])
        return F.when(acc["spare"][0] < 2 * acc["gap"], with_overshoot).otherwise(
            acc["chosen"]
        )

    initial = make_state(
        F.col("gap"), F.array().cast("array<long>"), F.lit(None).cast("array<long>")
    )
    chosen = F.aggregate("lots", initial, merge, finish).alias("chosen")
    return candidates.groupBy(*keys).agg(sorted_candidates).select(*keys, chosen)
