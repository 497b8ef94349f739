"""Exact and near-duplicate document clustering by the Jaccard similarity of shingle sets.

Most documents have too many unique shingles to be similar to any other, and counting a sample of
all shingles is enough to prune them. The rest are deduplicated by shingle set, so that exact
duplicates collapse into one node, and go through the exact similarity join in ``set_join``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.expressions import empty_if_null
from coinloom.llm.set_join import (
    required_overlap,
    find_similar_groups,
    find_similar_pairs,
)
from coinloom.llm.shingles import shingle_set
from coinloom.operators.joins import lookup_join, salted_lookup_join
from coinloom.sources.workspace import materialize

# Ratio of the sampled fraction of shingles to the fraction that a similar document may lack.
_PREFILTER_MARGIN = 4 / 3
_VERSION_KEY = ["doc_id", "text_sha256"]


class SimilarityConfig(NamedTuple):
    """Shingle ``width`` in words, and the Jaccard threshold in ``percent`` to link documents."""

    width: int = 5
    percent: int = 75


class SimilarityGraph(NamedTuple):
    """Graph where ``members`` maps ``doc_id`` to ``node`` and ``pairs`` links similar nodes."""

    members: DataFrame
    pairs: DataFrame


def group_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns only ``doc_id``, ``text_sha256``, ``n_shingles``, ``group`` and ``component_id``.

    A group is a connected component of the similarity graph; the threshold is inclusive.
    ``component_id`` is its smallest non-null id. ``group`` is a number that distinguishes groups
    even with duplicate ids, or null for a document pruned as unique. Text that is null or has no
    words is never linked.
    """
    members_df, sets_df = _build_members_and_sets(docs_df, config)
    components_df = find_similar_groups(sets_df, config.percent)
    group = F.coalesce("component", "node").alias("group")
    grouped_df = materialize(
        sets_df.join(components_df, "node", "left").select(
            "fingerprint", "first_id", group
        )
    )
    component_ids_df = grouped_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = salted_lookup_join(
        grouped_df.drop("first_id"), component_ids_df, ["group"]
    )
    return salted_lookup_join(members_df, labeled_df, ["fingerprint"]).select(
        "doc_id",
        "text_sha256",
        "n_shingles",
        "group",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def link_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarityGraph:
    """Build the full similarity graph. Documents with identical shingle sets share a node.

    A document pruned as having no exact or near duplicate has a null node.
    """
    members_df, sets_df = _build_members_and_sets(docs_df, config)
    doc_nodes_df = salted_lookup_join(
        members_df, sets_df.select("fingerprint", "node"), ["fingerprint"]
    )
    return SimilarityGraph(
        doc_nodes_df.select("doc_id", "node"),
        find_similar_pairs(sets_df, config.percent),
    )


def count_links(graph: SimilarityGraph) -> DataFrame:
    """Return each member's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates and repeated rows each count, without being expanded into pairs. Text that is
    null or has no words has no links.
    """
    node_sizes_df = graph.members.groupBy("node").agg(F.count("*").alias("copies"))
    node_sizes_df = materialize(node_sizes_df.filter(F.col("node").isNotNull()))
    edges_df = graph.pairs.selectExpr("stack(2, a, b, b, a) AS (node, partner)")
    near_df = lookup_join(
        edges_df, node_sizes_df.toDF("partner", "n_links"), "partner", "inner"
    ).drop("partner")
    exact_df = node_sizes_df.select("node", (F.col("copies") - 1).alias("n_links"))
    totals_df = (
        near_df.unionByName(exact_df)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    link_counts_df = salted_lookup_join(graph.members, totals_df, ["node"])
    return link_counts_df.select("doc_id", zero_if_null("n_links").alias("n_links"))


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties are broken by the smallest text hash, then arbitrarily. Rows whose text has no words are
    always kept.
    """
    grouped_df = group_near_duplicates(docs_df, config).filter(
        F.col("group").isNotNull()
    )
    versions_df = materialize(grouped_df.groupBy("group", *_VERSION_KEY).count())
    canonical_df = versions_df.groupBy("group").agg(
        F.min(_dedup_sort_key()).alias("winner")
    )
    flagged_df = salted_lookup_join(versions_df, canonical_df, ["group"]).select(
        *_VERSION_KEY, "count", (_dedup_sort_key() == F.col("winner")).alias("stays")
    )
    affected_df = materialize(flagged_df.filter("count > 1 OR NOT stays"))

    wrapped_df = wrap_columns(
        docs_df, doc_id=F.col("doc_id"), text_sha256=_sha256("text")
    )
    unaffected_df = lookup_join(
        wrapped_df,
        affected_df.select(*_VERSION_KEY),
        _VERSION_KEY,
        "anti",
        nulls_match=True,
    )
    return unwrap_columns(
        unaffected_df.union(
            _deduplicate_versions(
                wrapped_df, affected_df.filter("stays").select(*_VERSION_KEY)
            )
        )
    )


def _build_members_and_sets(
    docs_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints and the distinct shingle sets of duplicate candidates."""
    texts_df = docs_df.select("doc_id", _sha256("text").alias("text_sha256"), "text")
    shingles = shingle_set(texts_df.sparkSession, "text", config.width)
    hashes = F.xxhash64("items").alias("high"), F.xxhash64(F.lit(1), "items").alias(
        "low"
    )
    members_df = materialize(
        texts_df.withColumn("items", shingles).select(
            *_VERSION_KEY,
            F.size("items").cast("bigint").alias("n_shingles"),
            F.struct(*hashes).alias("fingerprint"),
        )
    )

    postings_df = texts_df.select("doc_id", F.explode(shingles).alias("item"))
    non_empty_df = members_df.filter("n_shingles > 0")
    candidates_df = _prefilter_candidates(postings_df, non_empty_df, config.percent)
    representatives_df = materialize(
        salted_lookup_join(
            non_empty_df, candidates_df, ["doc_id"], "semi", nulls_match=True
        )
        .groupBy("fingerprint", *_VERSION_KEY)
        .count()
        .groupBy("fingerprint")
        .agg(F.min(_dedup_sort_key()).alias("first"))
        .select("fingerprint", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    unique_df = lookup_join(
        texts_df,
        representatives_df.filter("count = 1"),
        _VERSION_KEY,
        "inner",
        nulls_match=True,
    )
    node_texts_df = unique_df.union(
        _deduplicate_versions(texts_df, representatives_df.filter("count > 1"))
    )
    sets_df = node_texts_df.select(
        "node", "fingerprint", "doc_id", shingles.alias("items")
    )
    return members_df, materialize(sets_df.withColumnRenamed("doc_id", "first_id"))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *_VERSION_KEY, "count")


def _deduplicate_versions(df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Join each duplicated version to one of its rows. Skip the scan if, as usual, none exist."""
    df = df.limit(0) if duplicates_df.isEmpty() else df
    return lookup_join(
        df, duplicates_df, _VERSION_KEY, "inner", nulls_match=True
    ).dropDuplicates(_VERSION_KEY)


def _prefilter_candidates(
    postings_df: DataFrame, members_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Prune documents with too many unique shingles to reach the similarity threshold.

    Shingles are sampled by hash alone, so their counts are exact. Unsampled shingles are assumed
    to be shared, which can cause false positives but never false negatives. Null and duplicate
    ids are never pruned.
    """
    is_sampled = (
        F.pmod("item", F.lit(1000)) < 10 * (100 - threshold_pct) * _PREFILTER_MARGIN
    )
    unique_counts_df = (
        postings_df.filter(is_sampled)
        .groupBy("item")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    sizes_df = members_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max("n_shingles").alias("size")
    )
    min_overlap = required_overlap(F.col("size"), threshold_pct)
    is_candidate = (F.col("rows") > 1) | (
        F.col("size") - zero_if_null("own") >= min_overlap
    )
    return (
        sizes_df.join(unique_counts_df, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id")
    )


def _sha256(text_col: str) -> Column:
    return F.unhex(F.sha2(empty_if_null(text_col), 256))
