"""Exact Jaccard similarity self-join using the size-aware algorithm (Deng, Tao and Li, 2018).

With each set's items sorted by ascending frequency, two similar sets share at least two prefix
items. Sets with short prefixes generate candidates by enumerating all two-item prefix subsets.
Sets with long prefixes scan the posting lists that could contain the first shared item. The
boundary between the two strategies minimises estimated cost, and every candidate pair is verified.

Items that occur in exactly the same sets, such as the shingles of a copied passage, are first
merged into weighted items. This preserves every overlap and greatly reduces shuffle volume.

The input has one row per distinct set: a unique ``node`` and its distinct ``items``.
"""

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinloom.functions import evaluate_once
from coinloom.functions.draws import uniform_hash
from coinloom.llm.expressions import prefix_scan, total
from coinloom.operators.components import connected_components
from coinloom.operators.joins import lookup_join, skew_join, salted_lookup_join
from coinloom.operators.rows import largest
from coinloom.sources.workspace import materialize

SUBSET_SIZE = 2

# Shuffling and grouping one subset costs about as much as reading this many posting list entries.
_SUBSET_COST = 20
# Candidates sampled per posting list in the pass after the pivot pass, and the growth per pass.
_FIRST_TRIES = 256
_CANDIDATE_GROWTH_FACTOR = 16


def required_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of items a set of this size must share with a similar set."""
    if not 50 < percent <= 100:
        raise ValueError("The similarity must be above 50 and at most 100 percent.")
    return F.ceil(size.cast("bigint") * percent / 100).cast("int")


def find_similar_pairs(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return all pairs ``a < b`` at least ``percent`` similar, with ``overlap`` and ``union`` sizes.

    The output is quadratic in the size of a cluster of similar sets, unlike ``find_similar_groups``.
    ``boundary`` overrides the maximum prefix length to enumerate and never changes the result.
    """
    profiles = materialize(profile_sets(sets, percent))
    entries = _build_index_entries(profiles, percent, boundary)
    singleton_entries = entries.withColumns(
        {"component": F.col("node"), "stray": F.lit(True)}
    )
    return _verified(_generate_candidate_pairs(singleton_entries), profiles, percent)


def find_similar_groups(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one similar set.

    The result matches clustering the output of ``find_similar_pairs``, but redundant edges within a
    component are skipped. Each set is first compared only with the best pivot of its posting lists,
    which connects a cluster of any size in linear time. Sets still in another component are then
    compared with growing samples of each list, and finally with all its members.
    """
    profiles = materialize(profile_sets(sets, percent))
    entries = _build_index_entries(profiles, percent, boundary)

    def find_edges(pairs: DataFrame) -> DataFrame:
        return materialize(_verified(pairs, profiles, percent).select("a", "b"))

    active_entries = _filter_cross_component_entries(
        entries.withColumn("component", F.col("node"))
    )
    edges = find_edges(_generate_pivot_pairs(active_entries))
    sample_size = _FIRST_TRIES
    while True:
        components = materialize(connected_components(edges))
        labelled = lookup_join(
            active_entries.select(*entries.columns), components, "node"
        )
        active_entries = _filter_cross_component_entries(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        max_list_size = largest(active_entries.filter("stray"), "members")
        if max_list_size <= sample_size:
            break
        sample_filter = uniform_hash(0, "node") * F.col("members") < sample_size
        edges = edges.union(
            find_edges(_generate_candidate_pairs(active_entries, sample_filter))
        )
        sample_size *= _CANDIDATE_GROWTH_FACTOR

    if not max_list_size:
        return components
    remaining_edges = find_edges(_generate_candidate_pairs(active_entries))
    return (
        components
        if remaining_edges.isEmpty()
        else connected_components(edges.union(remaining_edges))
    )


def profile_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``size`` and ``shared`` item weights of each set that could have a match.

    ``prefix`` lists the rarest shared items, each with the number of sets that contain it
    (``holders``) and the total weight from that item to the end of the set (``remaining``).
    """
    postings = sets.select(
        "node", F.size("items").alias("size"), F.explode("items").alias("item")
    )
    shared_postings = salted_lookup_join(
        postings, materialize(_merge_equivalent_items(postings)), ["item"], "inner"
    )
    item_structs = F.collect_list(F.struct("holders", "head", "item", "weight"))
    ranked = shared_postings.groupBy("node", "size").agg(
        F.sort_array(item_structs, asc=False).alias("items"),
        F.sum("weight").alias("weight"),
    )

    def to_prefix_item(item: Column, suffix_weight: Column) -> Column:
        return item.dropFields("head", "weight").withField("remaining", suffix_weight)

    min_overlap = required_overlap(F.col("size"), percent)
    suffix_weights = prefix_scan(F.col("items.weight"), operator.add)
    rarest_first = F.reverse(F.zip_with("items", suffix_weights, to_prefix_item))
    prefix = F.filter(
        rarest_first, lambda item: item["remaining"] + SUBSET_SIZE > min_overlap
    )
    return ranked.filter(
        F.col("weight") >= F.greatest(min_overlap, F.lit(SUBSET_SIZE))
    ).select(
        "node",
        "size",
        F.map_from_arrays("items.item", "items.weight").alias("shared"),
        prefix.alias("prefix"),
    )


def _merge_equivalent_items(postings: DataFrame) -> DataFrame:
    """Merge items that occur in exactly the same two or more sets into weighted representatives.

    Each group's ``head`` stays a separate item, so the group can still form a two-item subset.
    """
    fingerprint = F.min("node").alias("first_holder"), F.bit_xor(
        F.xxhash64("node")
    ).alias("company")
    item_stats = postings.groupBy("item").agg(
        F.count("*").alias("holders"), *fingerprint
    )
    groups = item_stats.filter("holders > 1").groupBy(
        "holders", "first_holder", "company"
    )
    group_stats = groups.agg(
        F.min("item").alias("head"),
        F.max("item").alias("tail"),
        F.count("*").alias("n"),
    )
    weighted_items = group_stats.selectExpr(
        "holders", "head", "stack(2, head, 1L, tail, n - 1) AS (item, weight)"
    )
    return weighted_items.filter("weight > 0")


def cheapest_boundary(profiles: DataFrame) -> int:
    """Return the prefix length cutoff where subset enumeration saves most over list scans, or 0.

    A scan reads the posting lists of all prefix items but the last. A subset has a fixed cost, plus
    collisions with sets that contain both items by chance. Collects one value per prefix length.
    """
    length = F.size("prefix")
    frequencies = F.col("prefix.holders")
    sum_of_squares = total(F.transform(frequencies, lambda count: count**2), "double")
    expected_collisions = (
        (total(frequencies) ** 2 - sum_of_squares) / 2 / max(1, profiles.count())
    )
    scan_cost = total(F.slice(frequencies, 1, length - 1))
    saving = scan_cost - (
        _SUBSET_COST * (length / 2) * (length - 1) + expected_collisions
    )
    savings = [(0, 0.0), *sorted(profiles.groupBy(length).agg(F.sum(saving)).collect())]
    cumulative_savings = list(accumulate(amount for _, amount in savings))
    return savings[cumulative_savings.index(max(cumulative_savings))][0]


def _build_index_entries(
    profiles: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Build an inverted index with one row per set and posting ``list`` (a prefix item or subset).

    Two entries in a list are compared if at least one is a probe (``seeks``). Small sets appear in
    item lists only so that large sets can find them. ``reach`` is the maximum size of a set that
    could be similar if the two share nothing rarer than this item or subset.
    """
    boundary = cheapest_boundary(profiles) if boundary is None else boundary
    is_small = F.size("prefix") <= boundary
    classified = profiles.withColumns(
        {
            "large": ~is_small,
            "partners": F.when(is_small, F.col("prefix.item")).otherwise(F.array()),
        }
    )
    prefix_items = classified.select(
        "*", F.posexplode("prefix").alias("position", "own")
    )

    def make_entry(list_key: Column, is_probe: Column, max_overlap: Column) -> Column:
        max_match_size = F.floor(max_overlap * (100 + percent) / percent) - F.col(
            "size"
        )
        return F.struct(
            list_key.alias("list"),
            is_probe.alias("seeks"),
            max_match_size.alias("reach"),
        )

    item = F.col("own.item")
    suffix_weight = F.col("own.remaining")
    subset_entries = F.transform(
        F.slice("partners", 1, F.col("position")),
        lambda earlier_item: make_entry(
            F.xxhash64(earlier_item, item), F.lit(True), suffix_weight + 1
        ),
    )
    entry_structs = F.array_append(
        subset_entries, make_entry(item, F.col("large"), suffix_weight)
    )
    entries = prefix_items.select("node", "size", F.inline(entry_structs))
    return entries.filter(F.col("reach") >= required_overlap(F.col("size"), percent))


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries of posting lists that could still connect two components.

    A list's ``pivot`` is the entry with the most size slack (``reach - size``) in its largest
    component. ``stray`` flags entries of other components, and ``members`` is the list length.
    """
    size_slack = (F.col("reach") - F.col("size")).alias("promise")
    component_stats = entries.groupBy("list", "component").agg(
        F.count("*").alias("members"),
        F.max(F.struct(size_slack, "node", "size", "reach")).alias("pivot"),
        F.bool_or("seeks").alias("sought"),
        F.min("size").alias("smallest"),
    )
    list_stats = component_stats.groupBy("list").agg(
        F.sum("members").alias("members"),
        F.max(F.struct("members", "pivot", "component")).alias("leader"),
        (F.bool_or("sought") & (F.count("*") > 1)).alias("open"),
        F.min("smallest").alias("smallest"),
    )
    list_stats = materialize(list_stats.filter("open").drop("open"))
    return materialize(
        lookup_join(
            entries,
            list_stats,
            "list",
            "inner",
            where=F.col("reach") >= F.col("smallest"),
        ).select(
            *entries.columns,
            "members",
            "leader.pivot",
            (F.col("component") != F.col("leader.component")).alias("stray"),
        )
    )


def _passes_size_filter(other: str) -> Column:
    return (F.col("size") <= F.col(f"{other}.reach")) & (
        F.col(f"{other}.size") <= F.col("reach")
    )


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set flagged ``stray`` with the pivot it co-occurs with in the most posting lists."""
    candidates = entries.filter(F.col("stray") & _passes_size_filter("pivot"))
    counts = candidates.groupBy("node", F.col("pivot.node").alias("other")).count()
    best_pivots = counts.groupBy("node").agg(
        F.max_by("other", F.struct("count", "other")).alias("other")
    )
    return best_pivots.select(*_canonical_pair("node", "other")).distinct()


def _generate_candidate_pairs(
    entries: DataFrame, sample_filter: Column | str = "true"
) -> DataFrame:
    """Pair entries flagged ``stray`` with the sampled members of their posting lists.

    Only cross-component pairs that pass the size filter are returned.
    """
    other_entry = F.struct("node", "size", "reach", "component", "seeks").alias("other")
    unmerged_entries = entries.filter("stray").select("list", other_entry)
    join_condition = (
        (F.col("component") != F.col("other.component"))
        & (~F.col("stray") | (F.col("node") < F.col("other.node")))
        & (F.col("seeks") | F.col("other.seeks"))
        & _passes_size_filter("other")
    )
    candidates = skew_join(
        entries.filter(sample_filter), unmerged_entries, ["list"], join_condition
    )
    return candidates.select(*_canonical_pair("node", "other.node")).distinct()


def _canonical_pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def _verified(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    pairs = materialize(pairs)
    for side in ("a", "b"):
        side_profiles = profiles.select("node", "size", "shared").toDF(
            side, f"size_{side}", f"shared_{side}"
        )
        pairs = salted_lookup_join(pairs, side_profiles, [side], "inner")
    overlap = total(
        F.map_values(F.map_zip_with("shared_a", "shared_b", _intersection_weight))
    )
    pair_overlaps = pairs.select(
        "a", "b", "size_a", "size_b", evaluate_once(overlap).alias("overlap")
    )
    union_size = F.col("size_a") - F.col("overlap") + F.col("size_b")
    similar_pairs = pair_overlaps.filter(100 * F.col("overlap") >= percent * union_size)
    return similar_pairs.select("a", "b", "overlap", union_size.alias("union"))


def _intersection_weight(_: Column, one: Column, other: Column) -> Column:
    return F.when(one == other, one).otherwise(0)
