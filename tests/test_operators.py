"""Tests that skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinloom.operators.components import connected_components
from coinloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_on,
    lookup_join,
    skew_join,
)
from coinloom.operators.ordering import (
    accumulate,
    max_before,
    min_after,
    sort_balanced,
    sum_after,
    sum_before,
)
from coinloom.operators.selection import exact_quantiles
from coinloom.plans.exports.by_volume import sort_desc
from coinloom.sources.tables import literal_table
from tests.building import make_record, write_tables
from tests.comparing import assert_same_rows, collect_rows, to_pandas


def create_skewed_df(session, num_rows=3_000):
    """Create a DataFrame with 50% zero keys, 10% null keys and many duplicate or null values."""
    return session.range(num_rows, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 != 0 THEN id % 997 END AS key",
        "double(nullif(hash(id) % 40, 7)) / 8 AS value",
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_standard_join(large_scale, how, nulls_match):
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")]
    fact_df = create_skewed_df(large_scale)
    lookup_df = literal_table(large_scale, lookup_rows, "key bigint, tag string")
    expected = collect_rows(
        join_on(fact_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    )
    assert_same_rows(
        collect_rows(
            lookup_join(fact_df, lookup_df, "key", how, nulls_match=nulls_match)
        ),
        expected,
    )


def test_salted_lookup_distributes_hot_key_across_partitions(large_scale):
    fact_df = create_skewed_df(large_scale, 100_000)
    lookup_df = large_scale.range(997).toDF("key")
    salted_df = lookup_join(fact_df, lookup_df, "key")
    unsalted_df = fact_df.join(lookup_df, "key")
    assert (
        get_max_partition_fraction(salted_df)
        < 1 / 3
        < get_max_partition_fraction(unsalted_df)
    )


def test_salted_lookup_distributes_hot_key_from_single_input_partition(large_scale):
    fact_df = large_scale.range(100_000, numPartitions=1).selectExpr("id", "0L AS key")
    assert (
        get_max_partition_fraction(
            lookup_join(fact_df, large_scale.range(9).toDF("key"), "key")
        )
        < 1 / 3
    )


def test_large_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    spark.range(50_000).selectExpr("repeat('x', 10000) AS text").write.parquet(
        f"{tmp_path}/table"
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet")) < 2**20
    assert not fits_broadcast(spark.read.parquet(f"{tmp_path}/table"))


def test_skew_join_returns_each_pair_once_when_both_sides_are_skewed(large_scale):
    left_df = create_skewed_df(large_scale, 2_000).drop("value")
    right_df = left_df.withColumnRenamed("id", "other")
    condition = F.expr("abs(id - other) <= 4")
    expected = collect_rows(
        join_on(left_df, right_df, ["key"], "inner", where=condition)
    )
    assert_same_rows(
        collect_rows(skew_join(left_df, right_df, ["key"], condition)), expected
    )


def test_string_length_counts_toward_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    short_df, long_df = (
        session.range(20).selectExpr(f"repeat(string(id), {n}) AS x") for n in (1, 999)
    )
    assert fits_broadcast(short_df) and not fits_broadcast(long_df)


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_partitioned_running_aggregates_match_window_functions(large_scale, keys):
    df = create_skewed_df(large_scale)
    window = Window.partitionBy(*keys).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        *(
            F.coalesce(F.sum("value").over(frame), F.lit(0))
            for frame in (preceding, following)
        ),
        F.max("value").over(preceding),
        F.min("value").over(following),
    )
    agg_funcs = (sum_before, sum_after, max_before, min_after)
    aggregates = {func.__name__: func("value") for func in agg_funcs}
    assert_same_rows(
        collect_rows(accumulate(df, keys, ["id"], **aggregates)),
        collect_rows(expected_df),
    )


def test_balanced_sort_splits_duplicate_keys_across_partitions(large_scale):
    sorted_df = sort_balanced(
        create_skewed_df(large_scale).select("key").dropna(), [F.asc("key")]
    )
    assert get_max_partition_fraction(sorted_df) < 1 / 4
    assert all(left <= right for left, right in pairwise(collect_rows(sorted_df)))


def test_sort_distributes_duplicates_from_single_input_file(large_scale, tmp_path):
    data_dir = write_tables(tmp_path, {"market_records": [make_record(1)] * 5_000})
    assert get_max_partition_fraction(sort_desc(large_scale, data_dir)) < 1 / 4


def test_sort_puts_nan_first_nulls_last_and_breaks_ties_by_id(any_scale, tmp_path):
    volumes = {5: None, 4: 7.0, 3: np.nan, 2: 7.0, 1: -1.0, 6: 9.0}
    records = [make_record(n, volume_usd=volume) for n, volume in volumes.items()]
    sorted_df = sort_desc(
        any_scale, write_tables(tmp_path, {"market_records": records}, files=3)
    )
    assert [row[0] for row in collect_rows(sorted_df)] == [3, 6, 2, 4, 1, 5]


def test_quantiles_are_exact(any_scale):
    dense_values = F.expr("if(id % 4 = 0, value, 1 + id * 1e-9)")
    df = (
        create_skewed_df(any_scale)
        .withColumn("value", dense_values)
        .dropna(subset="value")
    )
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    expected = [
        (
            None if np.isnan(key) else int(key),
            len(group),
            *group.quantile([*quantiles.values()]),
        )
        for key, group in to_pandas(df).groupby("key", dropna=False).value
    ]
    assert_same_rows(
        collect_rows(exact_quantiles(df, ["key"], "value", quantiles)), expected
    )


@pytest.mark.parametrize(
    "remainder_edges", [0, 10_000], ids=["contracted", "finished in a task"]
)
def test_connected_components_handles_long_chains_and_large_stars(
    spark, remainder_edges
):
    nodes = random.Random(2).sample(range(-(2**61), 2**61), 202)
    chain = nodes[:40]
    star = nodes[40:200]
    pair = nodes[200:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    edges_df = literal_table(spark, edges, "a bigint, b bigint")
    labels_df = connected_components(edges_df, remainder_edges)
    components = to_pandas(labels_df).groupby("component").node.agg(sorted)
    assert sorted(components) == sorted(map(sorted, (chain, star, pair)))
