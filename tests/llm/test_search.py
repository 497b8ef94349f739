"""Test that MaxScore top-k search exactly matches brute-force scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from coinloom.llm.search import ShardIndex, quantise, search_top_k
from coinloom.sources.tables import literal_table
from tests.comparing import plan_of, collect_rows
from tests.llm import brute_force
from tests.llm.building import with_clashing_columns


def run_top_matches(spark, queries, corpus, k, **options):
    schema = "vec_id bigint, weights array<bigint>"
    dfs = (literal_table(spark, rows, schema) for rows in (queries, corpus))
    return sorted(
        collect_rows(search_top_k(*map(with_clashing_columns, dfs), k, **options))
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(0, 8)),
        elements=st.integers(-4, 9),
    ),
    st.integers(1, 6),
)
def test_shard_search_is_exact_with_ties_and_negative_weights(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    actual = zip(*ShardIndex(ids, vectors).search(ids[0], vectors[0], k), strict=True)
    assert list(actual) == [
        hit[2:] for hit in brute_force.top_matches(rows[:1], rows, k)
    ]


def test_scores_are_exact_when_upper_bounds_exceed_int64():
    vectors = (2**31 + np.arange(64)) * np.eye(64, dtype=np.int64)
    ids, scores = ShardIndex(np.arange(64), vectors).search(
        -1, np.full(64, 2**28 + 1), 2
    )
    assert list(ids) == [63, 62] and scores[0] == (2**31 + 63) * (2**28 + 1)


def test_search_skips_postings_of_non_essential_terms():
    vectors = np.random.default_rng(0).integers(0, 2, (500, 20))
    vectors[:5, 0] = 1_000
    index = ShardIndex(np.arange(500), vectors)
    index.postings[1:] = [None] * 19
    ids, scores = index.search(-1, np.ones(20, np.int64), 5)
    assert sorted(ids) == [0, 1, 2, 3, 4] and list(scores) == list(
        vectors[ids].sum(axis=1)
    )


def test_merged_shard_and_block_results_match_brute_force(any_scale):
    rng = np.random.default_rng(1)
    sparsity_mask = rng.random((400, 12)) < np.linspace(0.05, 1, 12)
    vectors = rng.integers(-3, 4, (400, 12)) * sparsity_mask
    vectors[::3] = vectors[0]
    corpus = list(enumerate(vectors.tolist(), start=-50))
    actual = run_top_matches(
        any_scale, corpus[::10], corpus, 7, shard_rows=60, block_queries=9
    )
    assert actual == sorted(brute_force.top_matches(corpus[::10], corpus, 7))


def test_search_shuffles_once_per_input_and_once_to_merge_hits(any_scale):
    vectors_df = any_scale.range(300).selectExpr(
        "id AS vec_id", "array(id % 7, id % 5) AS weights"
    )
    hits_df = search_top_k(vectors_df, vectors_df, 3, shard_rows=100)
    assert plan_of(hits_df).count(") Exchange\n") == 3
    assert hits_df.count() == 900


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid = [(1, [2, 1]), (2, [-1]), (3, []), (4, [1, 1, 5])]
    corpus = [*valid, *valid, (None, [9, 9]), (5, None), (6, [9, None])]
    assert run_top_matches(spark, corpus, corpus, 20) == brute_force.top_matches(
        valid, valid, 20
    )
    assert (
        run_top_matches(spark, corpus, [], 20)
        == run_top_matches(spark, [], corpus, 20)
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [None], [math.nan], [-math.inf], [1e30]]
    df = literal_table(spark, zip(vectors), "vector array<float>")
    assert (
        collect_rows(df.select(quantise("vector", 64)))
        == [([32, -1, 0],), ([],)] + [(None,)] * 5
    )
