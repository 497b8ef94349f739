"""Test per-source token targets, min-cost flow allocation and document sampling."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinloom.llm.mixing import mix_sources, repeat_documents
from coinloom.llm.quotas import compute_capped_targets, allocate_tokens
from coinloom.llm.recipe import stepped_weights
from coinloom.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import with_clashing_columns

SOURCE_COMBINATIONS = [
    combo for size in (1, 2, 3) for combo in combinations("abc", size)
]


def run_mix_sources(spark, rows, weights, num_partitions=3, **options):
    df = literal_table(spark, rows, "doc_id bigint, tokens bigint, tags array<string>")
    columns = {
        "size": F.col("tokens"),
        "sources": F.col("tags"),
        "identity": F.col("doc_id"),
    }
    df = with_clashing_columns(df.repartition(num_partitions))
    return mix_sources(df, weights, **columns, **options)


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = dict.fromkeys("abcd", 1)
    assert compute_capped_targets(sizes, weights, 1_000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        "e": 0,
    }


def test_shared_documents_are_allocated_to_avoid_oversampling():
    flows = allocate_tokens(
        {("a", "b"): 80, ("a",): 80, ("b",): 80}, {"a": 80, "b": 160}, 3
    )
    assert flows == {"a": {("a",): 80}, "b": {("b",): 80, ("a", "b"): 80}}


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(SOURCE_COMBINATIONS), st.integers(0, 60)),
    st.fixed_dictionaries({source: st.integers(0, 200) for source in "abc"}),
)
def test_allocation_maximizes_flow_for_each_epoch_count(supply, quotas):
    """A flow has minimum cost if its value equals the minimum cut at every cost level."""
    flows = allocate_tokens(supply, quotas, 3)
    assert all(flow.total() <= quotas[source] for source, flow in flows.items())
    assert all(source in combo for source, flow in flows.items() for combo in flow)
    allocated = sum(flows.values(), Counter())
    assert all(allocated[combo] <= 3 * size for combo, size in supply.items())
    for epochs in (1, 2, 3):
        cuts = (
            sum(quotas[source] for source in saturated)
            + sum(
                epochs * size
                for combo, size in supply.items()
                if set(combo) - set(saturated)
            )
            for saturated in [(), *SOURCE_COMBINATIONS]
        )
        assert sum(
            min(allocated[c], epochs * size) for c, size in supply.items()
        ) == min(cuts)


def test_each_source_meets_its_target_within_tolerance(any_scale):
    source_names = ["hot"] * 12 + ["Z"] * 5 + [None] * 2 + ["é"]
    rows = [(n, 1 + n * 7 % 50, [source_names[n % 20]]) for n in range(4_000)]
    mixture = run_mix_sources(any_scale, rows, stepped_weights)
    sources = collect_rows(mixture.sources)
    assert [source for source, *_ in sources] == ["Z", "hot", "é", None]
    actual = collect_rows(mixture.documents.select("tags", "tokens", "copies"))
    for source, size, target, _ in sources:
        docs = [(tokens, copies) for tags, tokens, copies in actual if tags == [source]]
        assert sum(tokens * copies for tokens, copies in docs) == pytest.approx(
            target, abs=25.5
        )
        assert {copies for _, copies in docs} <= {
            target // size,
            min(3, target // size + 1),
        }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, 10, ["a"]) for n in range(1_000)]
    configs = ((1, 1), (7, 1), (7, 2))
    mixes = (
        run_mix_sources(spark, rows, {"a": 1}, partitions, share=0.3, seed=seed)
        for partitions, seed in configs
    )
    baseline, repartitioned, reseeded = (
        sorted(collect_rows(m.documents.select("doc_id", "copies"))) for m in mixes
    )
    assert (
        baseline == repartitioned != reseeded
        and sum(copies for _, copies in baseline) == 300
    )


def test_overlapping_sources_meet_targets_without_oversampling(spark):
    rows = [(n, 8, [["a"], ["b"], ["b", "a", "b"]][n % 3]) for n in range(30)]
    mixture = run_mix_sources(spark, rows, {"a": 1, "b": 2})
    assert collect_rows(mixture.sources) == [
        ("a", 160, 80.0, 80),
        ("b", 160, 160.0, 160),
    ]
    assert set(collect_rows(mixture.documents.select("copies", "size", "draw"))) == {
        (1, "mine", "mine")
    }


def test_edge_case_rows_have_expected_copy_counts(spark):
    invalid = [
        (1, None, ["a"]),
        (2, 0, ["a"]),
        (3, -5, ["a"]),
        (4, 9, None),
        (5, 9, []),
    ]
    rows = [
        *invalid,
        (6, 9, ["unweighted"]),
        (None, 10**12, ["a"]),
        (8, 4, ["a"]),
        (8, 4, ["a"]),
    ]
    mixed_df = run_mix_sources(spark, rows, {"a": 1}, share=9.0).documents
    expected = [*((n, 0) for n in range(1, 7)), (None, 3), (8, 3), (8, 3)]
    assert_same_rows(collect_rows(mixed_df.select("doc_id", "copies")), expected)
    repeated = collect_rows(repeat_documents(mixed_df).select("doc_id", "copy"))
    assert_same_rows(repeated, [(n, copy) for n in (None, 8, 8) for copy in range(3)])
