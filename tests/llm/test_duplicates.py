"""Test that the Jaccard join finds all similar pairs, whether sets are enumerated or scanned."""

import random
from collections import Counter

import pytest

from coinloom.llm import set_join
from coinloom.llm.duplicates import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    link_near_duplicates,
)
from coinloom.llm.set_join import (
    cheapest_boundary,
    profile_sets,
    find_similar_groups,
    find_similar_pairs,
)
from coinloom.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows, to_pandas
from tests.llm import brute_force
from tests.llm.building import EDGE_CASE_TEXTS, documents, generate_text


def generate_overlapping_sets() -> list[frozenset]:
    """Generate distinct sets of varying size over few items by slightly mutating earlier sets."""
    rng = random.Random(6)
    sets = [
        frozenset(rng.sample(range(90), size))
        for size in (1, 2, 3, 4, 6, 9, 14, 20, 30, 45)
    ]
    for _ in range(400):
        parent = rng.choice(sets)
        dropped = rng.sample(sorted(parent), rng.randint(0, len(parent) // 4))
        sets.append(
            parent.difference(dropped).union(rng.sample(range(90), rng.randint(0, 3)))
        )
    return list(dict.fromkeys(sets))


def make_sets_df(spark, sets):
    return literal_table(
        spark, enumerate(map(sorted, sets)), "node bigint, items array<bigint>"
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def get_duplicate_groups(spark, rows):
    groups_df = group_near_duplicates(documents(spark, rows, clashing=True))
    return collect_rows(groups_df.select("doc_id", "n_shingles", "component_id"))


@pytest.mark.parametrize(
    ("percent", "boundary"), [(75, 0), (75, 5), (75, 99), (55, None), (90, 3)]
)
def test_finds_all_similar_pairs(spark, percent, boundary):
    sets = generate_overlapping_sets()
    pairs = sorted(brute_force.similar_pairs(sets, percent))
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert (
        sorted(
            collect_rows(
                find_similar_pairs(make_sets_df(spark, sets), percent, boundary)
            )
        )
        == expected
    )


def test_groups_match_brute_force_connected_components(any_scale, monkeypatch):
    monkeypatch.setattr(set_join, "_FIRST_TRIES", 8)
    sets = generate_overlapping_sets()
    pairs = brute_force.similar_pairs(sets)
    roots = brute_force.connected_components(len(sets), pairs)
    groups_pdf = to_pandas(
        find_similar_groups(make_sets_df(any_scale, sets), 75, boundary=4)
    )
    root_by_node = dict(
        zip(
            groups_pdf.node,
            groups_pdf.groupby("component").node.transform("min"),
            strict=True,
        )
    )
    assert root_by_node == {node: roots[node] for pair in pairs for node in pair}


def test_enumerates_subsets_only_for_small_sets_of_frequent_items(spark):
    rng = random.Random(0)
    small_sets = {frozenset(rng.sample(range(40), 4)) for _ in range(2_000)}
    large_sets = [frozenset(range(1_000 + n, 1_400 + n)) for n in range(3)]
    profiles = (
        profile_sets(make_sets_df(spark, sets), 75)
        for sets in ([*small_sets, *large_sets], large_sets)
    )
    assert list(map(cheapest_boundary, profiles)) == [3, 0]


def test_duplicate_groups_match_brute_force_shingle_comparison(any_scale):
    words = generate_text(400, "chain").split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 280, 14)]
    threshold_pair = [" ".join(words[-size:]) for size in (10, 12)]
    variants = [
        replace_random_words(generate_text(150, n % 3), n % 7, n) for n in range(60)
    ]
    boilerplate = [
        f"{generate_text(60, 'shared')} {generate_text(3 * n, n + 100)}"
        for n in range(12)
    ]
    normalization_cases = [
        "Short Text",
        "short\n text ",
        "ÉCOLE",
        "école",
        "a a a a a",
        "b a",
        "a b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 500, 1),
        *chain,
        *threshold_pair,
    ]
    texts += [*variants, *boilerplate, *normalization_cases]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-999, 999), len(texts)), texts, strict=True)
    )
    assert sorted(
        get_duplicate_groups(any_scale, texts_by_id.items())
    ) == brute_force.near_duplicates(texts_by_id)


def test_groups_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    original_verify = set_join._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    texts = [
        replace_random_words(generate_text(200, 0), n % 2, n) for n in range(1_200)
    ]
    assert {
        component for *_, component in get_duplicate_groups(spark, enumerate(texts))
    } == {0}
    assert sum(pair_counts) < len(texts)


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, unique_text = (generate_text(40, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (3, text_b),
        (None, unique_text),
        (9, None),
    ]
    expected = [
        (None, 36, 7),
        (7, 36, 7),
        (7, 36, 7),
        (7, 36, 3),
        (3, 36, 3),
        (None, 36, None),
    ]
    assert_same_rows(get_duplicate_groups(spark, rows), [*expected, (9, 0, 9)])


def test_exact_duplicates_share_one_node_and_link(spark):
    text = generate_text(50, 0)
    rows = [
        (1, text),
        (2, text.upper()),
        (3, f"{text} more"),
        (4, generate_text(50, 1)),
    ]
    links = link_near_duplicates(
        documents(spark, rows), SimilarityConfig(width=3, percent=90)
    )
    node_by_doc_id = dict(collect_rows(links.members))
    assert node_by_doc_id[1] == node_by_doc_id[2]
    assert collect_rows(links.pairs) == [
        (*sorted([node_by_doc_id[1], node_by_doc_id[3]]), 48, 49)
    ]


def test_link_counts_include_exact_duplicates(any_scale):
    variants = [
        replace_random_words(generate_text(150, n % 2), n % 5, n) for n in range(20)
    ]
    texts = [
        *variants,
        *variants[:7],
        "short",
        "SHORT",
        generate_text(40, "alone"),
        "",
        "",
        None,
    ]
    pairs = brute_force.similar_pairs(list(map(brute_force.shingles, texts)))
    degrees = Counter(node for pair in pairs for node in pair)
    ids = [None, 1, *range(1, len(texts) - 1)]
    docs_df = documents(any_scale, zip(ids, texts, strict=True), clashing=True)
    expected = [(doc_id, degrees[index]) for index, doc_id in enumerate(ids)]
    assert_same_rows(collect_rows(count_links(link_near_duplicates(docs_df))), expected)


def test_deduplication_keeps_exactly_one_row_per_group(any_scale):
    text_a, text_b, text_c, unique_text = (generate_text(60, seed) for seed in range(4))
    expected_rows = [
        (1, text_a),
        (5, text_b),
        (None, text_c),
        (None, unique_text),
        (8, ""),
        (8, ""),
        (9, None),
    ]
    duplicate_rows = [
        (1, text_a),
        (None, text_a),
        (2, replace_random_words(text_a, 1, 0)),
        (6, text_b),
        (None, text_c),
    ]
    docs_df = documents(any_scale, duplicate_rows + expected_rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id", "text")), expected_rows
    )


def test_raises_on_similarity_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="above 50"):
        find_similar_pairs(make_sets_df(spark, []), 50)
