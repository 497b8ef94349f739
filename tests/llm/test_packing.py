"""Test document chunking and sequence packing with the genetic algorithm."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinloom.llm.genetic import Island
from coinloom.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    migrate_elites,
    pack_chunks,
)
from coinloom.sources.tables import literal_table
from tests.comparing import collect_rows, to_pandas
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_contiguous(packed_chunks, capacity):
    ordered = packed_chunks.sort_values(["sequence_id", "offset", "length"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset + ordered.length == end_offsets).all() and (
        end_offsets <= capacity
    ).all()


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate lengths that exactly fill `num_bins` bins of 1,000 but pack poorly with best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1_000 - first) // 2)
    return np.concatenate([first, second, 1_000 - first - second])


def create_lengths_df(spark, lengths):
    return literal_table(spark, enumerate(lengths), "id bigint, length bigint")


def test_packed_sequences_preserve_all_tokens(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, generate_text(n, n)) for n in range(60)),
    ]
    rows += [
        (None, "no id"),
        (200, "a " * 63),
        (201, "a " * 64),
        *[(202, "a repeated row")] * 3,
    ]
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows, clashing=True), 64), 64
    )
    chunks = to_pandas(packed_df.fillna({"doc_id": -1}))
    assert_contiguous(chunks, 64)

    assembled = collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in assembled
    }
    actual = Counter(
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks.itertuples()
    )
    encoded = [
        (-1 if n is None else n, [*brute_force.encode(text), 1]) for n, text in rows
    ]
    assert actual == Counter(
        (n, start // 64, start, *ids[start : start + 64])
        for n, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_genetic_packing_outperforms_best_fit_and_is_deterministic(spark):
    chunks_df = create_lengths_df(spark, generate_triplet_lengths(100).tolist())
    baseline, evolved, rerun = (
        to_pandas(
            pack_chunks(chunks_df, 1_000, EvolutionConfig(children=n))
        ).sort_values("id")
        for n in (0, 100, 100)
    )
    assert_contiguous(evolved, 1_000)
    assert evolved.sequence_id.nunique() <= 103 < 110 <= baseline.sequence_id.nunique()
    assert (evolved.to_numpy() == rerun.to_numpy()).all()


def test_duplicate_rows_are_distributed_across_shards(large_scale):
    chunks_df = with_clashing_columns(
        literal_table(large_scale, [(30,)] * 900, "length bigint")
    )
    packed = to_pandas(pack_chunks(chunks_df, 100, EvolutionConfig(shard_pieces=100)))
    assert_contiguous(packed, 100)
    assert len(packed) == 900 and set(packed["item"]) == {"mine"}
    assert 300 <= packed.sequence_id.nunique() <= 306


@pytest.mark.parametrize("length", [None, -1, 101])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(create_lengths_df(spark, [5, length]), 100)


def test_crossover_injects_full_bins_and_unassigns_items_in_conflicting_bins():
    island = Island(np.array([6, 4, 3, 5, 9]), 10, np.random.default_rng(0))
    recipient = np.array([0, 1, 0, 1, 2])
    donor = np.array([0, 0, 1, 1, 2])
    children = [island.cross(recipient, donor) for _ in range(20)]
    child = next(child for child in children if child[0] == child[1])
    assert child[0] > recipient.max() and list(child[2:4]) == [-1, -1] and child[4] >= 0
    assert island.rated(island.refill(child))[:2] == (3, 10**2 + 8**2 + 9**2)


def test_only_elite_packing_migrates_to_next_island_in_ring(spark):
    packings = [(0, 0, "a"), (0, 1, "b"), (2, 0, "c")]
    migrated_df = migrate_elites(
        literal_table(spark, packings, "island int, rank int, name string"), 3
    )
    assert sorted(collect_rows(migrated_df.drop("rank"))) == [
        (0, "a"),
        (0, "b"),
        (0, "c"),
        (1, "a"),
        (2, "c"),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40), st.integers(0, 99))
def test_evolution_respects_capacity_and_never_increases_best_bin_count(lengths, seed):
    island = Island(np.array(lengths), 50, np.random.default_rng(seed))
    initial_population = island.founders(3)
    evolved = island.evolve(initial_population, 3, 15)
    assert evolved[0].bins <= initial_population[0].bins
    assert all(
        np.bincount(packing.assignment, lengths).max() <= 50 for packing in evolved
    )
