"""Sequence packing: fit documents into fixed-length training sequences with minimal padding.

Chunks are hash-partitioned into shards of bounded size, regardless of source or length. Each shard
is packed by an island-model genetic algorithm whose islands run in parallel. After every epoch,
each island's best packing migrates to the next. The search shuffles only lengths, never tokens.
"""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.llm.carrying import unwrap_columns, wrap_columns
from coinloom.llm.expressions import let
from coinloom.llm.genetic import Island
from coinloom.llm.tokenizing import TOKEN_TYPE, token_count, token_ids
from coinloom.session import get_shuffle_partitions
from coinloom.sources.workspace import materialize

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 1

_PACKING_SCHEMA = (
    "shard bigint, island int, rank int, bins int, fill bigint, "
    "lengths array<int>, assignment array<int>"
)


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    shard_pieces: int = 4_096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 20
    seed: int = 0


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_of_document: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_of_document``, and split it if it exceeds ``capacity``.

    Each row has the ``doc_id``, a zero-based ``piece`` index, the chunk's ``start`` in the document,
    its ``length``, and its ``ids`` as little-endian 32-bit integers. All chunks but a document's
    last have ``capacity`` tokens. A null or empty text yields a single one-token chunk. Duplicate
    rows yield duplicate chunks, and other columns are dropped.
    """
    end_token = F.lit(np.array(end_of_document, TOKEN_TYPE).tobytes())
    chunk_bytes = capacity * TOKEN_TYPE.itemsize

    def split_ids(ids):
        starts = F.sequence(F.lit(1), F.octet_length(ids), F.lit(chunk_bytes))
        return F.transform(
            starts, lambda start: F.substring(ids, start, F.lit(chunk_bytes))
        )

    chunks = let(
        F.concat(token_ids(documents.sparkSession, "text", tokenizer), end_token),
        split_ids,
    )
    return documents.select(
        "doc_id", F.posexplode(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    No shard uses more sequences than best-fit decreasing would. Duplicate rows are placed
    separately, and the result is deterministic for the same files and seed. Raises ``ValueError``
    if a length is null, negative or above the capacity.
    """
    indexed_df = materialize(
        wrap_columns(
            chunks, item=F.monotonically_increasing_id(), length=F.col("length")
        )
    )
    length = F.col("length")
    n_partial, n_invalid = indexed_df.agg(
        F.count_if(length < capacity),
        F.count("*") - F.count_if(length.between(0, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 0 and {capacity}.")

    items = indexed_df.filter(length < capacity).select("item", length.cast("int"))
    placements = _assign_placements(
        items, max(1, ceil(n_partial / config.shard_pieces)), capacity, config
    )
    return unwrap_columns(
        indexed_df.join(placements, "item", "left"),
        sequence_id=F.coalesce("first_item", "item"),
        offset=zero_if_null("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_placements(
    items: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Assign each item to a bin, returning the bin's ``first_item`` and the item's ``offset``."""
    members = F.sort_array(F.collect_list(F.struct("length", "item"))).alias("members")
    shard = F.pmod(F.xxhash64(F.lit(config.seed), "item"), F.lit(n_shards)).alias(
        "shard"
    )
    shards = items.groupBy(shard).agg(members)

    n_tasks = min(n_shards * config.islands, get_shuffle_partitions(items.sparkSession))
    best_packings = _find_best_packings(shards, n_tasks, capacity, config)
    binned_df = shards.join(best_packings, "shard").select(
        "shard", F.inline(F.arrays_zip("members", "assignment"))
    )
    bin_window = Window.partitionBy("shard", "assignment").orderBy("members.item")
    return binned_df.select(
        "members.item",
        F.first("members.item").over(bin_window).alias("first_item"),
        (F.sum("members.length").over(bin_window) - F.col("members.length")).alias(
            "offset"
        ),
    )


def _find_best_packings(
    shards: DataFrame, n_tasks: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Find each shard's best packing. Every step is seeded, so task retries are deterministic."""

    def evolve_islands(packings: DataFrame, epoch: int) -> DataFrame:
        islands = packings.repartition(n_tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        return islands.applyInArrow(
            lambda rows: _run_epoch(rows, epoch, capacity, config), _PACKING_SCHEMA
        )

    initial_islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
    )
    packings = evolve_islands(initial_islands, 0)
    for epoch in range(1, config.epochs):
        packings = evolve_islands(migrate_elites(packings, config.islands), epoch)
    best_assignment = F.min_by("assignment", F.struct("bins", -F.col("fill"), "island"))
    return (
        packings.filter("rank = 0")
        .groupBy("shard")
        .agg(best_assignment.alias("assignment"))
    )


def migrate_elites(packings: DataFrame, n_islands: int) -> DataFrame:
    """Copy each ``island``'s best packing (``rank`` 0) to the next island in the ring."""
    origin = F.col("island")
    targets = F.when(
        F.col("rank") == 0, F.array(origin, (origin + 1) % n_islands)
    ).otherwise(F.array(origin))
    return packings.withColumn("island", F.explode(targets))


def _run_epoch(
    rows: pa.Table, epoch: int, capacity: int, config: EvolutionConfig
) -> pa.Table:
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy().astype(np.int64)
    rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
    island = Island(lengths, capacity, rng)
    if epoch:
        previous_assignments = sorted(
            (row.values.to_numpy() for row in rows["assignment"]), key=bytes
        )
        population = list(map(island.rated, previous_assignments))
    else:
        population = island.founders(config.population)
    bins, fills, assignments = zip(
        *island.evolve(population, config.population, config.children), strict=True
    )
    return pa.table(
        {
            "shard": pa.array([shard_id] * len(bins), pa.int64()),
            "island": pa.array([island_id] * len(bins), pa.int32()),
            "rank": pa.array(range(len(bins)), pa.int32()),
            "bins": pa.array(bins, pa.int32()),
            "fill": pa.array(fills, pa.int64()),
            "lengths": pa.array([lengths] * len(bins)).cast(pa.list_(pa.int32())),
            "assignment": pa.array(assignments).cast(pa.list_(pa.int32())),
        }
    )
