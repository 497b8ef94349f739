"""Bounded stratified sampling of labelled texts for classifier training."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinloom.functions.draws import uniform_hash
from coinloom.operators.rows import drop_nulls
from coinloom.sources.tables import literal_table

MAX_LABELS = 500

_OVERSAMPLING_FACTOR = 2


class SampleLimits(NamedTuple):
    """Maximum number of ``texts`` and total ``characters`` to sample per label."""

    texts: int
    characters: int


def sample_per_label(examples: DataFrame, limits: SampleLimits, seed: int) -> pa.Table:
    """Sample distinct ``text`` values for each ``label``, uniformly across the table.

    Sampling uses a hash of the text, so it is independent of partitioning and duplicates. Rows with
    a null, and texts that alone exceed the character limit, are excluded. Raises ``ValueError`` for
    more than ``MAX_LABELS`` labels, which bounds the total sample size.
    """
    examples = examples.select("label", F.make_valid_utf8("text").alias("text"))
    eligible_df = examples.filter(F.length("text") <= limits.characters)
    candidates = downsample_keys(
        eligible_df, "text", _OVERSAMPLING_FACTOR * limits.texts, seed
    )

    window = Window.partitionBy("label").orderBy(uniform_hash(seed, "text"), "text")
    ranked_df = candidates.withColumns(
        {
            "texts": F.row_number().over(window),
            "characters": F.sum(F.length("text")).over(window),
        }
    )
    within_limits = (F.col("texts") <= limits.texts) & (
        F.col("characters") <= limits.characters
    )
    sample = ranked_df.filter(within_limits).toArrow().sort_by("texts").sort_by("label")
    return sample.select(["label", "text"])


def downsample_keys(df: DataFrame, key: str, target_count: int, seed: int) -> DataFrame:
    """Sample roughly ``target_count`` distinct keys per ``label``, or all if it has fewer."""
    df = drop_nulls(df.select("label", key), "label", key)
    rates = df.groupBy("label").agg(
        (target_count / F.approx_count_distinct(key)).alias("rate")
    )
    rate_rows = rates.take(MAX_LABELS + 1)
    if len(rate_rows) > MAX_LABELS:
        raise ValueError(
            f"A classifier can learn at most {MAX_LABELS} different labels."
        )
    rates = F.broadcast(literal_table(df.sparkSession, rate_rows, rates.schema.toDDL()))
    sampled_df = df.join(rates, "label").filter(uniform_hash(seed, key) < F.col("rate"))
    return sampled_df.drop("rate").distinct()
