"""Score text for toxicity with a subword classifier trained on labelled examples."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinloom.llm.batches import map_texts
from coinloom.llm.sampling import SampleLimits, sample_per_label, downsample_keys
from coinloom.llm.subwords import Bags, SubwordModel, TrainingConfig, fit_model
from coinloom.sources.workspace import materialize

TRAINING_SAMPLE = SampleLimits(texts=4_000, characters=12_000_000)
TOXICITY_THRESHOLD = 0.7

# Oversample IDs: they are sampled before their texts are read, and many texts may be duplicates.
_IDS_PER_TEXT = 4


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE,
    seed: int = 0,
) -> DataFrame:
    """Join labels on ``doc_id`` and return enough ``text`` and ``toxic`` rows to fill a sample.

    The IDs are first downsampled to a bounded size and broadcast, so the documents are never
    shuffled. Null IDs never match.
    """
    sampled_ids = downsample_keys(
        _filter_valid_labels(labels, "doc_id"),
        "doc_id",
        _IDS_PER_TEXT * limits.texts,
        seed,
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return materialize(examples.select("text", F.col("label").alias("toxic")))


def train_toxicity_model(
    examples: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on ``text`` and ``toxic`` rows, sampling up to ``limits`` for each label.

    Rows with no text or a label other than 0 or 1 are ignored. Texts are deduplicated within each
    label. With no examples, the model scores every text 0.5.
    """
    sample = sample_per_label(
        _filter_valid_labels(examples, "text"), limits, config.seed
    )
    return fit_model(sample["text"], sample["label"].to_numpy(), config)


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 at or above ``threshold``, else 0.

    Scoring reads only the text and needs no shuffle. Text without words is scored by the model's
    bias alone. The size of the broadcast model is bounded by its vocabulary.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = SubwordModel(*broadcast_model.value)
        feature_index = local_model.numbering()
        for texts in batches:
            yield pa.array(
                local_model.probabilities(Bags.of(texts).restricted(feature_index))
            )

    scored = documents.withColumn(
        "score", map_texts(spark, score_batches, "text", "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _filter_valid_labels(df: DataFrame, column: str) -> DataFrame:
    label = F.col("toxic").cast("int")
    return df.filter(label.isin(0, 1)).select(label.alias("label"), column)
