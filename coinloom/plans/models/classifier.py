"""Train an anomaly classifier using the source-provided anomaly flags as labels.

The logistic regression uses a record's bucketed deviations and its exchange's flag rate. These
features are deliberately coarse: a single aggregation reduces any number of records to a bounded
table of weighted feature combinations, to which the regression is fitted.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.labels import normalize_label_fast
from coinloom.functions.numbers import clamp
from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, sum_before
from coinloom.operators.rows import drop_nulls
from coinloom.plans.models.deviations import (
    BASELINE_SCHEMA,
    SIGNALS,
    coin_baselines,
    extract_signals,
    standardise,
    with_price_jump,
)
from coinloom.plans.models.holdout import TEST_FROM, is_before
from coinloom.plans.models.logistic import chance, fit_logistic
from coinloom.registry import job
from coinloom.sources.tables import literal_table, read_records
from coinloom.sources.workspace import materialize, make_unique_path, store

# Robust z-score thresholds, applied in both directions. With the 17 exchange risk buckets, they
# yield at most two million feature combinations.
THRESHOLDS = (2.5, 3.5, 5.0)
_MAX_RISK_BUCKET = 8
_RISK_BUCKETS_PER_LOG_UNIT = 4
_PRIOR_FLAGS = 10
_FEATURE_COLUMNS = ("risk", *SIGNALS)
_WEIGHTS_SCHEMA = "feature string, weight double"

log = logging.getLogger(__name__)


def prepare_model_inputs(records: DataFrame) -> DataFrame:
    """Deduplicate records and extract the columns used for training and scoring."""
    return extract_signals(
        records, normalize_label_fast("exchange").alias("venue"), "is_anomaly"
    )


def train_classifier(train_df: DataFrame, path: str) -> None:
    """Fit the model to labelled inputs and save its artifacts under ``path``."""
    signals_df = with_price_jump(train_df)
    baselines = store(coin_baselines(signals_df), f"{path}/coin_baselines")
    risks = store(_compute_exchange_risks(train_df), f"{path}/exchange_risks")
    features = _with_bucketed_features(signals_df, baselines, risks)
    examples = features.groupBy("is_anomaly", *_FEATURE_COLUMNS).count()
    weights = fit_logistic(
        examples, _build_feature_columns(), label="is_anomaly", weight="count"
    )
    store(
        literal_table(train_df.sparkSession, weights.items(), _WEIGHTS_SCHEMA),
        f"{path}/regression",
    )


def classify(inputs: DataFrame, path: str) -> DataFrame:
    """Return each input's label and anomaly probability (``score``) using the model at ``path``."""
    spark = inputs.sparkSession
    baselines = spark.read.schema(BASELINE_SCHEMA).parquet(f"{path}/coin_baselines")
    risks = spark.read.schema("venue string, risk int").parquet(
        f"{path}/exchange_risks"
    )
    weights = dict(
        spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/regression").collect()
    )
    features = _with_bucketed_features(with_price_jump(inputs), baselines, risks)
    return features.select(
        "record_id",
        "is_anomaly",
        chance(_build_feature_columns(), weights).alias("score"),
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the counts of anomalous and normal records."""
    is_anomaly = F.col("is_anomaly")
    counts_by_score = scores.groupBy("score").agg(
        F.count_if(is_anomaly).alias("anomalies"),
        F.count_if(~is_anomaly).alias("normal"),
    )
    cumulative_counts = accumulate(
        counts_by_score, [], ["score"], beaten=sum_before("normal")
    )
    return cumulative_counts.selectExpr(
        "sum(anomalies) AS anomalies",
        "sum(normal) AS normal",
        "try_divide(sum(anomalies * (beaten + normal / 2)), double(sum(anomalies)) * sum(normal))"
        " AS area_under_roc",
    )


def _compute_exchange_risks(train_df: DataFrame) -> DataFrame:
    """Bucket the smoothed log ratio of each exchange's flag rate to the overall flag rate."""
    venue_counts = train_df.groupBy("venue").agg(
        F.count("*").alias("judged"), F.count_if("is_anomaly").alias("flags")
    )
    expected_flags = (
        F.col("judged") * venue_counts.agg(F.sum("flags") / F.sum("judged")).scalar()
    )
    ratio = (F.col("flags") + _PRIOR_FLAGS) / (expected_flags + _PRIOR_FLAGS)
    bucket = F.rint(F.log(ratio) * _RISK_BUCKETS_PER_LOG_UNIT).cast("int")
    return venue_counts.select(
        "venue", clamp(bucket, -_MAX_RISK_BUCKET, _MAX_RISK_BUCKET).alias("risk")
    )


def _with_bucketed_features(
    signals_df: DataFrame, baselines: DataFrame, risks: DataFrame
) -> DataFrame:
    """Add ``risk`` and replace each signal with the signed count of thresholds its z-score reaches."""

    def bucket_signal(signal: str) -> Column:
        num_reached = sum(
            (F.abs(signal) >= threshold).cast("int") for threshold in THRESHOLDS
        )
        return num_reached * F.signum(signal).cast("int")

    z_scores = standardise(signals_df, baselines)
    buckets = {signal: bucket_signal(signal) for signal in SIGNALS}
    return (
        lookup_join(z_scores, risks, "venue").fillna({"risk": 0}).withColumns(buckets)
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build the intercept, the risk feature and an indicator per signal, sign and threshold."""
    indicators = {
        f"{signal} beyond {sign * threshold:+}": sign * F.col(signal) > index
        for signal in SIGNALS
        for sign in (1, -1)
        for index, threshold in enumerate(THRESHOLDS)
    }
    return {"constant": F.lit(1), "risk": F.col("risk"), **indicators}


@job
def anomaly_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train an anomaly classifier on earlier records, score later ones and report the ROC AUC."""
    output = output or make_unique_path(spark, "anomaly_classifier")
    inputs = materialize(prepare_model_inputs(read_records(spark, data_dir)))
    train_df = drop_nulls(inputs, "is_anomaly").filter(is_before(test_from))
    train_classifier(train_df, f"{output}/model")

    predictions = classify(inputs.filter(~is_before(test_from)), f"{output}/model")
    scores = store(predictions, f"{output}/scores")
    metrics = store(area_under_roc(scores), f"{output}/quality").first()
    log.info(
        "Classifier quality on the records from %s on: %s", test_from, metrics.asDict()
    )
    return scores
