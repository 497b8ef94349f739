"""Impute missing network fees so that fee totals are not understated.

A fee is modelled as a base fee multiplied by factors for coin, trade size, exchange and day.
Factors are fitted sequentially, each to the residuals of the previous ones. Labels and days not
seen in training get a factor of 1.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.labels import normalize_label_fast
from coinloom.functions.numbers import finite_or_null, safe_log, zero_if_null
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls
from coinloom.plans.models.holdout import TEST_FROM, is_before
from coinloom.registry import job
from coinloom.schema import DECIMALS
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize, make_unique_path, store

FACTORS = ("coin", "trade_size", "venue", "day")

# Shrink each effect towards zero, as if this many extra records had a zero residual.
_PRIOR_RECORDS = 1.0
_SIZE_BUCKETS_PER_LOG_UNIT = 2

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeeModel:
    """A fitted fee model: log base fee, log maximum training fee and an effects table per factor."""

    log_base: float | None
    log_ceiling: float | None
    effects: dict[str, DataFrame]

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimated_fee_usd``, rounded to cents; 0 if the training set had no positive fee."""
        predictions = df.withColumn("log_fee", F.lit(self.log_base).cast("double"))
        for factor, effects in self.effects.items():
            predictions = _with_effect(predictions, factor, effects)
        fee = zero_if_null(F.exp(F.least("log_fee", F.lit(self.log_ceiling))))
        estimate = F.round(fee, DECIMALS["blockchain_fees_usd"])
        return predictions.select(*df.columns, estimate.alias("estimated_fee_usd"))


def build_fee_features(records: DataFrame) -> DataFrame:
    """Deduplicate records and select ``known_fee_usd`` and the join key for each factor."""
    size_bucket = F.floor(
        (safe_log("volume_usd") - safe_log("price_usd")) * _SIZE_BUCKETS_PER_LOG_UNIT
    )
    return deduplicate_for_analysis(
        records,
        "timestamp",
        finite_or_null("blockchain_fees_usd").alias("known_fee_usd"),
        normalize_label_fast("crypto_type").alias("coin"),
        size_bucket.alias("trade_size"),
        normalize_label_fast("exchange").alias("venue"),
        F.to_date("timestamp").alias("day"),
    )


def fit_fee_model(train_df: DataFrame) -> FeeModel:
    """Fit the model on log fee totals per factor combination, computed in a single aggregation."""
    log_fee = safe_log("known_fee_usd")
    group_stats = materialize(
        train_df.filter(log_fee.isNotNull())
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("records"),
            F.sum(log_fee).alias("total"),
            F.max(log_fee).alias("most"),
        )
    )
    log_base, log_ceiling = group_stats.agg(
        F.sum("total") / F.sum("records"), F.max("most")
    ).first()
    predictions = group_stats.withColumn("log_fee", F.lit(log_base).cast("double"))
    residual_sum = F.sum(F.col("total") - F.col("records") * F.col("log_fee"))
    effect = (residual_sum / (F.sum("records") + _PRIOR_RECORDS)).alias("effect")
    effects = {}
    for factor in FACTORS:
        effects[factor] = materialize(predictions.groupBy(factor).agg(effect))
        predictions = _with_effect(predictions, factor, effects[factor])
    return FeeModel(log_base, log_ceiling, effects)


def _with_effect(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined = lookup_join(df, effects, factor)
    return joined.withColumn("log_fee", F.col("log_fee") + zero_if_null("effect")).drop(
        "effect"
    )


def impute_fees(
    records: DataFrame, output: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Write ``estimates`` for missing and test-period fees, along with an evaluation ``summary``.

    The summary compares the model's mean absolute error on known test-period fees with a baseline
    that always predicts the approximate median training fee. It also reports total fees before and
    after imputation.
    """
    features = materialize(build_fee_features(records))
    known_fee = F.col("known_fee_usd")
    train_df = drop_nulls(features, "known_fee_usd").filter(is_before(test_from))
    scoring_df = features.filter(known_fee.isNull() | ~is_before(test_from))
    predictions = fit_fee_model(train_df).estimate(scoring_df)
    estimates = store(
        predictions.select("record_id", known_fee, "estimated_fee_usd"),
        f"{output}/estimates",
    )

    def mean_absolute_error(prediction: Column) -> Column:
        return F.avg(F.abs(prediction - known_fee))

    median = train_df.agg(F.percentile_approx(known_fee, 0.5)).first()[0]
    known_total = features.agg(zero_if_null(F.sum(known_fee))).first()[0]
    imputed_total = zero_if_null(
        F.sum(F.when(known_fee.isNull(), F.col("estimated_fee_usd")))
    )
    summary = estimates.agg(
        mean_absolute_error(F.col("estimated_fee_usd")).alias("model_error_usd"),
        mean_absolute_error(F.lit(median)).alias("median_guess_error_usd"),
        F.lit(known_total).alias("known_fees_usd"),
        (imputed_total + known_total).alias("total_fees_usd"),
    )
    log.info("Fee estimates: %s", store(summary, f"{output}/summary").first().asDict())
    return estimates


@job
def fee_imputation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Impute missing network fees and evaluate the model on known fees in the test period."""
    output = output or make_unique_path(spark, "fees")
    return impute_fees(read_records(spark, data_dir), output, test_from)
