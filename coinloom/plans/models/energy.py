"""Per-coin linear regression of mining power on hash rate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.functions.numbers import is_positive
from coinloom.operators.joins import lookup_join
from coinloom.operators.rows import deduplicate_for_analysis, drop_nulls, drop_flagged
from coinloom.plans.models.holdout import TEST_FROM, is_before
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

MIN_TRAINING_RECORDS = 10


def fit_energy_regressions(
    records: DataFrame, test_from: date = TEST_FROM
) -> DataFrame:
    """Fit a least-squares line per coin on records before ``test_from`` and compute its test RMSE."""
    hash_rate = F.col("hash_rate_ths")
    energy = F.col("energy_consumption_kw")
    valid_records = drop_flagged(drop_nulls(records, "crypto_type"))
    valid_records = valid_records.filter(is_positive(hash_rate) & is_positive(energy))

    def select_split(condition: Column) -> DataFrame:
        return deduplicate_for_analysis(
            valid_records.filter(condition), "crypto_type", hash_rate, energy
        )

    regressions = materialize(
        select_split(is_before(test_from))
        .groupBy("crypto_type")
        .agg(
            F.count("*").alias("train_records"),
            F.regr_intercept(energy, hash_rate).alias("intercept_kw"),
            F.regr_slope(energy, hash_rate).alias("kw_per_ths"),
            (F.min(hash_rate) < F.max(hash_rate)).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("train_records") >= MIN_TRAINING_RECORDS))
    )
    error = energy - (F.col("intercept_kw") + F.col("kw_per_ths") * hash_rate)
    test_metrics = (
        lookup_join(
            select_split(~is_before(test_from)), regressions, "crypto_type", "inner"
        )
        .groupBy("crypto_type")
        .agg(
            F.count("*").alias("test_records"),
            F.sqrt(F.avg(error * error)).alias("test_rmse"),
        )
    )
    coefficient_cols = ("intercept_kw", "kw_per_ths")
    return (
        regressions.join(test_metrics, "crypto_type", "left")
        .fillna({"test_records": 0})
        .select(
            "crypto_type",
            "train_records",
            "test_records",
            *coefficient_cols,
            "test_rmse"
        )
    )


@job
def energy_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Regress each coin's mining power on its hash rate and evaluate on later observations."""
    return fit_energy_regressions(read_records(spark, data_dir), test_from)
