"""A daily market index and each coin's beta against it.

The index is the chain-linked value of a basket that holds each coin's median daily traded quantity.
The basket is rebalanced at the start of each month using earlier days, and stays fixed within the
month. The index therefore reverts when prices revert, and rebalancing does not change its level.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinloom.functions.numbers import zero_if_null
from coinloom.functions.times import month_start
from coinloom.operators.joins import lookup_join
from coinloom.plans.prices.candles import build_daily_candles
from coinloom.plans.prices.closes import coin_history_window, compute_daily_returns
from coinloom.registry import job
from coinloom.sources.tables import read_records
from coinloom.sources.workspace import materialize

BASE_LEVEL = 100.0
# Days to forward-fill a coin's last close before dropping it from the basket until it trades again.
STALE_AFTER_DAYS = 30


def compute_basket_holdings(candles: DataFrame) -> DataFrame:
    """Compute the value of each coin's holding at the ``start`` and ``end`` of each ``day``.

    A coin is added after its first day with volume, using that day's quantity until month end.
    """
    traded_quantity = F.col("volume_usd") / F.col("vwap_usd")
    history_window = coin_history_window()
    month_window = Window.partitionBy("crypto_type").orderBy(
        F.unix_date(month_start("day"))
    )
    median_quantity = F.percentile(traded_quantity, 0.5)
    closes = candles.select(
        F.col("day").alias("close_day"),
        "close_usd",
        F.lead("day").over(history_window).alias("next_day"),
        F.lead("close_usd").over(history_window).alias("next_usd"),
        F.coalesce(
            median_quantity.over(
                month_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            F.first(traded_quantity, ignorenulls=True).over(history_window),
        ).alias("quantity"),
        median_quantity.over(history_window).alias("next_quantity"),
        candles.agg(F.max("day")).scalar().alias("last_day"),
    )
    held_until = F.least(
        "next_day", "last_day", F.date_add("close_day", STALE_AFTER_DAYS)
    )
    holding_days = closes.withColumn(
        "day", F.explode(F.sequence("close_day", held_until))
    )
    is_same_month = month_start("day") == month_start("close_day")
    quantity = F.when(is_same_month, F.col("quantity")).otherwise(
        F.col("next_quantity")
    )
    end_price = F.expr("if(day = next_day, next_usd, close_usd)")
    return holding_days.filter(
        (F.col("day") > F.col("close_day")) & quantity.isNotNull()
    ).select(
        "day",
        (quantity * F.col("close_usd")).alias("start"),
        (quantity * end_price).alias("end"),
    )


def compute_chain_linked_index(candles: DataFrame) -> DataFrame:
    """Compute the daily constituent count (``coins``), log ``market_return`` and ``index_level``.

    The first day is the base date, with no holdings and a null return.
    """
    market_return = F.log(F.sum("end") / F.sum("start")).alias("market_return")
    daily_returns = (
        compute_basket_holdings(candles)
        .groupBy("day")
        .agg(F.count("*").alias("coins"), market_return)
    )
    base_row = (
        candles.agg(F.min("day").alias("day"))
        .dropna()
        .select("day", F.lit(0), F.lit(None))
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_growth = F.exp(
        zero_if_null(F.sum("market_return").over(Window.orderBy("day")))
    )
    return daily_returns.union(base_row).withColumn(
        "index_level", BASE_LEVEL * cumulative_growth
    )


def compute_market_betas(candles: DataFrame) -> DataFrame:
    """Regress each coin's returns on market returns to get slope ``beta`` and intercept ``alpha``.

    Every coin with a return gets a row. Both are null unless the market return varied on its days.
    """
    market_returns = materialize(
        compute_chain_linked_index(candles).select("day", "market_return")
    )
    regression_cols = ("log_return", "market_return")
    return (
        lookup_join(compute_daily_returns(candles), market_returns, "day")
        .groupBy("crypto_type")
        .agg(
            F.count("market_return").alias("return_count"),
            F.regr_slope(*regression_cols).alias("beta"),
            F.regr_intercept(*regression_cols).alias("alpha"),
        )
    )


@job
def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market index of all coins, weighted by traded volume."""
    return compute_chain_linked_index(
        materialize(build_daily_candles(read_records(spark, data_dir)))
    )


@job
def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the market index."""
    return compute_market_betas(
        materialize(build_daily_candles(read_records(spark, data_dir)))
    )
