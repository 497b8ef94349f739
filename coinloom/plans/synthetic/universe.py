"""The coins, exchanges and regions that synthetic observations are sampled from."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinloom.operators.joins import lookup_join
from coinloom.operators.ordering import accumulate, fits_window, sum_before
from coinloom.schema import TABLE_SCHEMAS
from coinloom.sources.tables import MarketLists, literal_table

# Default reference data. These are sample values, not factual claims about the companies.
# Coin, base price, minimum and maximum offset from the base price, in USD:
DEFAULT_PRICE_BANDS = (
    ("Bitcoin", 30_000.0, -10_000.0, 50_000.0),
    ("Ethereum", 1_800.0, -500.0, 3_000.0),
    ("Solana", 20.0, -10.0, 100.0),
    ("Cardano", 0.3, -0.1, 0.5),
    ("Polkadot", 5.0, -2.0, 10.0),
)
# Exchange, founding year, headquarters, whether it is regulated:
DEFAULT_EXCHANGES = (
    ("Binance", 2017, "Cayman Islands", True),
    ("Coinbase", 2012, "USA", True),
    ("Kraken", 2011, "USA", True),
    ("FTX", 2019, "Bahamas", False),
    ("KuCoin", 2017, "Seychelles", False),
    ("Bybit", 2018, "Dubai", False),
)
DEFAULT_REGIONS = (
    "North America",
    "Europe",
    "Asia",
    "South America",
    "Africa",
    "Oceania",
)

_NAME_COLUMNS = ("crypto_type", "exchange", "region")


@dataclass(frozen=True)
class Names:
    """A lookup table of ``count`` names, indexed by a zero-based ``number`` column."""

    numbered: DataFrame
    count: int

    @classmethod
    def sorted_from(cls, df: DataFrame, column: str) -> "Names":
        """Index a column's values in sorted order, so the result is independent of row order."""
        count = df.count()
        if not count:
            raise ValueError(f"There is no {column} to draw.")
        names = df.select(column)
        row_index = sum_before(F.lit(1))
        if fits_window(df.sparkSession, count):
            names = names.coalesce(1)
        return cls(
            accumulate(names, [], [column], largest_group=count, number=row_index),
            count,
        )

    def draw_for(self, df: DataFrame, random_bits: Column) -> DataFrame:
        """Add a uniformly sampled name to each row."""
        indexed_df = df.withColumn("number", random_bits % self.count)
        return lookup_join(indexed_df, self.numbered, "number").drop("number")


@dataclass(frozen=True)
class Universe:
    """The reference tables and their indexed name lookups, used for sampling."""

    lists: MarketLists
    coins: Names
    exchanges: Names
    regions: Names

    @classmethod
    def default(cls, spark: SparkSession) -> "Universe":
        """Build the default universe of five well-known coins, six exchanges and six regions."""
        default_rows = (
            DEFAULT_PRICE_BANDS,
            DEFAULT_EXCHANGES,
            [(name,) for name in DEFAULT_REGIONS],
        )
        tables, name_lookups = [], []
        for table, column, rows in zip(
            MarketLists._fields, _NAME_COLUMNS, default_rows, strict=True
        ):
            tables.append(literal_table(spark, rows, TABLE_SCHEMAS[table]))
            indexed_names = enumerate(row[0] for row in rows)
            lookup_df = literal_table(
                spark, indexed_names, f"number bigint, {column} string"
            )
            name_lookups.append(Names(lookup_df, len(rows)))
        return cls(MarketLists(*tables), *name_lookups)

    @classmethod
    def of(cls, market_lists: MarketLists) -> "Universe":
        """Build a universe from reference tables of any size."""
        return cls(market_lists, *map(Names.sorted_from, market_lists, _NAME_COLUMNS))
