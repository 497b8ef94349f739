"""Market table schemas and the documented value ranges for observations."""

from collections.abc import Mapping
from typing import NamedTuple

RECORD_TYPES = {
    "record_id": "bigint",
    "timestamp": "timestamp_ntz",
    "crypto_type": "string",
    "exchange": "string",
    "region": "string",
    "price_usd": "double",
    "volume_usd": "double",
    "hash_rate_ths": "double",
    "blockchain_fees_usd": "double",
    "is_anomaly": "boolean",
    "energy_consumption_kw": "double",
    "founded_year": "int",
    "hq": "string",
    "regulated": "boolean",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
MEASURES = tuple(name for name, dtype in RECORD_TYPES.items() if dtype == "double")
TEXT_COLUMNS = tuple(name for name, dtype in RECORD_TYPES.items() if dtype == "string")
EXCHANGE_ATTRIBUTES = ("founded_year", "hq", "regulated")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


RECORD_SCHEMA = to_ddl(RECORD_TYPES)

TABLE_SCHEMAS = {
    "market_records": RECORD_SCHEMA,
    "market_feed": f"delivery_id bigint, received_at timestamp_ntz, {RECORD_SCHEMA}",
    "record_changes": f"change_id bigint, changed_at timestamp_ntz, op string, {RECORD_SCHEMA}",
    "landing_lines": "file_id bigint, line_no bigint, line_text string",
    "exchanges": "exchange string, founded_year int, hq string, regulated boolean",
    "exchange_revisions": (
        "revision_id bigint, exchange string, valid_from timestamp_ntz, hq string, "
        "regulated boolean"
    ),
    "price_bands": (
        "crypto_type string, base_price_usd double, offset_low_usd double, offset_high_usd double"
    ),
    "market_regions": "region string",
}


class Range(NamedTuple):
    """A closed interval: both bounds are inclusive."""

    low: float
    high: float


# Data specification: the observation year, the range of each network measure, the coins traded
# per observation (volume divided by price) and the number of decimal places for each measure.
OBSERVED_YEAR = 2025
NETWORK_RANGES = {
    "hash_rate_ths": Range(50, 300),
    "blockchain_fees_usd": Range(1, 50),
    "energy_consumption_kw": Range(100, 2_000),
}
COINS_TRADED_RANGE = Range(10, 10_000)
DECIMALS = {
    "price_usd": 2,
    "volume_usd": 2,
    "blockchain_fees_usd": 2,
    "hash_rate_ths": 1,
    "energy_consumption_kw": 1,
}
