"""Market report analyses, broken down by coin, exchange, region and time."""
