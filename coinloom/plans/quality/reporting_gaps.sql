SELECT
    exchange,
    lag(timestamp) OVER (PARTITION BY exchange ORDER BY timestamp) AS silent_from,
    timestamp AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM market_records
WHERE exchange IS NOT NULL AND timestamp IS NOT NULL
QUALIFY silent_hours > 6
