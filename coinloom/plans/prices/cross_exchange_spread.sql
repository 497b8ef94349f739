WITH quotes AS (
    SELECT
        crypto_type,
        date_trunc('hour', timestamp) AS hour_start,
        exchange,
        last(price_usd ORDER BY timestamp, record_id) AS quote
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT TRUE
        AND isfinite(price_usd) AND price_usd > 0 AND exchange IS NOT NULL
    GROUP BY ALL
)
SELECT
    crypto_type, hour_start,
    count(*)::INT AS exchange_count,
    first(exchange ORDER BY quote, exchange) AS low_exchange,
    min(quote) AS low_usd,
    first(exchange ORDER BY quote DESC, exchange) AS high_exchange,
    max(quote) AS high_usd,
    high_usd / low_usd AS spread_ratio
FROM quotes
GROUP BY crypto_type, hour_start
HAVING exchange_count >= 2
