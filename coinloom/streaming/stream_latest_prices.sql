SELECT
    crypto_type, exchange, record_id, timestamp, price_usd,
    lead(price_usd) OVER newest_first AS previous_price_usd
FROM (SELECT DISTINCT * FROM market_records)
WHERE crypto_type IS NOT NULL AND exchange IS NOT NULL AND timestamp IS NOT NULL
    AND isfinite(price_usd) AND price_usd > 0
WINDOW newest_first AS (PARTITION BY crypto_type, exchange ORDER BY timestamp DESC, record_id DESC)
QUALIFY row_number() OVER newest_first = 1
