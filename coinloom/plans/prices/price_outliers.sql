WITH prices AS (
    SELECT *, median(price_usd) OVER coin_day AS median_usd
    FROM (SELECT DISTINCT * FROM market_records)
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd)
    WINDOW coin_day AS (PARTITION BY crypto_type, timestamp::DATE)
    QUALIFY count(*) OVER coin_day >= 5
)
SELECT
    record_id, crypto_type, price_usd, median_usd,
    0.6745 * (price_usd - median_usd) / nullif(median(abs(price_usd - median_usd)) OVER same_day, 0)
        AS score,
    is_anomaly
FROM prices
WINDOW same_day AS (PARTITION BY crypto_type, timestamp::DATE)
QUALIFY abs(score) > 3.5
