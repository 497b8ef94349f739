WITH RECURSIVE states AS (
    SELECT
        crypto_type,
        date_trunc('month', timestamp)::DATE AS month,
        0 AS rounds,
        count(*) AS total,
        list(price_usd) AS prices
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd)
    GROUP BY crypto_type, month
    UNION ALL
    SELECT
        crypto_type, month, rounds + 1, total,
        list_filter(prices, lambda price: abs(price - mean) <= 3 * deviation) AS remaining
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation FROM states)
    WHERE rounds < 10 AND list_min(prices) < list_max(prices) AND len(remaining) < len(prices)
)
SELECT
    crypto_type, month, rounds,
    len(prices) AS kept,
    total - kept AS dropped,
    list_avg(prices) AS avg_price_usd
FROM states
QUALIFY rounds = max(rounds) OVER (PARTITION BY crypto_type, month)
