WITH means AS (
    SELECT
        date_trunc('month', timestamp)::DATE AS month,
        crypto_type,
        count(*) AS record_count,
        if(min(price_usd) = max(price_usd), min(price_usd), avg(price_usd)) AS avg_price_usd
    FROM market_records
    WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    GROUP BY ALL
)
SELECT
    m.*,
    rank() OVER (PARTITION BY m.month ORDER BY m.avg_price_usd DESC)::INT AS price_rank,
    m.avg_price_usd / p.avg_price_usd AS change_ratio
FROM means AS m
LEFT JOIN means AS p ON p.crypto_type = m.crypto_type AND p.month + INTERVAL 1 MONTH = m.month
