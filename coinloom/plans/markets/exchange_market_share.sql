WITH volumes AS (
    SELECT
        date_trunc('month', timestamp)::DATE AS month,
        crypto_type, exchange,
        sum(volume_usd) AS volume_usd
    FROM market_records
    WHERE timestamp IS NOT NULL AND crypto_type IS NOT NULL AND exchange IS NOT NULL
        AND isfinite(volume_usd) AND volume_usd > 0
    GROUP BY ALL
),
shares AS (
    SELECT *, volume_usd / sum(volume_usd) OVER (PARTITION BY month, crypto_type) AS share
    FROM volumes
)
SELECT *, sum(share * share) OVER (PARTITION BY month, crypto_type) AS concentration
FROM shares
