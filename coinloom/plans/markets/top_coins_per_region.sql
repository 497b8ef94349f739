WITH volumes AS (
    SELECT
        region,
        date_trunc('month', timestamp)::DATE AS month,
        crypto_type,
        sum(volume_usd) AS volume_usd,
        count(*) AS record_count
    FROM market_records
    WHERE timestamp IS NOT NULL AND crypto_type IS NOT NULL
        AND isfinite(volume_usd) AND volume_usd > 0
    GROUP BY ALL
)
SELECT
    region, month,
    row_number() OVER (PARTITION BY region, month ORDER BY volume_usd DESC, crypto_type)::INT
        AS position,
    crypto_type, volume_usd, record_count
FROM volumes
QUALIFY position <= 3
