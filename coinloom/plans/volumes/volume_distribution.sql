WITH volumes AS (
    SELECT
        crypto_type,
        volume_usd,
        row_number() OVER (coin ORDER BY volume_usd DESC) <= ceil(count(*) OVER coin / 100) AS is_top
    FROM market_records
    WHERE isfinite(volume_usd) AND volume_usd > 0
    WINDOW coin AS (PARTITION BY crypto_type)
)
SELECT
    crypto_type,
    count(*) AS record_count,
    quantile_cont(volume_usd, 0.25) AS p25,
    quantile_cont(volume_usd, 0.5) AS p50,
    quantile_cont(volume_usd, 0.75) AS p75,
    quantile_cont(volume_usd, 0.99) AS p99,
    sum(volume_usd) FILTER (is_top) / sum(volume_usd) AS top_share
FROM volumes
GROUP BY crypto_type
