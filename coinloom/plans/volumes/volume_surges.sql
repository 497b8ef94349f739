SELECT
    record_id, crypto_type, timestamp, volume_usd,
    count(*) OVER history AS history_count,
    avg(volume_usd) OVER history AS history_mean_usd
FROM (SELECT DISTINCT * FROM market_records)
WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND isfinite(volume_usd) AND volume_usd > 0
WINDOW history AS (
    PARTITION BY crypto_type ORDER BY timestamp
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY history_count >= 5 AND volume_usd > 5 * history_mean_usd
