SELECT
    crypto_type,
    timestamp::DATE AS day,
    first(price_usd ORDER BY timestamp, record_id) AS open_usd,
    max(price_usd) AS high_usd,
    min(price_usd) AS low_usd,
    last(price_usd ORDER BY timestamp, record_id) AS close_usd,
    count(*) AS records,
    coalesce(sum(traded), 0) AS volume_usd,
    sum(traded) / sum(traded / price_usd) AS vwap_usd
FROM (
    SELECT DISTINCT *, if(isfinite(volume_usd) AND volume_usd > 0, volume_usd, NULL) AS traded
    FROM market_records
)
WHERE crypto_type IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT TRUE
    AND isfinite(price_usd) AND price_usd > 0
GROUP BY ALL
