SELECT
    row_number() OVER (ORDER BY volume_usd DESC, record_id)::INT AS position,
    record_id, timestamp, crypto_type, exchange, price_usd, volume_usd, is_anomaly
FROM (SELECT DISTINCT * FROM market_records)
WHERE isfinite(volume_usd)
QUALIFY position <= 20
