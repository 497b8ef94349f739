SELECT
    if(is_anomaly, 'anomalies', 'normal') AS extract_name,
    record_id, timestamp, price_usd, volume_usd
FROM market_records
WHERE is_anomaly IS NOT NULL
