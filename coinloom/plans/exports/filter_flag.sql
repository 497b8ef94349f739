SELECT record_id, is_anomaly
FROM market_records
WHERE is_anomaly
