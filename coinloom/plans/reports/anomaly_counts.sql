SELECT count(*) FILTER (is_anomaly) AS anomalies, count(*) FILTER (NOT is_anomaly) AS normal
FROM market_records
