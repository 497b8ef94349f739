SELECT
    exchange,
    time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(minutes_back) AS window_start,
    count(*) AS judged,
    count(*) FILTER (is_anomaly) AS anomalies
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM market_records)
WHERE exchange IS NOT NULL AND timestamp IS NOT NULL AND is_anomaly IS NOT NULL
GROUP BY exchange, window_start
HAVING anomalies >= 3 AND 10 * anomalies >= judged
