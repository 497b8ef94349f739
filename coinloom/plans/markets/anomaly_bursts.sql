WITH flagged AS (
    SELECT
        *,
        timestamp > lag(timestamp) OVER (PARTITION BY exchange ORDER BY timestamp)
            + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM market_records)
    WHERE is_anomaly AND exchange IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY exchange ORDER BY timestamp) AS burst
    FROM flagged
)
SELECT
    exchange,
    min(timestamp) AS started_at,
    max(timestamp) AS ended_at,
    count(*) AS records,
    count(DISTINCT crypto_type) AS coins,
    sum(volume_usd) FILTER (isfinite(volume_usd)) AS volume_usd
FROM numbered
GROUP BY exchange, burst
HAVING records >= 3
