SELECT
    date_trunc('month', timestamp)::DATE AS month,
    count(*) AS records,
    (sum(copies) - count(*))::BIGINT AS repeats_dropped,
    min(timestamp) AS first_at,
    max(timestamp) AS last_at,
    sum(volume_usd) FILTER (isfinite(volume_usd)) AS volume_usd
FROM (SELECT record_id, timestamp, volume_usd, count(*) AS copies FROM market_records GROUP BY ALL)
GROUP BY 1
