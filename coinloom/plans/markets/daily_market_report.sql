SELECT
    timestamp::DATE AS day,
    count(*) AS record_count,
    count(*) FILTER (is_anomaly) AS anomalies,
    count(*) FILTER (NOT is_anomaly) AS normal,
    avg(energy_consumption_kw) FILTER (isfinite(energy_consumption_kw)) AS avg_energy_kw,
    avg(blockchain_fees_usd) FILTER (isfinite(blockchain_fees_usd)) AS avg_fees_usd,
    sum(blockchain_fees_usd) FILTER (isfinite(blockchain_fees_usd)) AS total_fees_usd,
    avg(volume_usd) FILTER (isfinite(volume_usd)) AS avg_volume,
    min(volume_usd) FILTER (isfinite(volume_usd)) AS min_volume,
    max(volume_usd) FILTER (isfinite(volume_usd)) AS max_volume,
    coalesce(sum(total_fees_usd) OVER (ORDER BY day), 0) AS fees_to_date_usd
FROM market_records
WHERE timestamp IS NOT NULL
GROUP BY day
