SELECT
    grouping(crypto_type, exchange, region)::INT AS level,
    crypto_type, exchange, region,
    count(*) AS record_count,
    count(*) FILTER (is_anomaly) AS anomalies,
    count(*) FILTER (NOT is_anomaly) AS normal,
    avg(price_usd) FILTER (isfinite(price_usd)) AS avg_price_usd,
    avg(energy_consumption_kw) FILTER (isfinite(energy_consumption_kw)) AS avg_energy_kw,
    avg(blockchain_fees_usd) FILTER (isfinite(blockchain_fees_usd)) AS avg_fees_usd,
    sum(blockchain_fees_usd) FILTER (isfinite(blockchain_fees_usd)) AS total_fees_usd,
    avg(volume_usd) FILTER (isfinite(volume_usd)) AS avg_volume,
    min(volume_usd) FILTER (isfinite(volume_usd)) AS min_volume,
    max(volume_usd) FILTER (isfinite(volume_usd)) AS max_volume
FROM market_records
GROUP BY CUBE (crypto_type, exchange, region)
HAVING count(*) > 0
