SELECT
    e.regulated,
    e.hq,
    count(DISTINCT exchange) AS exchange_count,
    count(*) AS record_count,
    avg(is_anomaly::INT) AS anomaly_rate,
    avg(blockchain_fees_usd) FILTER (isfinite(blockchain_fees_usd)) AS avg_fees_usd,
    sum(volume_usd) FILTER (isfinite(volume_usd)) AS volume_usd
FROM market_records
LEFT JOIN exchanges AS e USING (exchange)
GROUP BY ALL
