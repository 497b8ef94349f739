SELECT
    exchange,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (delay > 3600) AS late,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (timestamp IS NULL) AS undated,
    max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM market_feed)
GROUP BY ALL
