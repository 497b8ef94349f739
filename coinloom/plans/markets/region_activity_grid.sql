SELECT
    g.region,
    weekday::INT AS weekday,
    hour::INT AS hour,
    count(record_id) AS record_count,
    record_count / nullif(sum(record_count) OVER (PARTITION BY g.region), 0) AS share
FROM (
    SELECT *, unnest(range(24)) AS hour
    FROM (SELECT region, unnest(range(1, 8)) AS weekday FROM market_regions)
) AS g
LEFT JOIN market_records AS r
    ON r.region = g.region AND isodow(timestamp) = weekday AND hour(timestamp) = hour
GROUP BY g.region, weekday, hour
