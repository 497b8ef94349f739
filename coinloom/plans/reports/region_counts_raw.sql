SELECT region, count(*) AS count
FROM market_records
GROUP BY region
