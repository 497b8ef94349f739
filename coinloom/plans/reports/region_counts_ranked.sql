SELECT region, count(*) AS record_count
FROM market_records
GROUP BY region
ORDER BY record_count DESC, region NULLS LAST
