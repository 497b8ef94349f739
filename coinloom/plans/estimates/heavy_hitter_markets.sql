SELECT crypto_type, exchange, region, count(*) AS estimated_rows
FROM market_records
WHERE crypto_type IS NOT NULL AND exchange IS NOT NULL AND region IS NOT NULL
GROUP BY crypto_type, exchange, region
QUALIFY 1000 * estimated_rows >= sum(estimated_rows) OVER ()
