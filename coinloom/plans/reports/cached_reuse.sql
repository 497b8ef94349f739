SELECT crypto_type, count(*) AS record_count, avg(price_usd) AS avg_price_usd
FROM market_records
GROUP BY crypto_type
