SELECT nullif(crypto_type, '') AS crypto_type, avg(price_usd) AS avg_price_usd
FROM market_records
GROUP BY 1
