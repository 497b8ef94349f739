SELECT * REPLACE (
    nullif(crypto_type, '') AS crypto_type,
    nullif(exchange, '') AS exchange,
    nullif(region, '') AS region,
    nullif(hq, '') AS hq
)
FROM market_records
