SELECT record_id, crypto_type, price_usd
FROM market_records
WHERE price_usd IS NOT NULL
