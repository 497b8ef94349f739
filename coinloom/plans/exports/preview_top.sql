SELECT record_id, crypto_type, volume_usd
FROM market_records
ORDER BY volume_usd DESC NULLS LAST, record_id
LIMIT 20
