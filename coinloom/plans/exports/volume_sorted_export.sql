SELECT
    row_number() OVER (ORDER BY volume_usd DESC NULLS LAST, record_id) AS position,
    record_id, volume_usd
FROM market_records
