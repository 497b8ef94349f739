SELECT row_number() OVER () AS record_id
FROM market_records
