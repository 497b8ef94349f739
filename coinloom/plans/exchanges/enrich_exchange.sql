SELECT *
FROM (SELECT record_id, exchange FROM market_records)
LEFT JOIN exchanges USING (exchange)
