SELECT * EXCLUDE (delivery_id, received_at), delivery_id, received_at
FROM market_feed
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, delivery_id) = 1
