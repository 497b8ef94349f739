SELECT DISTINCT
    delivery_id, change_id, record_id, op,
    market_feed.price_usd AS delivered_price_usd,
    if(op = 'upsert', record_changes.price_usd, NULL) AS corrected_price_usd
FROM market_feed
JOIN record_changes USING (record_id)
WHERE op IN ('upsert', 'delete') AND changed_at BETWEEN received_at AND received_at + INTERVAL 24 HOUR
