WITH delivered AS (
    SELECT *
    FROM market_feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
compared AS (
    SELECT
        record_id,
        delivery_id,
        concat_ws(
            ',',
            if(r.blockchain_fees_usd IS DISTINCT FROM d.blockchain_fees_usd, 'blockchain_fees_usd', NULL),
            if(r.crypto_type IS DISTINCT FROM d.crypto_type, 'crypto_type', NULL),
            if(r.energy_consumption_kw IS DISTINCT FROM d.energy_consumption_kw, 'energy_consumption_kw', NULL),
            if(r.exchange IS DISTINCT FROM d.exchange, 'exchange', NULL),
            if(r.founded_year IS DISTINCT FROM d.founded_year, 'founded_year', NULL),
            if(r.hash_rate_ths IS DISTINCT FROM d.hash_rate_ths, 'hash_rate_ths', NULL),
            if(r.hq IS DISTINCT FROM d.hq, 'hq', NULL),
            if(r.is_anomaly IS DISTINCT FROM d.is_anomaly, 'is_anomaly', NULL),
            if(r.price_usd IS DISTINCT FROM d.price_usd, 'price_usd', NULL),
            if(r.region IS DISTINCT FROM d.region, 'region', NULL),
            if(r.regulated IS DISTINCT FROM d.regulated, 'regulated', NULL),
            if(r.timestamp IS DISTINCT FROM d.timestamp, 'timestamp', NULL),
            if(r.volume_usd IS DISTINCT FROM d.volume_usd, 'volume_usd', NULL)
        ) AS unequal,
        CASE
            WHEN d.record_id IS NULL THEN 'table_only'
            WHEN r.record_id IS NULL THEN 'feed_only'
            WHEN unequal = '' THEN 'same'
            ELSE 'different'
        END AS status
    FROM (SELECT DISTINCT * FROM market_records) AS r
    FULL JOIN delivered AS d USING (record_id)
)
SELECT record_id, status, if(status = 'different', unequal, NULL) AS differing, delivery_id
FROM compared
