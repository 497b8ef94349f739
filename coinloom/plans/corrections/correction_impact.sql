WITH deciding AS (
    SELECT *
    FROM record_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
),
compared AS (
    SELECT r.exchange, c.op, list_distinct([
        if(r.timestamp IS DISTINCT FROM c.timestamp, 'timestamp', NULL),
        if(r.crypto_type IS DISTINCT FROM c.crypto_type, 'crypto_type', NULL),
        if(r.exchange IS DISTINCT FROM c.exchange, 'exchange', NULL),
        if(r.region IS DISTINCT FROM c.region, 'region', NULL),
        if(r.price_usd IS DISTINCT FROM c.price_usd, 'price_usd', NULL),
        if(r.volume_usd IS DISTINCT FROM c.volume_usd, 'volume_usd', NULL),
        if(r.hash_rate_ths IS DISTINCT FROM c.hash_rate_ths, 'hash_rate_ths', NULL),
        if(r.blockchain_fees_usd IS DISTINCT FROM c.blockchain_fees_usd,
            'blockchain_fees_usd', NULL),
        if(r.is_anomaly IS DISTINCT FROM c.is_anomaly, 'is_anomaly', NULL),
        if(r.energy_consumption_kw IS DISTINCT FROM c.energy_consumption_kw,
            'energy_consumption_kw', NULL),
        if(r.founded_year IS DISTINCT FROM c.founded_year, 'founded_year', NULL),
        if(r.hq IS DISTINCT FROM c.hq, 'hq', NULL),
        if(r.regulated IS DISTINCT FROM c.regulated, 'regulated', NULL)
    ]) AS altered
    FROM (SELECT DISTINCT * FROM market_records) AS r JOIN deciding AS c USING (record_id)
),
effects AS (
    SELECT exchange, unnest(CASE
        WHEN op = 'delete' THEN ['deleted']
        WHEN len(altered) = 0 THEN ['confirmed']
        ELSE altered
    END) AS effect
    FROM compared
)
SELECT exchange, effect, count(*) AS records
FROM effects
GROUP BY ALL
