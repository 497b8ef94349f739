WITH RECURSIVE signed AS (
    SELECT DISTINCT
        record_id, crypto_type, timestamp,
        unnest([[price_usd, volume_usd], [hash_rate_ths, blockchain_fees_usd, energy_consumption_kw]])
            AS signature
    FROM market_records
),
links AS (
    SELECT a.record_id AS one, b.record_id AS other
    FROM signed AS a
    JOIN signed AS b USING (crypto_type, signature)
    WHERE a.record_id != b.record_id
        AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 300000000
        AND len(list_filter(signature, lambda x: isfinite(x) AND x > 0)) = len(signature)
),
reachable (record_id, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT record_id, other FROM reachable JOIN links ON one = member
)
SELECT record_id, min(member) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY record_id
