WITH dice AS (
    SELECT
        record_id,
        ('0x' || md5('42:crypto_type:' || record_id)[:15])::BIGINT AS crypto_type_bits,
        ('0x' || md5('42:exchange:' || record_id)[:15])::BIGINT AS exchange_bits,
        ('0x' || md5('42:region:' || record_id)[:15])::BIGINT AS region_bits,
        ('0x' || md5('42:is_anomaly:' || record_id)[:15])::BIGINT AS is_anomaly_bits
    FROM (SELECT row_number() OVER () AS record_id FROM market_records)
),
coins AS (
    SELECT *, row_number() OVER (ORDER BY crypto_type) - 1 AS slot FROM price_bands
),
venues AS (
    SELECT *, row_number() OVER (ORDER BY exchange) - 1 AS slot FROM exchanges
),
regions AS (
    SELECT *, row_number() OVER (ORDER BY region) - 1 AS slot FROM market_regions
)
SELECT record_id, crypto_type, exchange, region, is_anomaly_bits % 2 = 0 AS is_anomaly
FROM dice
JOIN coins ON coins.slot = crypto_type_bits % (SELECT count(*) FROM coins)
JOIN venues ON venues.slot = exchange_bits % (SELECT count(*) FROM venues)
JOIN regions ON regions.slot = region_bits % (SELECT count(*) FROM regions)
