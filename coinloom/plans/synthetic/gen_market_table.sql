WITH dice AS (
    SELECT
        record_id,
        ('0x' || md5('42:timestamp:' || record_id)[:15])::BIGINT AS timestamp_bits,
        ('0x' || md5('42:crypto_type:' || record_id)[:15])::BIGINT AS crypto_type_bits,
        ('0x' || md5('42:exchange:' || record_id)[:15])::BIGINT AS exchange_bits,
        ('0x' || md5('42:region:' || record_id)[:15])::BIGINT AS region_bits,
        ('0x' || md5('42:is_anomaly:' || record_id)[:15])::BIGINT AS is_anomaly_bits,
        ('0x' || md5('42:price_usd:' || record_id)[:15])::BIGINT AS price_usd_bits,
        ('0x' || md5('42:volume_usd:' || record_id)[:15])::BIGINT AS volume_usd_bits,
        ('0x' || md5('42:hash_rate_ths:' || record_id)[:15])::BIGINT AS hash_rate_ths_bits,
        ('0x' || md5('42:blockchain_fees_usd:' || record_id)[:15])::BIGINT AS blockchain_fees_usd_bits,
        ('0x' || md5('42:energy_consumption_kw:' || record_id)[:15])::BIGINT AS energy_consumption_kw_bits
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
),
priced AS (
    SELECT
        dice.*,
        crypto_type,
        round((base_price_usd + offset_low_usd) * 100)::BIGINT AS low,
        round((base_price_usd + offset_high_usd) * 100)::BIGINT AS high,
        low + (price_usd_bits % greatest(2 * (high - low), 1) + 1) // 2 AS cents
    FROM dice
    JOIN coins ON coins.slot = crypto_type_bits % (SELECT count(*) FROM coins)
)
SELECT
    record_id,
    TIMESTAMP '2025-01-01' + to_minutes(timestamp_bits % 524161) AS timestamp,
    crypto_type, exchange, region,
    cents / 100 AS price_usd,
    (cents * (100000 + (volume_usd_bits % 199800000 + 1) // 2) + 5000) // 10000 / 100 AS volume_usd,
    (500 + (hash_rate_ths_bits % 5000 + 1) // 2) / 10 AS hash_rate_ths,
    (100 + (blockchain_fees_usd_bits % 9800 + 1) // 2) / 100 AS blockchain_fees_usd,
    is_anomaly_bits % 2 = 0 AS is_anomaly,
    (1000 + (energy_consumption_kw_bits % 38000 + 1) // 2) / 10 AS energy_consumption_kw,
    founded_year, hq, regulated
FROM priced
JOIN venues ON venues.slot = exchange_bits % (SELECT count(*) FROM venues)
JOIN regions ON regions.slot = region_bits % (SELECT count(*) FROM regions)
