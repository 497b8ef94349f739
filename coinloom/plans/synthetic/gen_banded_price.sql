WITH dice AS (
    SELECT
        record_id,
        ('0x' || md5('42:crypto_type:' || record_id)[:15])::BIGINT AS crypto_type_bits,
        ('0x' || md5('42:price_usd:' || record_id)[:15])::BIGINT AS price_usd_bits
    FROM (SELECT row_number() OVER () AS record_id FROM market_records)
),
coins AS (
    SELECT *, row_number() OVER (ORDER BY crypto_type) - 1 AS slot FROM price_bands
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
SELECT record_id, crypto_type, cents / 100 AS price_usd
FROM priced
