WITH dice AS (
    SELECT
        record_id,
        ('0x' || md5('42:hash_rate_ths:' || record_id)[:15])::BIGINT AS hash_rate_ths_bits,
        ('0x' || md5('42:blockchain_fees_usd:' || record_id)[:15])::BIGINT AS blockchain_fees_usd_bits,
        ('0x' || md5('42:energy_consumption_kw:' || record_id)[:15])::BIGINT AS energy_consumption_kw_bits
    FROM (SELECT row_number() OVER () AS record_id FROM market_records)
)
SELECT
    record_id,
    (500 + (hash_rate_ths_bits % 5000 + 1) // 2) / 10 AS hash_rate_ths,
    (100 + (blockchain_fees_usd_bits % 9800 + 1) // 2) / 100 AS blockchain_fees_usd,
    (1000 + (energy_consumption_kw_bits % 38000 + 1) // 2) / 10 AS energy_consumption_kw
FROM dice
