WITH dice AS (
    SELECT
        record_id,
        ('0x' || md5('42:timestamp:' || record_id)[:15])::BIGINT AS timestamp_bits
    FROM (SELECT row_number() OVER () AS record_id FROM market_records)
)
SELECT record_id, TIMESTAMP '2025-01-01' + to_minutes(timestamp_bits % 524161) AS timestamp
FROM dice
