WITH labels AS (
    SELECT DISTINCT record_id, kind, label
    FROM market_records
    UNPIVOT INCLUDE NULLS (label FOR kind IN (crypto_type, exchange, region))
    UNION ALL
    SELECT NULL, 'crypto_type', crypto_type FROM price_bands
    UNION ALL
    SELECT NULL, 'exchange', exchange FROM exchanges
    UNION ALL
    SELECT NULL, 'region', region FROM market_regions
),
keyed AS (
    SELECT
        *,
        lower(regexp_replace(nfc_normalize(label), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            AS spelling
    FROM labels
),
resolved AS (
    SELECT
        used.record_id, used.kind, used.label,
        first(listed.label ORDER BY listed.label != used.label, listed.label) AS listed_name
    FROM keyed AS used
    LEFT JOIN (SELECT * FROM keyed WHERE record_id IS NULL) AS listed USING (kind, spelling)
    WHERE used.record_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    record_id,
    max(coalesce(listed_name, label)) FILTER (kind = 'crypto_type') AS crypto_type,
    max(coalesce(listed_name, label)) FILTER (kind = 'exchange') AS exchange,
    max(coalesce(listed_name, label)) FILTER (kind = 'region') AS region,
    (count(*) FILTER (listed_name != label))::INT AS repaired,
    (count(*) FILTER (listed_name IS NULL))::INT AS unmatched
FROM resolved
GROUP BY record_id
