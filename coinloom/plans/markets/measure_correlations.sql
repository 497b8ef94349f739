WITH measured AS (
    SELECT row_no, crypto_type, measure, value
    FROM (SELECT *, row_number() OVER () AS row_no FROM market_records)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        price_usd, volume_usd, hash_rate_ths, blockchain_fees_usd, energy_consumption_kw
    ))
),
points AS (
    SELECT
        a.crypto_type,
        a.measure AS measure_a,
        b.measure AS measure_b,
        if(isfinite(a.value) AND isfinite(b.value), a.value, NULL) AS x,
        if(x IS NOT NULL, b.value, NULL) AS y
    FROM measured AS a
    JOIN measured AS b ON a.row_no = b.row_no AND a.measure < b.measure
)
SELECT
    crypto_type, measure_a, measure_b,
    count(x) AS pair_count,
    if(pair_count >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM points
GROUP BY crypto_type, measure_a, measure_b
