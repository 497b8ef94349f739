WITH verdicts AS (
    SELECT DISTINCT
        record_id,
        b.crypto_type IS NULL AS coin,
        e.exchange IS NULL AS exchange,
        g.region IS NULL AS region,
        year(timestamp) IS DISTINCT FROM 2025 AS period,
        price_usd NOT BETWEEN round(base_price_usd + offset_low_usd, 2)
            AND round(base_price_usd + offset_high_usd, 2) AS price,
        isfinite(price_usd) AND price_usd > 0
            AND volume_usd NOT BETWEEN 10 * price_usd - 0.005 AND 10000 * price_usd + 0.005 AS volume,
        hash_rate_ths NOT BETWEEN 50 AND 300 AS hash_rate,
        blockchain_fees_usd NOT BETWEEN 1 AND 50 AS fee,
        energy_consumption_kw NOT BETWEEN 100 AND 2000 AS energy
    FROM market_records
    LEFT JOIN price_bands AS b USING (crypto_type)
    LEFT JOIN exchanges AS e USING (exchange)
    LEFT JOIN market_regions AS g USING (region)
)
SELECT record_id, rule
FROM verdicts
UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
