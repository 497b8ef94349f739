WITH judged AS (
    SELECT
        *,
        isfinite(energy_consumption_kw) AND energy_consumption_kw > 0
            AND isfinite(hash_rate_ths) AND hash_rate_ths > 0 AS has_energy,
        isfinite(blockchain_fees_usd) AND blockchain_fees_usd > 0
            AND isfinite(volume_usd) AND volume_usd > 0 AS has_fee
    FROM market_records
    WHERE timestamp IS NOT NULL
)
SELECT
    crypto_type,
    date_trunc('quarter', timestamp)::DATE AS quarter,
    count(*) FILTER (has_energy) AS energy_rows,
    sum(energy_consumption_kw) FILTER (has_energy) / sum(hash_rate_ths) FILTER (has_energy)
        AS kw_per_ths,
    count(*) FILTER (has_fee) AS fee_rows,
    10000 * sum(blockchain_fees_usd) FILTER (has_fee) / sum(volume_usd) FILTER (has_fee) AS fee_bps
FROM judged
GROUP BY ALL
