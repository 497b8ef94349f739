WITH measured AS (
    SELECT measure, date_trunc('month', timestamp) AS month, value
    FROM market_records
    UNPIVOT (value FOR measure IN (
        price_usd, volume_usd, hash_rate_ths, blockchain_fees_usd, energy_consumption_kw
    ))
    WHERE timestamp IS NOT NULL AND isfinite(value)
),
pooled AS (
    SELECT measure, month::DATE AS month, value, sum(new)::BIGINT AS new, sum(old)::BIGINT AS old
    FROM (
        SELECT measure, month, value, 1 AS new, 0 AS old FROM measured
        UNION ALL
        SELECT measure, month + INTERVAL 1 MONTH, value, 0, 1 FROM measured
    )
    GROUP BY ALL
),
sizes AS (
    SELECT measure, month, sum(new)::BIGINT AS value_count, sum(old)::BIGINT AS previous_count
    FROM pooled
    GROUP BY ALL
),
cumulated AS (
    SELECT measure, month, sum(new) OVER so_far AS new, sum(old) OVER so_far AS old
    FROM pooled
    WINDOW so_far AS (PARTITION BY measure, month ORDER BY value ROWS UNBOUNDED PRECEDING)
)
SELECT
    measure, month, value_count, previous_count,
    max(abs(new / value_count - old / previous_count)) AS distance
FROM cumulated
JOIN sizes USING (measure, month)
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
