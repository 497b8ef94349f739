WITH neighbours AS (
    SELECT
        record_id::HUGEINT AS below,
        lead(record_id::HUGEINT) OVER (ORDER BY record_id) AS above,
        timestamp AS before_at,
        lead(timestamp) OVER (ORDER BY record_id) AS after_at
    FROM market_records
)
SELECT (below + 1)::BIGINT AS first_missing, (above - 1)::BIGINT AS last_missing, before_at, after_at
FROM neighbours
WHERE above - below > 1
