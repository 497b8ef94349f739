WITH deciding AS (
    SELECT *
    FROM record_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT DISTINCT * FROM market_records ANTI JOIN deciding USING (record_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, op) FROM deciding WHERE op = 'upsert'
),
states AS (
    SELECT DISTINCT *, false AS is_after FROM market_records
    UNION ALL
    SELECT *, true FROM merged
)
SELECT
    timestamp::DATE AS day,
    count(*) FILTER (NOT is_after) AS records_before,
    count(*) FILTER (is_after) AS records_after,
    coalesce(sum(volume_usd) FILTER (isfinite(volume_usd) AND NOT is_after), 0) AS volume_before,
    coalesce(sum(volume_usd) FILTER (isfinite(volume_usd) AND is_after), 0) AS volume_after
FROM states
WHERE timestamp IS NOT NULL
GROUP BY day
HAVING bool_or(record_id IN (SELECT record_id FROM deciding))
