WITH deciding AS (
    SELECT *
    FROM record_changes
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT DISTINCT * FROM market_records ANTI JOIN deciding USING (record_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op) FROM deciding WHERE op = 'upsert'
