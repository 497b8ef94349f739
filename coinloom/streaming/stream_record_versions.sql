SELECT
    * EXCLUDE (changed_at, op),
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY record_id ORDER BY changed_at, change_id) AS valid_to
FROM (SELECT DISTINCT * FROM record_changes)
WHERE op IN ('upsert', 'delete')
QUALIFY op = 'upsert'
